"""Token ids of a tokenizers file of the word-ending BPE kind, for many texts at once.

The tokenizer lower-cases a text, drops its white space and merges each word by
itself.  So the library encodes every different string between white space
once, and the ids of the texts are put together from these.  Texts are first
put in lower case and their full stops and commas set apart, which leaves far
fewer different strings.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Strings that a Python worker remembers twice over: those in use, and those that were before.
ENTRIES_KEPT = 250_000
WORD_END = "</w>"
# A full stop or comma that ends a run of signs, which is one word.
END_OF_RUN = re.compile(r"[.,](?<=[^\w\s][.,]|_[.,]) ")
# These count as white space when strings are split, but not for the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordCodec:
    """The tokenizer of a file, and the strings encoded with it so far."""

    def __init__(self, tokenizer_file: str):
        import tokenizers

        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("the tokenizer must be a BPE model that marks the ends of words")
        self.library = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.entries: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _by_library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, strings: list[str]) -> None:
        """Know the ids of these strings, and of those used lately."""
        new = [s for s in strings if s not in self.entries]
        if len(self.entries) + len(new) > ENTRIES_KEPT:
            self.entries, self.earlier = {}, self.entries
            new = strings
        self.entries.update((s, self.earlier[s]) for s in new if s in self.earlier)
        new = [s for s in new if s not in self.earlier]
        self.entries.update(zip(new, self._by_library(new)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them without added special tokens."""
        whole = [k for k, t in enumerate(texts) if any(c in t for c in SEPARATORS)]
        split = pc.utf8_split_whitespace(pa.array([_spaced(t) for t in texts], pa.string()))
        strings = split.flatten().dictionary_encode()
        different = strings.dictionary.to_pylist()
        self._learn(different)
        known = list(map(self.entries.__getitem__, different))
        sizes = np.fromiter(map(len, known), np.int32, len(known)) // 4
        starts, at = np.cumsum(sizes, dtype=np.int32) - sizes, np.asarray(strings.indices)
        times = sizes[at]
        ends = np.cumsum(times, dtype=np.int32)
        place = np.repeat(starts[at] - ends + times, times)
        place += np.arange(len(place), dtype=np.int32)
        ids = np.frombuffer(b"".join(known), "<u4")[place]
        cuts = np.r_[0, ends][np.asarray(split.offsets)]
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for k, found in zip(whole, self._by_library([texts[k] for k in whole])):
            out[k] = np.frombuffer(found, "<u4")
        return out


def _spaced(text: str) -> str:
    """The text in lower case, with final full stops and commas apart, where that changes no id."""
    if "Σ" not in text and "<|" not in text and unicodedata.is_normalized("NFC", text):
        text = text.lower()
        if not END_OF_RUN.search(text):
            text = text.replace(". ", " . ").replace(", ", " , ")
    return text


@functools.cache
def word_codec(tokenizer_file: str) -> WordCodec:
    """One codec per file and process."""
    return WordCodec(tokenizer_file)
