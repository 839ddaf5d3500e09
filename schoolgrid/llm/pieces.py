"""Encoding and decoding of texts with a SentencePiece BPE model.

The merges run in vectorised rounds over the distinct words of a batch
(see merges.py); the model file gives the pieces and their scores.  Supported
are models that leave the text as it is: no normalisation, one space added in
front, all spaces kept, characters without a piece spelled as bytes.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.llm.merges import MergeTable, merge_words
from schoolgrid.llm.texts import quoted, slices

SPACE = "▁"
# Words that a Python worker remembers; beyond this it starts afresh.
WORDS_KEPT = 200_000


class PieceCodec:
    """The pieces of a model, their merge table, and the words encoded so far."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        sample = "  a  ﬁ\t"
        if model.decode(model.encode(sample)) != sample or sum(map(model.is_byte, range(len(pieces)))) != 256:
            raise ValueError("the model must leave texts as they are and spell unknown characters as bytes")
        plain = {p: i for i, p in enumerate(pieces)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("the model has pieces that reach over a space into the next word")
        # A character without a piece of its own is the symbol n_pieces + its code point.
        self.n_pieces = len(pieces)
        self.of_char = np.arange(0x110000) + self.n_pieces
        for p, i in plain.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i

        def symbol(s: str) -> int | None:
            return int(self.of_char[ord(s)]) if len(s) == 1 else plain.get(s)

        order = {i: k for k, i in enumerate(sorted(plain.values(), key=lambda i: (-model.get_score(i), i)))}
        self.table = MergeTable(
            ((a, b, i, order[i]) for p, i in plain.items() for k in range(1, len(p))
             if (a := symbol(p[:k])) is not None and (b := symbol(p[k:])) is not None),
            self.n_pieces + 0x110000)
        self.bytes_of = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                         else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                         for i, p in enumerate(pieces)]
        self.byte_ids = np.zeros(256, np.int64)
        for i in filter(model.is_byte, range(self.n_pieces)):
            self.byte_ids[int(pieces[i][3:5], 16)] = i
        self.words: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words, each with the space before it, and remember their ids as 32-bit numbers."""
        points = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ids, counts = merge_words(self.of_char[points], lengths, self.table)
        if (odd := ids >= self.n_pieces).any():
            spelled = [chr(c).encode() for c in ids[odd] - self.n_pieces]
            times = np.ones(len(ids), np.int64)
            times[odd] = list(map(len, spelled))
            counts = np.add.reduceat(times, np.cumsum(counts) - counts)
            ids, odd = np.repeat(ids, times), np.repeat(odd, times)
            ids[odd] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        flat, ends = ids.astype("<i4").tobytes(), (np.cumsum(counts) * 4).tolist()
        self.words.update(zip(words, map(flat.__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        split = [_words(t) for t in texts]
        new = set().union(*split).difference(self.words)
        if len(self.words) + len(new) > WORDS_KEPT:
            self.words.clear()
            new = set().union(*split)
        if new:
            self._learn(list(new))
        parts = [b"".join(map(self.words.__getitem__, ws)) for ws in split]
        return np.frombuffer(b"".join(parts), "<i4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space that encoding put in front."""
        text = b"".join(map(self.bytes_of.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "replace")


def _words(text: str) -> list[str]:
    """The words of a text, each without the one space before it; further spaces stay with their word."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


@functools.cache
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of a text column as an array column; a null text counts as empty and has no ids.

    The ids are those of the sentencepiece library without begin and end ids.
    An existing column named like the new one is replaced.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            for part in slices(batch, text):
                flat, counts = codec.encode([t or "" for t in part[text].to_pylist()])
                ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), column], names=[*kept, ids])

    kept = [c for c in docs.columns if c != ids]
    schema = T.StructType([*docs.select(*map(quoted, kept)).schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of an array column of ids, as the sentencepiece library decodes it; null counts as no ids.

    An existing column named like the new one is replaced.
    """
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model_file)
        for column in columns:
            yield column.map(lambda x: "" if x is None else codec.decode(x.tolist()))

    return encoded.withColumn(text, F.pandas_udf(decode, T.StringType())(quoted(ids)))
