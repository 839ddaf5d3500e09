"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Similar fingerprints are found through anchors.  The 64 bits are cut into
segments, and if two fingerprints differ in few bits, then in some segment they
differ in at most one or in none.  In a segment of 23 bits the anchors are the
4,096 words of the binary Golay code, which cover it with radius 3: a
fingerprint goes to every anchor within 3 + 1 bits, so it meets each partner at
the partner's nearest anchor.  The last segment must agree, so every word is an
anchor there, with radius 0.  Fingerprints are compared per anchor.

Many fingerprints crowd the anchors, so these are divided.  The bits outside the
anchor's segment are cut into 4 + n parts; partners differ in at most 4 bits, so
they agree in n of the parts.  A fingerprint goes to one place for each choice of
n parts, and meets only those that have the same bits there.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.llm.components import roots
from schoolgrid.llm.crowds import in_parts
from schoolgrid.llm.texts import quoted, slices, stored
from schoolgrid.operators.components import connected_components

SEED = 42
# First bit and width of each segment, and how many bits may differ there.  Any way to spread
# up to MOST_BITS differing bits leaves one segment within its number.
SEGMENTS = [(0, 23, 1), (23, 23, 1), (46, 18, 0)]
MOST_BITS = 4
GOLAY = 0b101011100011  # generator polynomial of the binary Golay code of length 23
RADIUS = 3
# Rows that one call compares, about; an anchor with more than ANCHOR_ROWS is compared in parts.
GROUP_ROWS = 10_000
ANCHOR_ROWS = 32_768
# Fingerprints that an anchor has on average before anchors are divided further.
CROWD_ROWS = 4_096


def fingerprint(text: str, width: int) -> int:
    """SimHash of the word shingles of a text: each bit as more than half of the shingle hashes have it.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than the width is one shingle, one without words has fingerprint 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][:len(words) - width + 1].tolist()
    hash_of = functools.partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes = np.fromiter(map(hash_of, map(joined.__getitem__, map(slice, starts, (ends[width - 1:] - 1).tolist()))),
                         np.uint64, len(starts))
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, width: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = np.array([fingerprint(t or "", width) for t in part["text"].to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    columns = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    return columns.mapInArrow(run, T.StructType([columns.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


@functools.cache
def _golay_errors(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error words of up to so many bits that lead to a code word, nearest first.

    The second array says how many there are; the rest of a row repeats its first.
    """
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(reach + 1):
        for places in itertools.combinations(range(23), weight):
            word = sum(1 << p for p in places)
            found[int(_syndrome(np.array([word]))[0])].append(word)
    size = np.array(list(map(len, found)))
    return np.array([f + f[:1] * (size.max() - len(f)) for f in found], np.int64), size


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GOLAY << bit - 11, rest)
    return rest


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the fingerprint, anchor with its segment in the top bits, and whether it is the nearest one."""
    places, keys, nearest = [], [], []
    for segment, (first, width, differ) in enumerate(SEGMENTS):
        word = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        place = np.arange(len(prints))
        if differ:
            errors, size = _golay_errors(RADIUS + differ)
            syndrome = _syndrome(word)
            place = np.repeat(place, size[syndrome])
            column = np.arange(len(place)) - np.repeat(np.cumsum(size[syndrome]) - size[syndrome], size[syndrome])
            keys.append(word[place] ^ errors[syndrome[place], column] | segment << 32)
            nearest.append(column == 0)
        else:
            keys.append(word | segment << 32)
            nearest.append(np.ones(len(word), bool))
        places.append(place)
    return np.concatenate(places), np.concatenate(keys), np.concatenate(nearest)


def divisions(agree: int) -> list[list[tuple[int, int]]]:
    """For each segment, the bits to keep and a number, for every choice of so many agreeing parts of the other bits."""
    out = []
    for first, width, _ in SEGMENTS:
        others = [bit for bit in range(64) if not first <= bit < first + width]
        parts = [sum(1 << bit for bit in others[k::MOST_BITS + agree]) for k in range(MOST_BITS + agree)]
        out.append([(sum(chosen), number) for number, chosen in enumerate(itertools.combinations(parts, agree))])
    return out


def parts_to_agree(n_prints: int) -> int:
    """How many parts must agree, so that an anchor has about CROWD_ROWS of this many fingerprints at most."""
    rows, agree = n_prints * len(_golay_errors(RADIUS + 1)[0][0]) / (1 << 12), 0
    while rows / 2 ** (41 * agree / (MOST_BITS + agree)) > CROWD_ROWS and agree < MOST_BITS:
        agree += 1
    return agree


def _to_anchors(frames: Iterator[pd.DataFrame], agree: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        prints, node = frame["fingerprint"].to_numpy(), frame["node"].to_numpy()
        place, key, nearest = anchors(prints.view(np.uint64))
        for segment, choices in enumerate(divisions(agree)):
            here = key >> 32 == segment
            at = place[here]
            for mask, number in choices:
                yield pd.DataFrame({"anchor": key[here] | number << 40, "agreed": prints[at] & np.uint64(mask).astype(np.int64),
                                    "nearest": nearest[here], "node": node[at], "fingerprint": prints[at]})


def _compare(rows: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Links within each anchor, as few as connect what is linked there."""
    key_columns = ["anchor", "agreed", "place"]
    rows = rows.sort_values(key_columns, ignore_index=True)
    key = rows[key_columns].to_numpy()
    prints, node, parent = rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy(), np.arange(len(rows))
    own, other = (rows["own"] & rows["nearest"]).to_numpy(), rows["other"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(1)])
    ends = np.r_[starts[1:], len(rows)]
    for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        mine, others = a + np.flatnonzero(own[a:b]), a + np.flatnonzero(other[a:b])
        for k in range(0, len(mine), 256):
            some = mine[k:k + 256]
            i, j = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[None, others]) <= most_bits)
            roots(parent, some[i], others[j])
    linked = parent != np.arange(len(rows))
    return pd.DataFrame({"a": node[linked], "b": node[parent[linked]]})


def similar_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links a, b that connect all fingerprints within so many differing bits of each other.

    prints: columns node (an id) and fingerprint, each fingerprint once.  At
    most MOST_BITS are possible.  Of the links within an anchor only as many
    are returned as connect the same nodes, so a large group of near copies
    does not yield all of its pairs.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"fingerprints can be compared up to {MOST_BITS} differing bits")
    n_rows = prints.count()
    spread = prints.repartition(prints.sparkSession.sparkContext.defaultParallelism) if n_rows else prints
    agree = parts_to_agree(n_rows)
    placed = spread.mapInPandas(lambda frames: _to_anchors(frames, agree),
                                "anchor long, agreed long, nearest boolean, node long, fingerprint long")
    placed = in_parts(placed, ["anchor", "agreed"], "fingerprint", ANCHOR_ROWS)
    groups = 1 + n_rows * 12 * math.comb(MOST_BITS + agree, agree) // GROUP_ROWS
    return (placed.groupBy(F.pmod(F.xxhash64("anchor", "agreed", "place"), F.lit(groups)).alias("bucket"))
            .applyInPandas(lambda rows: _compare(rows, most_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 4, most_bits: int = MOST_BITS, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked directly or through others; one row per input row.

    Columns: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group.  A null text counts as empty; texts without
    words have fingerprint 0.  A row without doc_id links with nothing and has
    no component_id.  Repeated rows fall into the same group.  Other columns are
    not read.
    """
    prints = stored(add_fingerprints(docs, width, text, doc_id), "fingerprints")
    classes = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    groups = connected_components(similar_fingerprints(classes, most_bits))
    by_print = stored(classes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return prints.join(by_print, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 4, most_bits: int = MOST_BITS, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest doc_id, with all its columns.

    Rows without doc_id stay.  A document is known by its doc_id: rows that
    repeat one stay or go together.
    """
    dropped = stored(near_duplicates(docs, width, most_bits, text, doc_id).where("doc_id != component_id").select("doc_id"), "dropped")
    # The documents ride in one struct, so that no column of theirs can clash with the other table's.
    whole = docs.select(F.struct("*").alias("doc"), F.col(quoted(doc_id)).alias("own_id"))
    return whole.join(dropped, F.col("own_id") == F.col("doc_id"), "left_anti").select("doc.*")
