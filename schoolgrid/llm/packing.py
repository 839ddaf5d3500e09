"""Packing of tokenized documents into training sequences of equal length and similar attention cost.

Attention over a packed sequence costs a linear part per token and a quadratic
part per document piece, so a sequence that holds one long piece costs more than
one with many short pieces.  Pieces are dealt out from the longest to the
shortest, each to the cheapest sequence that still has room for it.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.llm.texts import quoted, slices
from schoolgrid.llm.wordpieces import word_codec

END_ID = 1
# Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.  The default ratio is that of a
# model whose attention over 12,000 tokens costs as much as its other layers.
LINEAR, QUADRATIC = 1.0, 1 / 12_000
# Tokens packed together: about 2,000 sequences, of which at most one is left part-filled.
WINDOW_TOKENS = 4_000_000
# Text tokenized at a time, in bytes: strings that occur often in it are looked up once.
TEXT_BYTES = 4_000_000

PIECE_FIELDS = [("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()),
                ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType()),
                ("ids", T.ArrayType(T.IntegerType()))]


def piece_cost(length: np.ndarray | int) -> np.ndarray | float:
    """Estimated attention cost of a document piece."""
    return LINEAR * length + QUADRATIC * length * length


def pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Deal documents out to sequences; returns (document, start, length, sequence, offset) per piece.

    There are as many sequences as the tokens need and no more, so all but the
    last tokens of padding are avoided: a document that fits nowhere whole is
    cut, and its head fills the cheapest sequence that has room.  Ties go to
    the earlier document and sequence.
    """
    pieces, short = [], []
    n = 0
    for doc, length in enumerate(lengths):
        whole = length // capacity * capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, n, 0))
            n += 1
        if length > whole:
            short.append((length - whole, doc, whole))
    short.sort(key=lambda s: (-s[0], s[1]))
    total = sum(s[0] for s in short)
    count = -(-total // capacity)
    # The last sequence takes what is over, so that only it is padded.
    room = np.full(count, capacity)
    if count:
        room[-1] = total - (count - 1) * capacity
    size, cost = room.copy(), np.zeros(count)
    for length, doc, start in short:
        while length:
            fits = np.flatnonzero(room >= length)
            open_ = fits if len(fits) else np.flatnonzero(room)
            to = open_[np.argmin(cost[open_])]
            part = min(length, int(room[to]))
            pieces.append((doc, start, part, n + int(to), int(size[to] - room[to])))
            room[to] -= part
            cost[to] += piece_cost(part)
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """Tokenize every document whole and pack all tokens into sequences; one row per piece of a document.

    A document's ids are those of the tokenizers file followed by END_ID; a null
    text counts as empty and is that id alone.  Columns: doc_id; start, the
    document's ids before the piece; length; ids_crc32 over the ids as unsigned
    little-endian 32-bit numbers; doc_tokens; sequence_id; offset in the
    sequence; and the ids.  Only these columns are read and returned, so others
    cannot clash.  Repeated rows are packed once each; a null doc_id stays null.

    Each partition packs its own documents, window after window, so nothing is
    shuffled and memory does not grow with the table.  At most one sequence per
    window is shorter than the capacity.  Sequence ids name the partition that
    was read and the sequence, and are the same when a lost task runs again and
    when one task handles several partitions.
    """
    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(tokenizer_file)
        names, ids, held, next_id = [], [], 0, None
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                kind = part["doc_id"].type
                next_id = part["partition"][0].as_py() << 32 if next_id is None else next_id
                names += part["doc_id"].to_pylist()
                new = [np.append(x, np.uint32(END_ID)) for x in codec.encode([t or "" for t in part["text"].to_pylist()])]
                ids += new
                held += sum(map(len, new))
                if held >= WINDOW_TOKENS:
                    out, next_id = _rows(pa.array(names, kind), ids, capacity, next_id)
                    yield from out
                    names, ids, held = [], [], 0
        if ids:
            yield from _rows(pa.array(names, kind), ids, capacity, next_id)[0]

    columns = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"), F.spark_partition_id().alias("partition"))
    return columns.mapInArrow(pack_task, T.StructType(
        [columns.schema["doc_id"], *(T.StructField(n, t) for n, t in PIECE_FIELDS)]))


def _rows(names: pa.Array, ids: list[np.ndarray], capacity: int, first_id: int) -> tuple[list[pa.RecordBatch], int]:
    """The rows of one window, and the next free sequence id."""
    pieces = pack([len(x) for x in ids], capacity)
    cut = [ids[doc][start:start + length] for doc, start, length, _, _ in pieces]
    doc, start, length, sequence, offset = np.array(pieces, np.int64).T
    as_long = functools.partial(pa.array, type=pa.int64())
    batch = pa.RecordBatch.from_arrays([
        names.take(pa.array(doc)), as_long(start), as_long(length),
        as_long([zlib.crc32(x.astype("<u4").tobytes()) for x in cut]),
        as_long([len(ids[d]) for d in doc]), as_long(sequence + first_id), as_long(offset),
        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)),
                                 pa.array(np.concatenate(cut).astype(np.int32))),
    ], names=["doc_id", *(n for n, _ in PIECE_FIELDS)])
    return [batch], first_id + int(sequence.max()) + 1
