"""How document filters interact: what each one removes in every order that they can be applied in.

Four filters judge a text by itself, the fifth removes repeated texts.  To find
those, texts are put into compressed tries whose terminals hold the smallest id
of their text.  Each trie takes one range of texts, those that begin with the
same prefix.  Prefixes are as long as needed to keep every range small.  Which
filters a document fails is a set of five bits, and the counts of these sets
are all that the report needs.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.llm.texts import quoted, slices

FILTERS = "ABCDE"
# A: fewer words; B: fewer different words in a hundred; C: more capitals in a hundred characters; D: any of these signs.
LEAST_WORDS, LEAST_VARIETY, MOST_CAPITALS, SIGNS = 50, 65, 5, re.compile(rb"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEATED = 1 << FILTERS.index("E")

# Bytes of text that one range of texts has at most, unless they are all the same, and that a trie holds before the shuffle.
RANGE_BYTES = 32_000_000
# Lengths of the prefixes that ranges can have; the last one stands for the whole text.
PREFIXES = [8 * 4 ** k for k in range(14)]


def failed_alone(text: bytes, characters: int) -> int:
    """Which of the filters A to D the text fails, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_VARIETY * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * characters) << 2 | (SIGNS.search(text) is not None) << 3)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A place in the trie: the text that leads to it from above, what follows, and the smallest id that ends here."""

    __slots__ = ("label", "below", "least")

    def __init__(self, label: bytes):
        self.label, self.below, self.least = label, {}, None


class TextTrie:
    """A compressed trie of whole texts."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, text: bytes, name: object) -> Node:
        """The terminal of a text, which now knows this id; None is larger than any id."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                n = _shared(child.label, text[at:at + len(child.label)])
                upper = node.below[text[at]] = Node(child.label[:n])
                child.label = child.label[n:]
                upper.below[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        if name is not None and (node.least is None or name < node.least):
            node.least = name
        return node


def repeats(name: object, terminal: Node) -> bool:
    """Whether a smaller id has the same text."""
    return terminal.least is not None and (name is None or terminal.least < name)


def prefix_hashes(text: Column) -> Column:
    """A hash of each prefix of the text, from the shortest length to the first that holds all of it."""
    lengths = F.filter(F.array(*map(F.lit, PREFIXES)), lambda n: (n == PREFIXES[0]) | (n < 4 * F.char_length(text)))
    return F.transform(lengths, lambda n: F.xxhash64(n, F.substring(text, F.lit(1), n)))


def crowded_prefixes(texts: DataFrame) -> set[int]:
    """Prefixes that begin more than RANGE_BYTES of text: at most one per RANGE_BYTES and length."""
    counted = (texts.select(F.octet_length("text").alias("bytes"), F.explode("prefixes").alias("prefix"))
               .groupBy("prefix").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > RANGE_BYTES))
    return {r.prefix for r in counted.select("prefix").collect()}


def failed_filters(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", part: str = "source") -> DataFrame:
    """The filters that every document fails: doc_id, part and failed (bit k for FILTERS[k]); one row per input row.

    A null text counts as empty, a null part too.  The last filter removes a
    text if a smaller doc_id has the same one, so rows that repeat a doc_id
    with its text are judged alike, and a null doc_id is larger than all others.
    Other columns are not read.

    Each task first looks for repeated texts among its own documents.  Only the
    first of each go on to the other tasks with their text, so a text that a
    large share of all documents have makes no large range.
    """
    own = F.col(quoted(text))
    texts = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.coalesce(F.col(quoted(part)).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(own, F.lit("")).alias("text"), prefix_hashes(F.coalesce(own, F.lit(""))).alias("prefixes"))
    crowded = crowded_prefixes(texts)
    fields = [texts.schema["doc_id"], T.StructField("part", T.StringType()), T.StructField("failed", T.IntegerType())]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, trie = [], 0, TextTrie()

        def first_ones() -> Iterator[pa.RecordBatch]:
            for some in range(0, len(held), 1_000):
                names, parts, failed, ranges, raw, ends = zip(*held[some:some + 1_000])
                again = [repeats(n, e) for n, e in zip(names, ends)]
                columns = [parts, [f | REPEATED * a for f, a in zip(failed, again)], ranges, [None if a else r for a, r in zip(again, raw)]]
                yield pa.RecordBatch.from_arrays([pa.array(names, kind), *map(pa.array, columns, kinds)],
                                                 names=["doc_id", "part", "failed", "range", "text"])

        for batch in batches:
            kind = batch["doc_id"].type
            for some in slices(batch, "text"):
                for name, part_, t, prefixes in zip(*(some[c].to_pylist() for c in ("doc_id", "part", "text", "prefixes"))):
                    raw = t.encode()
                    held.append((name, part_, failed_alone(raw, len(t)), next((p for p in prefixes if p not in crowded), prefixes[-1]),
                                 raw, trie.insert(raw, name)))
                    size += len(raw)
                if size > RANGE_BYTES:
                    yield from first_ones()
                    held, size, trie = [], 0, TextTrie()
        if held:
            yield from first_ones()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, trie, place = [], TextTrie(), None

        def judged() -> Iterator[pa.RecordBatch]:
            if held:
                names, parts, failed, ends = zip(*held)
                failed = [f | REPEATED * (e is not None and repeats(n, e)) for n, f, e in zip(names, failed, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(parts, kinds[0]), pa.array(failed, kinds[1])],
                                                 names=["doc_id", "part", "failed"])

        for batch in batches:
            kind = batch["doc_id"].type
            for name, part_, failed, range_, raw in zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "failed", "range", "text"))):
                if range_ != place:
                    if len(held) >= 1_000:
                        yield from judged()
                        held = []
                    trie, place = TextTrie(), range_
                held.append((name, part_, failed, None if raw is None else trie.insert(raw, name)))
        yield from judged()

    first = texts.mapInArrow(judge, T.StructType([*fields, T.StructField("range", T.LongType()), T.StructField("text", T.BinaryType())]))
    # Known repeats need no comparison and may go anywhere.
    anywhere = F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(F.col("range"))
    spread = first.withColumn("range", anywhere).repartition("range").sortWithinPartitions("range")
    return spread.mapInArrow(compare, T.StructType(fields))


def _orders() -> tuple[list[str], np.ndarray, np.ndarray]:
    """All orders, and for each order and step the filters before it and its own, as bits."""
    orders = ["".join(o) for o in itertools.permutations(FILTERS)]
    own = np.array([[1 << FILTERS.index(f) for f in o] for o in orders])
    return orders, np.cumsum(own, axis=1) - own, own


def order_report(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for one part; counts: part, failed, documents, good and toxic, one row per set of failed filters."""
    orders, before, own = _orders()
    failed = counts["failed"].to_numpy()
    passes = (failed & before[..., None]) == 0
    fails = (failed & own[..., None]) != 0
    documents, good, toxic = (counts[c].to_numpy(np.int64) for c in ("documents", "good", "toxic"))
    removed = (passes & fails) @ documents
    total = {bit: int(removed[own == bit].sum()) for bit in np.unique(own)}
    columns = {"kept": (passes & ~fails) @ documents, "removed": removed, "redundant": (~passes & fails) @ documents,
               "unique_fails": (failed == own[..., None]) @ documents, "good_lost": (passes & fails) @ good,
               "toxic_lost": (passes & fails) @ toxic, "shapley": np.vectorize(total.get, otypes=[np.int64])(own)}
    steps = len(FILTERS)
    return pd.DataFrame({"part": counts["part"].iloc[0], "filter_order": np.repeat(orders, steps),
                         "step": np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders)), **{k: v.ravel() for k, v in columns.items()}})


def audit_filters(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part of the documents.

    failed: the result of failed_filters; labels: doc_id, quality and toxic (1
    or 0, null for unknown; of repeated labels the highest counts).  Columns:
    part, filter_order, step, then documents kept after the step, removed by
    it, redundant (they fail its filter but were removed before), unique_fails
    (they fail no other filter), good_lost and toxic_lost (removed here,
    labelled good or toxic), and shapley (removed by this filter, summed over
    all orders).  Every part has all orders and steps, zeros included; a part
    without documents has no rows.
    """
    one = lambda c: F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c)
    known = labels.groupBy("doc_id").agg(one("quality").alias("good"), one("toxic"))
    counts = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    longs = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInPandas(order_report, f"part string, filter_order string, step int, {longs}")
