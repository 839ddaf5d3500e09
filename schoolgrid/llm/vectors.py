"""Near-duplicate embedding vectors by cosine, found by counting collisions on random projections.

Each vector is projected onto many random lines.  On every line the vectors are
sorted, and a vector collides with those inside a window around its own place.
Similar vectors collide on most lines, others on few, so the exact cosine is
computed only for pairs with enough collisions.  To keep the number of counted
pairs in proportion to the table, pairs are counted only where both vectors fall
into the same cells on a few of the lines, in any of several tables of cells.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolgrid.llm.components import roots
from schoolgrid.llm.crowds import in_parts
from schoolgrid.llm.texts import quoted, stored
from schoolgrid.operators.components import connected_components

# Lines whose collisions are counted, and half the window's width in standard deviations of
# the distance that two vectors at the threshold have on a line.
LINES = 32
WINDOW = 1.5
# Width of a cell, where the projections of all vectors have standard deviation 1.
CELL = 1.6
# Vectors that share a table's cells, about, and the most that are compared in one place.
CELL_ROWS = 500
MOST_ROWS = 20_000
# Least probability to find a pair right at the threshold: by the cells, and by the count.
CELL_RECALL, COUNT_RECALL = 0.99, 0.995


def same_cell(deviation: float) -> float:
    """Probability that two places fall into one cell, when their distance has this standard deviation."""
    x = CELL / deviation
    return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))


def plan_tables(n_vectors: int, threshold: float) -> tuple[int, int]:
    """Number of tables, and of lines per table, for so many vectors to compare with each other."""
    apart = math.sqrt(2 - 2 * threshold)
    lines = max(1, math.ceil(math.log(max(n_vectors, 1) / CELL_ROWS) / -math.log(same_cell(math.sqrt(2)))))
    found = same_cell(apart) ** lines
    return math.ceil(math.log(1 - CELL_RECALL) / math.log(1 - found)), lines


def least_collisions() -> int:
    """The highest count that pairs at the threshold reach with probability COUNT_RECALL."""
    p = math.erf(WINDOW / math.sqrt(2))
    below = 0.0
    for count in range(LINES + 1):
        below += math.comb(LINES, count) * p ** count * (1 - p) ** (LINES - count)
        if below > 1 - COUNT_RECALL:
            return count
    return LINES


@functools.lru_cache(maxsize=8)
def _lines(dimension: int, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions, and a random shift of the cells on each."""
    random = np.random.default_rng([seed, dimension])
    return random.standard_normal((dimension, n)), random.uniform(0, CELL, n)


def _cells(unit: np.ndarray, tables: int, lines: int) -> np.ndarray:
    """One number per vector and table that stands for the vector's cells there."""
    direction, shift = _lines(unit.shape[1], tables * lines, 1)
    cell = np.floor((unit @ direction + shift) / CELL).astype(np.int64).reshape(len(unit), tables, lines)
    return functools.reduce(lambda key, k: key * 1_000_003 + cell[:, :, k], range(lines), np.zeros(cell.shape[:2], np.int64))


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.stack(vectors.to_numpy()).astype(np.float64)
    length = np.linalg.norm(raw, axis=1)
    return raw, length


def _compare(rows: pd.DataFrame, tables: int, lines: int, threshold: float) -> pd.DataFrame:
    """Per vector of one bucket: how many others it links with that no earlier table has shown, and a linked vector."""
    out = []
    for (_, _, table, _, _), block in rows.groupby(["label", "dimension", "table", "cell", "place"], sort=False):
        raw, length = _unit(block["embedding"])
        unit = raw / length[:, None]
        cells = _cells(unit, tables, lines)
        at = unit @ _lines(unit.shape[1], LINES, 2)[0]
        reach = WINDOW * math.sqrt(2 - 2 * threshold)
        order = np.argsort(at, axis=0)
        rank = np.empty_like(order)
        np.put_along_axis(rank, order, np.arange(len(at))[:, None], axis=0)
        in_order = np.take_along_axis(at, order, axis=0)
        low = np.stack([np.searchsorted(in_order[:, k], at[:, k] - reach) for k in range(LINES)], 1)
        high = np.stack([np.searchsorted(in_order[:, k], at[:, k] + reach, "right") for k in range(LINES)], 1)
        own, other = np.flatnonzero(block["own"]), np.flatnonzero(block["other"])
        size, node = block["size"].to_numpy(), block["node"].to_numpy()
        parent, links = np.arange(len(block)), np.zeros(len(block), np.int64)
        for k in range(0, len(own), 256):
            some = own[k:k + 256]
            count = np.zeros((len(some), len(other)), np.int8)
            for line in range(LINES):
                place = rank[other, line]
                count += (place >= low[some, line, None]) & (place < high[some, line, None])
            i, j = np.nonzero(count >= least_collisions())
            i, j = some[i], other[j]
            keep = i != j
            i, j = i[keep], j[keep]
            for part in range(0, len(i), 1 << 16):
                a, b = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
                close = np.einsum("ij,ij->i", raw[a], raw[b]) / (length[a] * length[b]) >= threshold
                a, b = a[close], b[close]
                new = (cells[a] == cells[b]).argmax(1) == table
                np.add.at(links, a[new], size[b[new]])
                roots(parent, a, b)
        linked = (links > 0) | (parent != np.arange(len(block)))
        out.append(pd.DataFrame({"node": node[linked], "links": links[linked], "near": node[parent[linked]]}))
    return pd.concat(out) if out else pd.DataFrame({"node": [], "links": [], "near": []})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, embedding: str = "embedding",
                           label: str = "label", vec_id: str = "vec_id") -> DataFrame:
    """Link vectors of the same label whose cosine reaches the threshold; one row per input row.

    Columns: vec_id; n_links, the other vectors linked with directly;
    component_id, the smallest vec_id reachable by links; kept, whether that is
    its own.  Vectors that are null, zero or have null or non-finite components,
    those without label or id, and those of another dimension link with nothing.
    All links reported are true ones; a pair right at the threshold is found
    with a probability of about CELL_RECALL * COUNT_RECALL, a closer pair with
    more.  Other columns are not read.

    Equal vectors are compared once for all of them.
    """
    rows = vectors.select(F.col(quoted(vec_id)).alias("vec_id"), F.col(quoted(embedding)).alias("embedding"),
                          F.col(quoted(label)).alias("label"))
    valid = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = stored(rows.where(valid).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("size")).withColumn("dimension", F.size("embedding")), "vectors")
    largest = classes.groupBy("label", "dimension").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    tables, lines = plan_tables(largest, threshold)
    fields = "label string, dimension int, node long, size long, embedding array<double>, table int, cell long"

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby("dimension"):
                raw, length = _unit(part["embedding"])
                cells = _cells(raw / length[:, None], tables, lines)
                for table in range(tables):
                    yield part.assign(table=table, cell=cells[:, table])

    key = ["label", "dimension", "table", "cell"]
    typed = classes.select(F.col("label").cast("string"), "dimension", "node", "size", F.col("embedding").cast("array<double>"))
    placed = in_parts(typed.mapInPandas(place, fields), key, "node", MOST_ROWS)
    buckets = 1 + classes.count() * tables // (4 * CELL_ROWS)
    found = stored(placed.groupBy(F.pmod(F.xxhash64(*key, "place"), F.lit(buckets))).applyInPandas(
        lambda frame: _compare(frame, tables, lines, threshold), "node long, links long, near long"), "links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = stored(classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "classes")
    joined = rows.withColumn("embedding", F.when(valid, F.col("embedding"))).join(known, ["label", "embedding"], "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
