"""Exact search of the vectors with the highest inner products, through a file of approximations.

Every vector gets a small approximation: its components as numbers of cells, a
byte each, on a grid that fits the vector.  From them follow bounds for each
inner product.  A search first scans the approximations of all vectors, and
then reads exact vectors, best bounds first, only until no other one can be
among the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.llm.texts import quoted, stored

# Highest cell number, and the largest component whose products surely fit into a long.
CELLS = 127
LARGEST = 1 << 25
# Queries that one task holds, those it compares at a time, and the vectors that one part has at least.
QUERIES, ROWS_AT_ONCE, PART_ROWS = 16_384, 256, 16_384
# Parts that a query's search is spread over, at most; each gives a list of results of its own.
MOST_PARTS = 100
# Rounding of bounds, relative to their size.
SLACK = 1e-9

BOUNDS = "query long, node long, lower double, upper double"


def integer_vector(vector: Column, scale: float) -> Column:
    """Components times the scale, rounded down; null unless all are finite and not too large."""
    numbers = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when(fits, numbers)


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each different vector once, with its k + 1 smallest ids and its approximation.

    More ids of equal vectors can't be among k results, whichever of them asks.
    Spark applies this limit before the shuffle, so a vector that a large share
    of the rows have is no large group.
    """
    order = Window.partitionBy("vector").orderBy("vec_id")
    ids = (rows.select("vec_id", "vector").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
           .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    largest = F.coalesce(F.array_max(F.transform("vector", F.abs)), F.lit(0))
    step = F.greatest(F.lit(1.0), largest / F.lit(CELLS))
    cells = F.transform("vector", lambda x: F.rint(x / F.col("step")).cast("tinyint"))
    error = F.array_max(F.zip_with("vector", "cells", lambda x, c: F.abs(x - c * F.col("step"))))
    return (ids.withColumn("step", step).withColumn("cells", cells).withColumn("error", F.coalesce(error, F.lit(0.0)))
            .withColumn("node", F.monotonically_increasing_id()).withColumn("dimension", F.size("vector")))


class Search:
    """The queries of one block, and the vectors of one part that may be among their k best."""

    def __init__(self, queries: pa.RecordBatch, k: int):
        self.k = k
        self.node = np.asarray(queries["node"])
        self.vector = _matrix(queries["vector"], queries.num_rows)
        self.sum = np.abs(self.vector).sum(1)
        self.least = np.full(len(self.node), -np.inf)  # k vectors are known to reach this
        self.found: list[tuple[np.ndarray, ...]] = []

    def scan(self, batch: pa.RecordBatch) -> None:
        """Keep what may be among the best of each query."""
        node, step, error = (np.asarray(batch[c]) for c in ("node", "step", "error"))
        cells = _matrix(batch["cells"], batch.num_rows)
        for start in range(0, len(self.node), ROWS_AT_ONCE):
            some = slice(start, start + ROWS_AT_ONCE)
            about = self.vector[some] @ cells.T * step
            # Where cells fit exactly, so does the product.
            reach = self.sum[some, None] * error + SLACK * np.abs(about) * (error > 0)
            before = self.least[some, None].copy()
            if len(node) >= self.k:
                kth = np.partition(about - reach, len(node) - self.k, axis=1)[:, len(node) - self.k]
                self.least[some] = np.maximum(self.least[some], kth)
            # Vectors come in the order of their ids, so one that only equals k earlier ones comes after them.
            i, j = np.nonzero((about + reach >= self.least[some, None]) & (about + reach > before))
            self.found.append((self.node[start + i], node[j], (about - reach)[i, j], (about + reach)[i, j], start + i))

    def results(self) -> Iterator[pa.RecordBatch]:
        """Bounds of the vectors that are still in question after the whole part."""
        for query, node, lower, upper, place in self.found:
            keep = upper >= self.least[place]
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (query, node, lower, upper)],
                                             names=["query", "node", "lower", "upper"])


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return np.asarray(lists.flatten()).astype(np.float64).reshape(rows, -1)


def scan_approximations(vectors: DataFrame, k: int) -> DataFrame:
    """Bounds of the inner products that may be among the k highest of each query.

    vectors: distinct_vectors with the column asked.  Queries in blocks meet all
    vectors in parts; a task holds one block and reads its part as a stream.
    """
    size = vectors.agg(F.count("*"), F.count_if("asked")).first()
    blocks, parts = -(-size[1] // QUERIES), min(MOST_PARTS, -(-size[0] // PART_ROWS))
    if not blocks:
        return vectors.sparkSession.createDataFrame([], BOUNDS)
    spread = lambda n, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = lambda kind: F.lit(None).cast(kind)
    queries = vectors.where("asked").select("dimension", spread(blocks, 1).alias("block"), every(parts).alias("part"), F.lit(0).alias("turn"),
                                            F.lit(0).cast("long").alias("first"), "node", "vector", none("array<tinyint>").alias("cells"), none("double").alias("step"), none("double").alias("error"))
    others = vectors.select("dimension", every(blocks).alias("block"), spread(parts, 2).alias("part"), F.lit(1).alias("turn"),
                            F.col("ids")[0].alias("first"), "node", none("array<bigint>").alias("vector"), "cells", "step", "error")
    key = ["dimension", "block", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, asking, search = None, [], None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]) for c in (*key, "turn")], 1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                if a == b:
                    continue
                if place != (place := tuple(keys[a, :3])):
                    yield from search.results() if search else ()
                    asking, search = [], None
                if keys[a, 3] == 0:
                    asking.append(batch.slice(a, b - a))
                elif asking:
                    search = search or Search(pa.Table.from_batches(asking).combine_chunks().to_batches()[0], k)
                    search.scan(batch.slice(a, b - a))
        yield from search.results() if search else ()

    both = queries.unionByName(others).repartition(min(blocks * parts, 10_000), *key).sortWithinPartitions(*key, "turn", "first")
    return both.mapInArrow(run, BOUNDS)


def exact_top_k(rows: DataFrame, asked: Column, k: int = 20, scale: float = 64, embedding: str = "embedding",
                vec_id: str = "vec_id") -> DataFrame:
    """The k highest inner products of each asked row with all other rows; one row per result.

    asked tells which rows are queries.  Components count as integers: times the
    scale, rounded down.  Columns: query_id, rank (from 1), vec_id and score;
    equal scores go by vec_id.  A query with fewer than k others gets them all.

    Vectors that are null or have null, non-finite or huge components (2^25 and
    more) take no part, nor do rows without vec_id; vectors of different
    dimensions are not compared.  Rows that repeat id and vector count once, and
    none is its own result.  Other columns are not read.
    """
    read = rows.select(F.col(quoted(vec_id)).alias("vec_id"), integer_vector(F.col(quoted(embedding)), scale).alias("vector"),
                       asked.alias("asked")).where("vector IS NOT NULL AND vec_id IS NOT NULL").distinct()
    read = stored(read, "vectors")
    asking = read.where("asked").select("vec_id", "vector")
    known = distinct_vectors(read, k)
    known = stored(known.join(asking.select("vector").distinct().withColumn("asked", F.lit(True)), "vector", "left")
                   .withColumn("asked", F.coalesce("asked", F.lit(False))), "approximations")

    # One more than k, since a row may find itself.
    wanted = k + 1
    of_query = Window.partitionBy("query")
    best = of_query.orderBy(F.col("lower").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_ = scan_approximations(known, wanted).withColumn("least", F.nth_value("lower", wanted).over(best))
    open_ = open_.where(F.col("least").isNull() | (F.col("upper") >= F.col("least")))
    open_ = stored(open_.withColumn("turn", F.row_number().over(of_query.orderBy(F.col("upper").desc(), "node"))), "candidates")

    def exact(pairs: DataFrame) -> DataFrame:
        """Read the vectors of these pairs."""
        left = known.where("asked").select(F.col("node").alias("query"), F.col("vector").alias("own"))
        product = F.aggregate(F.zip_with("own", "vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
        return (pairs.select("query", "node").join(known.select("node", "vector", "ids"), "node").join(left, "query")
                .select("query", product.alias("score"), "ids"))

    first = stored(exact(open_.where(F.col("turn") <= wanted)), "first")
    certain = first.groupBy("query").agg(F.min("score").alias("reached"))
    rest = exact(open_.where(F.col("turn") > wanted).join(certain, "query").where("upper >= reached"))
    by_score = of_query.orderBy(F.col("score").desc(), "vec_id")
    near = (first.unionByName(rest).select("query", "score", F.explode("ids").alias("vec_id"))
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= wanted))
    owners = asking.select(F.col("vec_id").alias("query_id"), "vector").join(known.select("vector", F.col("node").alias("query")), "vector")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (owners.select("query_id", "query").join(near, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
