"""Exact ranks within groups that stay fast when one group holds a large share of all rows.

A ranking window partitioned by the group key sorts each group in one task.
Here the rows are range-partitioned on (group, order) instead, so a large group
is cut into many sorted chunks.  Each chunk is ranked locally, and its ranks are
offset by the number of rows of the same group in earlier chunks (a running sum
over a table with one row per group and chunk).  The result equals
``row_number()`` over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.session import materialize


def rank_within_groups(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                       chunks: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order within every group (end it with a unique
    column) for the ranks to be deterministic.  ``chunks`` is the number of
    partitions, by default the session's number of shuffle partitions.
    """
    by = [*[F.col(k) for k in keys], *order]
    spread = df.repartitionByRange(chunks, *by) if chunks else df.repartitionByRange(*by)
    spread = materialize(spread.withColumn("_chunk", F.spark_partition_id()))
    local = spread.withColumn("_local", F.row_number().over(Window.partitionBy("_chunk", *keys).orderBy(*order)))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy("_chunk", *keys).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .select("_chunk", *keys, "_offset"))
    return (local.join(offsets, ["_chunk", *keys])
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_chunk", "_local", "_offset"))
