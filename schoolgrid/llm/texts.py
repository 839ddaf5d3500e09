"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.session import bounded_broadcast, run_folder

# Text handled at a time, in bytes, so that a batch of long texts needs no more memory than one of short ones.
SLICE_BYTES = 2_000_000


def quoted(name: str) -> str:
    """A column name as select() takes it, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and go on from what was written.

    This cuts the lineage, so a lost executor costs no more than its tasks, and
    tells Spark the table's true size when it picks a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_sample(labelled: DataFrame, most: int) -> DataFrame:
    """About most rows, and never more, drawn by a hash of all columns; all rows of a smaller table."""
    step = -(-labelled.count() // most)
    picked = F.pmod(F.xxhash64(*map(quoted, labelled.columns)), F.lit(max(step, 1))) == 0
    return labelled.where(picked).limit(most)


def distinct_sample(rows: DataFrame, most: int, group: str) -> DataFrame:
    """About most different rows, and never more, the same number from each group as far as it has them.

    Rows are drawn by a hash of all columns.  Copies count as one row, so a
    common row takes no place from others, nor does a common group.
    """
    drawn = F.xxhash64(*map(quoted, rows.columns))
    sizes = rows.select(group, drawn.alias("drawn")).distinct().groupBy(group).agg(F.count("*").alias("size"))
    step = F.ceil(F.col("size") * sizes.count() / F.lit(most))
    picked = rows.join(bounded_broadcast(sizes), group).where(F.pmod(drawn, step) == 0)
    return picked.select(rows.columns).distinct().orderBy(drawn).limit(most)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, so that no part has much more than so many bytes of text.

    A single longer text is a part of its own.  A batch without rows gives none.
    """
    if not batch.num_rows:
        return
    column = batch[text]
    sizes = np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // most
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts[:-1], starts[1:]):
        yield batch.slice(a, b - a)
