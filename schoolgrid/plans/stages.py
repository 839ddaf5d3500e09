"""Runs that can be stopped and started again: every finished stage is found and not repeated.

A stage's table lies in a folder named for the stage and for a fingerprint of
all it was made from: the files of the first inputs, settings such as the
reference date, and the fingerprints of the stages before it.  So a table is
used again exactly when it would come out the same.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from schoolgrid.session import Folder

# Written last: the columns of a finished table, which one without rows wouldn't tell.
COLUMNS = "_columns.json"


@dataclass
class Stage:
    """A finished table, where it lies, and the fingerprint of what it was made from."""

    table: DataFrame
    path: str
    fingerprint: str


def fingerprint(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file of the table does."""
    return fingerprint(Folder(spark, path).fingerprint())


class StagedRun:
    """The stages of one run, under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def stage(self, name: str, made_from: list[str | Stage], make: Callable[[], DataFrame],
              partition_by: list[str] | None = None, write: Callable[[DataFrame, str], None] | None = None,
              read: Callable[[str], DataFrame] | None = None) -> Stage:
        """The table of a stage, made and written only if no earlier run finished it.

        made_from: fingerprints, or stages.  Tables are Parquet unless write and read say otherwise.
        """
        mark = fingerprint(name, *(m.fingerprint if isinstance(m, Stage) else m for m in made_from))
        path = f"{self.folder}/{name}/{mark}"
        folder = Folder(self.spark, path)
        if not folder.has(COLUMNS):
            table = make()
            if write:
                write(table, path)
            else:
                table.write.mode("overwrite").parquet(path, partitionBy=partition_by)
            folder.write(COLUMNS, table.schema.json())
        schema = T.StructType.fromJson(json.loads(folder.read(COLUMNS)))
        return Stage((read or self.spark.read.schema(schema).parquet)(path), path, mark)
