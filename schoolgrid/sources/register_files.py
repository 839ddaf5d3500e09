"""The register as it is delivered: CSV files with their own headers and no record numbers.

A record's number is its position over all files, taken in path order.  It
decides ties later on, so it is fixed once, in a written table.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolgrid.sources import tables as S
from schoolgrid.sources.csv_records import numbered_records

# Texts that stand for a missing value, quoted or not.
MISSING = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a delivery by their header: Spark gives all files of one read the columns of the first."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in map(unquote, spark.read.text(path).inputFiles()):
        layouts.setdefault(tuple(spark.read.option("header", True).csv(file).columns), []).append(file)
    return layouts


def load_register_files(spark: SparkSession, path: str, out_dir: str, missing: list[str] = MISSING) -> DataFrame:
    """Load delivered register files into a table with a record_no, and return that table.

    Headers may be in upper or lower case, in any order and with further
    columns, also from file to file; a file that lacks a required column is
    refused.  All fields stay text as written, but for the texts in missing.

    A large file is read by many tasks, also where its values span lines.
    """
    layouts = _by_header(spark, path)
    fields = [S.text_csv_fields("text", headers, S.REGISTER_TEXT_COLUMNS, path=files, rename=str.lower)
              for headers, files in layouts.items()]
    records = numbered_records(spark, list(layouts.values()), out_dir)
    parts = [records.where(F.col("layout") == layout).select("record_no", read) for layout, read in enumerate(fields)]
    texts = [F.when(~F.col(c).isin(missing), F.col(c)).alias(c) for c in S.REGISTER_TEXT_COLUMNS]
    register = functools.reduce(DataFrame.unionByName, [part.select("record_no", *texts) for part in parts])
    return S.write_parquet(register, f"{out_dir}/register")
