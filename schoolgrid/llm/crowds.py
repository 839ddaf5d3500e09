"""Comparison of all rows that share a key, however many they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.llm.texts import stored


def in_parts(rows: DataFrame, key: list[str], spread_by: str, most: int) -> DataFrame:
    """Cut the rows of each key into parts of about so many rows, and send every two parts to the same place.

    Adds place (a number per key), own and other: if within each key and place
    every row marked own is compared with every row marked other, each ordered
    pair of the key's rows is compared exactly once.  A key with few rows has a
    single place, where all rows are marked both ways.
    """
    crowded = stored(rows.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > most).select(
        *key, F.ceil(F.col("n") / most).cast("int").alias("parts")), "crowded")
    rows = rows.join(crowded, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64(spread_by), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    visit = lambda place, own, other: F.struct(place.alias("place"), own.alias("own"), other.alias("other"))
    visits = F.concat(
        F.transform(every, lambda q: visit(part * F.col("parts") + q, F.lit(True), q == part)),
        F.transform(F.filter(every, lambda q: q != part), lambda q: visit(q * F.col("parts") + part, F.lit(False), F.lit(True))))
    return rows.withColumn("visit", F.explode(visits)).select(
        *[c for c in rows.columns if c != "parts"], "visit.place", "visit.own", "visit.other")
