"""Exact deduplication of texts that differ in white space only.

Copies of frequent texts are removed where they are read: a frequent-items
sketch (Misra and Gries) names the digests that may be frequent, their first
document and exact count are found in one small aggregation, and this bounded
table is broadcast.  All other digests take the ordinary way through a shuffle,
where no group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.llm.texts import quoted
from schoolgrid.session import materialize

# A digest in more than this share of all rows is always found by the sketch, which keeps
# at most 1 / HEAVY_SHARE digests; so many rows at most are broadcast.
HEAVY_SHARE = 0.001


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, in hexadecimal: the sketch can't compare binary values."""
    return F.sha2(normalized(text), 256)


def heavy_digests(digests: DataFrame) -> DataFrame:
    """First row and exact count of each digest that the frequent-items sketch names.

    digests: columns digest and row, a struct whose order decides which copy stays.
    """
    named = (digests.freqItems(["digest"], HEAVY_SHARE)
             .select(F.explode("digest_freqItems").alias("digest")))
    return (digests.join(F.broadcast(named), "digest")
            .groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("group_size")))


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Say of every document which copy of its text stays; one row per input row.

    Columns: doc_id, keep_id (the smallest doc_id with this text), group_size,
    kept, and text_sha256 of the normalised text.  A null text counts as empty.
    Among rows with the same doc_id and text exactly one is kept; a null doc_id
    comes after all others.  Other columns are not read.
    """
    rows = materialize(docs.select(
        F.col(quoted(doc_id)).alias("doc_id"), text_digest(F.col(quoted(text))).alias("digest"),
        F.monotonically_increasing_id().alias("position")))
    # Structs order null first, so whether the id is null goes before it.
    digests = rows.select("digest", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "position").alias("row"))
    heavy = materialize(heavy_digests(digests))
    common = digests.join(F.broadcast(heavy), "digest")
    group = Window.partitionBy("digest")
    rare = (digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
            .select("digest", "row", F.min("row").over(group).alias("first"), F.count("*").over(group).alias("group_size")))
    return common.unionByName(rare).select(
        "row.doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keep one document of each text, the one with the smallest doc_id, with all its columns unchanged.

    Texts are compared as in exact_duplicates; of rows with the same doc_id and
    text one stays, and a row without doc_id stays only if no copy has one.
    """
    order = F.struct(F.col(quoted(doc_id)).isNull().alias("unnamed"), F.col(quoted(doc_id)).alias("doc_id"))
    digests = materialize(docs.select(text_digest(F.col(quoted(text))).alias("digest"), order.alias("row")))
    heavy = materialize(heavy_digests(digests)).select(
        F.col("digest").alias("heavy_digest"), F.col("first").alias("heavy_first"))
    # The documents ride in one struct, so that no column of theirs can clash with these.
    tagged = docs.select(F.struct("*").alias("doc"), text_digest(F.col(quoted(text))).alias("digest"), order.alias("row"))
    left = (tagged.join(F.broadcast(heavy), F.col("digest") == F.col("heavy_digest"), "left")
            .where(F.col("heavy_first").isNull() | (F.col("row") == F.col("heavy_first"))))
    first = Window.partitionBy("digest").orderBy("row")
    return left.withColumn("place", F.row_number().over(first)).where("place = 1").select("doc.*")
