"""Groups of linked rows: connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.session import run_folder


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and go on from what was written."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node and component.

    links: columns a and b, ids of linked nodes, in any order, repeated or not.
    Nodes without links are not listed.  Each round turns the links of every
    node towards its smallest neighbour, first those to larger nodes and then
    those to smaller ones, until the links form stars around the smallest node
    of each component; the rounds needed grow with the logarithm of the longest
    chain.  All joins are plain shuffle joins of stored tables, so Spark can
    split the partition of a node with very many links.
    """
    links = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = _stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "nearest")
        outward = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = _stored(outward.where("a != b").distinct(), "links")
        lowest = _stored(links.groupBy("a").agg(F.min("b").alias("to")), "lowest")
        inward = links.join(lowest, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = _stored(inward.union(lowest).distinct(), "links")
        # The same links as a round before: every component is a star.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
