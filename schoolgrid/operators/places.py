"""Sector locations that are one place under different spellings of its address.

Spellings are compared within a sector, a postcode and the digits of the
address, by the same edit similarity as the address match.  A place is a
group of spellings linked directly or through others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.operators.components import connected_components
from schoolgrid.operators.matching import THRESHOLD, similar_pairs
from schoolgrid.session import materialize

SPELLING = ["education_sector", "postcode_cleaned", "address_key"]


def link_duplicates(locations: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Place of every location: place_id, its lowest line_no, and place_rows, its number of rows.

    A location without a postcode or an address key is a place of its own.
    """
    rows = locations.select("line_no", "education_sector", "postcode_cleaned",
                            TX.standardize_address("full_address").alias("address_key"))
    named = (F.col("postcode_cleaned") != "") & (F.col("address_key") != "")
    spellings = materialize(rows.where(named).groupBy(*SPELLING).agg(F.min("line_no").alias("first"), F.count(F.lit(1)).alias("n")))
    digits = F.regexp_replace("address_key", "[^0-9]", "")
    block = F.concat_ws(" ", "postcode_cleaned", digits)  # stands where the address match has the postcode
    left = spellings.select(F.col("first").alias("line_no"), "education_sector", block.alias("postcode_vest"), "address_key")
    right = spellings.select(F.col("first").alias("first_geo_id"), "education_sector", block.alias("postcode"), "address_key",
                             F.lit(None).alias("latitude"), F.lit(None).alias("longitude"))
    links = similar_pairs(left, right, threshold).select(F.col("line_no").alias("a"), F.col("first_geo_id").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "first")
    placed = spellings.join(groups, "first", "left").withColumn("place_id", F.coalesce("component", "first"))
    sizes = placed.groupBy("place_id").agg(F.sum("n").alias("place_rows"))
    places = placed.join(sizes, "place_id").select(*SPELLING, "place_id", "place_rows")
    return (rows.where(named).join(places, SPELLING).select("line_no", "place_id", "place_rows")
            .unionByName(rows.where(~named).select("line_no", F.col("line_no").alias("place_id"), F.lit(1).cast("long").alias("place_rows"))))
