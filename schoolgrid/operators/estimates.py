"""Estimated coordinates for map points without their own, from trustworthy geocoding answers nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.functions.geo import in_country
from schoolgrid.operators.coordinate_audit import audit_coordinates, medians, town
from schoolgrid.session import materialize

AXES = ["latitude", "longitude"]
# Where an estimate comes from, the best first.
SOURCES = ["address", "postcode", "town"]


def _area(source: str, first, second=None):
    """An area that answers and points can share; null when its first part is empty."""
    second = F.lit("") if second is None else second
    return F.when((first != "") & second.isNotNull(), F.struct(F.lit(source).alias("source"), first.alias("first"), second.alias("second")))


def _areas(postcode, address_key, town_):
    """The areas of a row, in the order of SOURCES."""
    return F.array(F.when(postcode != "", _area("address", address_key, postcode)), _area("postcode", postcode),
                   _area("town", town_["city"], town_["province"]))


def complete_coordinates(points: DataFrame, geocoded: DataFrame) -> DataFrame:
    """line_no, education_sector, position_source, latitude and longitude of every map point.

    A point within the country keeps its place ('matched').  Others get the
    median of the answers for their address, else for their postcode, else for
    their town; without any ('none') coordinates are null.  Answers that the
    coordinate audit finds fault with don't count.
    """
    trusted = geocoded.where("latitude IS NOT NULL AND longitude IS NOT NULL").join(audit_coordinates(geocoded), "geo_id", "left_anti")
    areas = F.explode(_areas(F.col("postcode"), TX.standardize_address("full_address"), town(F.col("geocode_query")))).alias("area")
    answers = trusted.select(*AXES, areas).where("area IS NOT NULL")

    matched = F.coalesce(in_country(*AXES), F.lit(False))
    strip = lambda c: F.coalesce(F.lower(TX.strip(c)), F.lit(""))
    own_town = F.struct(strip("naam_plaats_vest").alias("city"), strip("provincie_vest").alias("province"))
    rows = materialize(points.select("line_no", "education_sector", matched.alias("matched"), *AXES, _areas(
        F.coalesce("postcode_vest", F.lit("")), TX.standardize_address("full_address"), own_town).alias("areas")))
    asked = rows.where("NOT matched").select("line_no", F.explode("areas").alias("area")).where("area IS NOT NULL")

    wanted = answers.join(asked.select("area").distinct(), "area", "left_semi")
    axis = F.explode(F.array(*[F.struct(F.struct("area", F.lit(a).alias("axis")).alias("key"), F.col(a).alias("value")) for a in AXES]))
    middle = medians(wanted.select(axis.alias("v")).select("v.*")).groupBy(F.col("key.area").alias("area")).agg(
        *[F.max(F.when(F.col("key.axis") == a, F.col("median"))).alias(a) for a in AXES])
    order = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("area.source"))
    best = asked.join(middle, "area").groupBy("line_no").agg(
        F.min(F.struct(order.alias("order"), F.col("area.source").alias("source"), *AXES)).alias("best"))
    joined = rows.join(best, "line_no", "left")
    return joined.select("line_no", "education_sector",
                         F.when(F.col("matched"), "matched").otherwise(F.coalesce("best.source", F.lit("none"))).alias("position_source"),
                         *[F.when(F.col("matched"), F.col(a)).otherwise(F.col(f"best.{a}")).alias(a) for a in AXES])
