"""Geocoding answers that are probably wrong: abroad, far from their town, or contradicting each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.functions.geo import distance_km, in_country

TOWN_KM = 25.0
SAME_ADDRESS_KM = 1.0
# Cells that medians are first counted in, per degree.
MEDIAN_CELLS = 1000
# Directions in which the outermost answers of an address are noted, and the least share of the
# distance to the farthest answer that the farthest of these has (cosine of half a step, less the
# error of a flat map).
DIRECTIONS = 16
SHARE = 0.9


def town(query: Column) -> Column:
    """City and province of a query text, stripped and lower-cased; null without a city."""
    parts = F.split(query, ",")
    city, province = (F.lower(TX.strip(F.try_element_at(parts, F.lit(i)))) for i in (-3, -2))
    return F.when(city != "", F.struct(city.alias("city"), province.alias("province")))


def medians(values: DataFrame) -> DataFrame:
    """Exact median of value per key, the mean of the middle two for an even number.

    Values are counted in narrow cells first, so that only those in the middle
    cells of a key are put in order.
    """
    values = values.withColumn("cell", F.floor(F.col("value") * MEDIAN_CELLS))
    of_key = Window.partitionBy("key")
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    before = F.sum("n").over(of_key.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    middle = (values.groupBy("key", "cell").agg(F.count(F.lit(1)).alias("n"))
              .select("key", "cell", "n", F.sum("n").over(of_key).alias("total"), F.coalesce(before, F.lit(0)).alias("before"))
              .where((F.col("before") < upper) & (F.col("before") + F.col("n") >= lower)))
    place = F.col("before") + F.row_number().over(Window.partitionBy("key", "cell").orderBy("value"))
    return (values.join(middle.drop("n"), ["key", "cell"]).withColumn("place", place)
            .where(F.col("place").isin(lower, upper)).groupBy("key").agg(F.avg("value").alias("median")))


def _town_centres(answers: DataFrame) -> DataFrame:
    axes = F.explode(F.array(*[F.struct(F.struct("town", F.lit(a).alias("axis")).alias("key"), F.col("at")[a].alias("value"))
                               for a in ("latitude", "longitude")]))
    found = medians(answers.where(F.col("town").isNotNull()).select(axes.alias("v")).select("v.*"))
    return found.groupBy(F.col("key.town").alias("town")).agg(F.struct(*[
        F.max(F.when(F.col("key.axis") == a, F.col("median"))).alias(a) for a in ("latitude", "longitude")]).alias("centre"))


def _contradicted(answers: DataFrame) -> DataFrame:
    """Places of an address (address, at) from which another answer for it is too far away.

    No answer is compared with all others: the outermost answers in a few
    directions tell nearly always whether one is too far away.  Only places
    where the farthest of these is just within the limit are compared with the
    outer places of their address.
    """
    address = F.struct("education_sector", "postcode", "address_key").alias("address")
    known = F.col("education_sector").isNotNull() & F.col("postcode").isNotNull() & (F.col("address_key") != "")
    places = answers.where(known).select(address, "at").distinct()
    east, north = F.col("at.longitude") * math.cos(math.radians(52)), F.col("at.latitude")
    turns = [2 * math.pi * i / DIRECTIONS for i in range(DIRECTIONS)]
    outermost = places.groupBy("address").agg(F.array(*[
        F.max_by("at", east * math.cos(t) + north * math.sin(t)) for t in turns]).alias("outermost"))
    far = F.array_max(F.transform("outermost", lambda o: distance_km(F.col("at"), o)))
    outer = places.join(outermost, "address").select("address", "at", far.alias("far")).where(F.col("far") > SHARE * SAME_ADDRESS_KM)
    sure = F.col("far") > SAME_ADDRESS_KM
    others = outer.select(F.col("address").alias("its_address"), F.col("at").alias("its_place"))
    close_calls = outer.where(~sure).join(others, (F.col("address") == F.col("its_address")) & (
        distance_km(F.col("at"), F.col("its_place")) > SAME_ADDRESS_KM), "left_semi")
    return outer.where(sure).unionByName(close_calls).select("address", "at")


def audit_coordinates(geocoded: DataFrame) -> DataFrame:
    """One row per answer with at least one fault: outside_country, far_from_town, contradicted.

    Rows without coordinates are no answers.  Answers outside the country have
    no other fault and count neither for their town nor against other answers.
    """
    answers = geocoded.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "geo_id", "education_sector", "postcode", TX.standardize_address("full_address").alias("address_key"),
        town(F.col("geocode_query")).alias("town"), F.struct("latitude", "longitude").alias("at"))
    inside = in_country(F.col("at.latitude"), F.col("at.longitude"))
    abroad = answers.where(~inside).select("geo_id", F.lit(True).alias("outside_country"), F.lit(False).alias("far_from_town"),
                                           F.lit(False).alias("contradicted"))
    answers = answers.where(inside).withColumn("address", F.struct("education_sector", "postcode", "address_key"))
    faulty = _contradicted(answers).withColumn("contradicted", F.lit(True))
    judged = answers.join(_town_centres(answers), "town", "left").join(faulty, ["address", "at"], "left").select(
        "geo_id", F.lit(False).alias("outside_country"),
        F.coalesce(distance_km(F.col("at"), F.col("centre")) > TOWN_KM, F.lit(False)).alias("far_from_town"),
        F.coalesce("contradicted", F.lit(False)).alias("contradicted"))
    return abroad.unionByName(judged.where("far_from_town or contradicted"))
