"""What closures did to accessibility: the nearest location of the same sector still in use on the next day.

The search starts within about a kilometre and goes on further away only for
closures that have nothing near, so few pairs are compared however many
locations there are.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolgrid.functions.geo import EARTH_RADIUS_KM, NORTH, distance_km, in_country
from schoolgrid.session import materialize

LOCATION = ["address_key", "postcode_cleaned"]
# Cells per degree, ever wider; the last cells and their neighbours hold the whole country.
CELLS_PER_DEGREE = [64, 16, 4, 1, 0.25]


def placed_histories(histories: DataFrame, lookup: DataFrame) -> DataFrame:
    """Periods of use of the locations that the lookup has a place within the country for."""
    places = lookup.where(in_country("latitude", "longitude")).select(
        "education_sector", "address_key", F.col("postcode").alias("postcode_upper"), F.struct("latitude", "longitude").alias("place"))
    return (histories.withColumn("postcode_upper", F.upper("postcode_cleaned"))
            .join(places, ["education_sector", "address_key", "postcode_upper"])
            .select("education_sector", *LOCATION, "period_start", "period_end", "place"))


def _cell(place: Column, per_degree: float, north: int | Column = 0, east: int | Column = 0) -> Column:
    return F.struct((F.floor(place["latitude"] * per_degree) + north).alias("row"), (F.floor(place["longitude"] * per_degree) + east).alias("column"))


def closure_impact(periods: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """For each period of use that ended in this time, the nearest other location of its sector in use the day after.

    periods: placed_histories.  Of equally near ones the lowest postcode and
    then address counts; without any, its columns are null.
    """
    periods = materialize(periods)
    place = F.col("place")
    open_ = periods.where(F.col("period_end").between(F.lit(first), F.lit(last))).select(
        "education_sector", *LOCATION, "period_end", "place")
    others = periods.select(F.col("education_sector").alias("sector"), *[F.col(c).alias(f"nearest_{c}") for c in LOCATION],
                            F.col("period_start").alias("start"), F.col("period_end").alias("until"), F.col("place").alias("other"))
    closure = ["education_sector", *LOCATION, "period_end", "place"]
    next_day = F.date_add("period_end", 1)
    in_use = (F.col("start") <= next_day) & (F.col("until").isNull() | (F.col("until") >= next_day))
    elsewhere = (F.col("nearest_address_key") != F.col("address_key")) | (F.col("nearest_postcode_cleaned") != F.col("postcode_cleaned"))
    found = []
    for per_degree in CELLS_PER_DEGREE:
        around = F.explode(F.array(*[_cell(place, per_degree, i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
        near = open_.withColumn("cell", around).join(
            others.withColumn("its_cell", _cell(F.col("other"), per_degree)),
            (F.col("education_sector") == F.col("sector")) & (F.col("cell") == F.col("its_cell")) & in_use & elsewhere)
        best = F.min(F.struct(distance_km(place, F.col("other")).alias("distance_km"), "nearest_postcode_cleaned", "nearest_address_key"))
        known = materialize(open_.join(near.groupBy(*closure).agg(best.alias("best")), closure, "left"))
        # Nothing outside the cells around a place is nearer than one cell's width.
        width = math.radians(1 / per_degree) * EARTH_RADIUS_KM * math.cos(math.radians(NORTH)) * 0.99
        sure = F.lit(per_degree == CELLS_PER_DEGREE[-1]) | F.coalesce(F.col("best.distance_km") < width, F.lit(False))
        found.append(known.where(sure))
        open_ = known.where(~sure).select(*closure)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("education_sector", *LOCATION, "period_end", "best.nearest_address_key", "best.nearest_postcode_cleaned", "best.distance_km")
