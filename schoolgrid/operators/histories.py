"""When each school location was in use, rebuilt from all of its historical records.

A location is a sector, a standardised address and a postcode.  Its records
are periods from opening to closing day; those that overlap, share a day or
follow on the next day join into one period of use.

Plan shape.  Records are first reduced to one row per location, opening day
and institution, with map-side partial results, and the periods are found over
one row per location and opening day.  So the rows sorted together are bounded
by the days of the calendar, even where one address holds a large share of the
register.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.operators import dedupe
from schoolgrid.session import materialize

LOCATION = ["education_sector", "address_key", "postcode_cleaned"]
STILL_OPEN = _dt.date(9999, 12, 31)


def _left_out() -> Column:
    """Why a record says nothing about a location's use, or null when it does."""
    return (F.when(F.col("address_key") == "", F.lit("no address"))
             .when(F.col("postcode_cleaned") == "", F.lit("no postcode"))
             .when(F.col("dt_in_bedrijf").isNull(), F.lit("no opening date"))
             .when(F.col("dt_uit_bedrijf") < F.col("dt_in_bedrijf"), F.lit("closed before it opened")))


def location_records(clean: DataFrame, book: DataFrame) -> DataFrame:
    """Clean records with a recognised code, their location, and the reason to leave them out, if any."""
    filed = dedupe.split_by_sector(clean, book).withColumn("address_key", TX.standardize_address("full_address"))
    return filed.select(*LOCATION, "nr_administratie", "dt_in_bedrijf", "dt_uit_bedrijf",
                        _left_out().alias("left_out"))


def left_out_records(records: DataFrame) -> DataFrame:
    """How many records the histories leave out, per reason; the first reason that holds counts."""
    return (records.where(F.col("left_out").isNotNull())
            .groupBy(F.col("left_out").alias("reason")).agg(F.count(F.lit(1)).alias("records")))


def location_histories(records: DataFrame) -> DataFrame:
    """One row per location and period of use; period_end is null while one of its records is still open.

    records counts repeated records each time; institutions counts distinct ids.
    """
    days = materialize(
        records.where(F.col("left_out").isNull())
        .groupBy(*LOCATION, "nr_administratie", F.col("dt_in_bedrijf").alias("start"))
        .agg(F.max(F.coalesce("dt_uit_bedrijf", F.lit(STILL_OPEN))).alias("end"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy(*LOCATION).orderBy("start")
    earlier = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = (days.groupBy(*LOCATION, "start").agg(F.max("end").alias("end"))
              .withColumn("in_use_until", earlier)
              .withColumn("opens", F.col("in_use_until").isNull() | (F.col("start") > F.date_add("in_use_until", 1)))
              .withColumn("period_start", F.max(F.when(F.col("opens"), F.col("start"))).over(in_order))
              .select(*LOCATION, "start", "period_start"))
    end = F.max("end")
    return (days.join(starts, [*LOCATION, "start"]).groupBy(*LOCATION, "period_start")
            .agg(F.when(end < F.lit(STILL_OPEN), end).alias("period_end"), F.sum("n").alias("records"),
                 F.count_distinct("nr_administratie").alias("institutions")))


def yearly_changes(histories: DataFrame, first: int, last: int) -> DataFrame:
    """Periods that began, ended and were open at the end of each year, per sector, zeros included.

    One pass: every year is a set of conditional counts of the same aggregate.
    """
    def of_year(year: int) -> Column:
        new_year = F.lit(_dt.date(year + 1, 1, 1))
        open_then = (F.col("period_start") < new_year) & (F.col("period_end").isNull() | (F.col("period_end") >= new_year))
        return F.struct(F.lit(year).alias("year"), F.count_if(F.year("period_start") == year).alias("opened"),
                        F.count_if(F.year("period_end") == year).alias("closed"),
                        F.count_if(open_then).alias("open_at_year_end"))

    counts = histories.groupBy("education_sector").agg(F.array(*map(of_year, range(first, last + 1))).alias("years"))
    return counts.select("education_sector", F.inline("years"))
