"""Map layers of past days: the map that the register as of each day would have given.

A register record is valid from one day to another.  All records are cleaned
once and stay single rows with the days on which each of them is the latest of
its address.  Only the map points have a row for every day, and they are matched
with the day as part of the key.  So the register is read once, however many
layers are made, and a record that is not valid on a day cannot touch that
day's layer.
"""

from __future__ import annotations

import datetime as _dt
import functools
import operator
import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schoolgrid.functions import dates as D
from schoolgrid.functions import text as TX
from schoolgrid.operators import cleaning, dedupe, geocode, lifetime, matching
from schoolgrid.operators.classify import SECTORS
from schoolgrid.plans import jobs
from schoolgrid.plans.stages import StagedRun, file_fingerprint, fingerprint
from schoolgrid.sources import tables as S

DAY = "snapshot_day"
DAYS = "snapshot_days"
# Parts in which the records of an address are compared first: one with very many records is the work of many tasks.
PARTS = 64
# What a record is in the sector tables, but for what depends on the day.
LOCATION_COLUMNS = [c for c in dedupe.SECTOR_LOCATION_COLUMNS if c not in ("is_active", "temporal_status")]


def _latest_on_days(records: DataFrame, flags: list[str], group: list[str]) -> DataFrame:
    """Leave each record the days without a more recent valid record in its group, and drop records without any."""
    before = Window.partitionBy(*group).orderBy(*dedupe.recency_order()).rowsBetween(Window.unboundedPreceding, -1)
    left = records.withColumns({f: F.col(f) & ~F.coalesce(F.max(f).over(before), F.lit(False)) for f in flags})
    return left.where(functools.reduce(operator.or_, map(F.col, flags)))


def snapshot_locations(register: DataFrame, book: DataFrame, days: list[_dt.date]) -> DataFrame:
    """The sector tables of all days: each record once, with the days on which it is the latest valid one of its address.

    A record is valid from its begin date to its end date, both included; without a begin date it never is.
    """
    begin, end = D.parse_dmy("dt_begin_record"), D.parse_dmy("dt_einde_record")
    flags = {f"_valid_{i}": day for i, day in enumerate(days)}
    valid = register.withColumns({f: F.coalesce((begin <= F.lit(day)) & (end.isNull() | (end >= F.lit(day))), F.lit(False))
                                  for f, day in flags.items()})
    records = dedupe.split_by_sector(cleaning.clean_organizations(valid, book, days[0], keep=list(flags)), book)
    records = records.select(*LOCATION_COLUMNS, *flags, F.pmod(F.xxhash64("line_no"), F.lit(PARTS)).alias("_part"))
    latest = _latest_on_days(records, list(flags), [*dedupe.ADDRESS_KEY, "_part"])
    latest = _latest_on_days(latest, list(flags), dedupe.ADDRESS_KEY)
    on = F.array_compact(F.array(*[F.when(F.col(f), F.lit(day)) for f, day in flags.items()]))
    return latest.select(*LOCATION_COLUMNS, on.alias(DAYS))


def each_day(locations: DataFrame) -> DataFrame:
    """A row for every day of a location."""
    return locations.withColumn(DAY, F.explode(DAYS)).drop(DAYS)


def _own_coordinates(located: DataFrame) -> DataFrame:
    """Coordinates by day, postcode and standardised address: those of the last location that has them."""
    keyed = located.select("line_no", "postcode_vest", TX.standardize_address("full_address").alias("address_key"),
                           *jobs.COORDINATE_COLUMNS, DAYS)
    return (each_day(keyed.where("address_key != ''"))
            .groupBy(DAY, "postcode_vest", "address_key").agg(F.max_by(F.struct(*jobs.COORDINATE_COLUMNS), "line_no").alias("at")))


def snapshot_map_points(spark: SparkSession, register_path: str, book_path: str, service, out_dir: str,
                        days: list[_dt.date]) -> DataFrame:
    """Write the map points of every day and sector, one table each, and return all of them.

    All dates count as of the day of the layer: a location that closes later is
    active on it.  Each distinct query is sent to the service once for all days.
    A failure in one sector leaves the others finished and is raised at the end.
    Started again in the same folder, a run repeats no finished sector and asks
    for no answered query.
    """
    run, book = StagedRun(spark, out_dir), S.read_codebook(spark, book_path)
    given = fingerprint(file_fingerprint(spark, register_path), file_fingerprint(spark, book_path), days)
    sectors = run.stage("locations_with_days", [given], lambda: snapshot_locations(S.read_register(spark, register_path), book, days),
                        ["education_sector"])
    one_asks = threading.Lock()

    def points(sector: str) -> DataFrame:
        rows = sectors.table.where(F.col("education_sector") == sector)
        keyed = rows.withColumn("address_key", TX.standardize_address("full_address"))
        life = lifetime.lifetime_fields(each_day(keyed), book, F.col(DAY))
        if sector == matching.PRIMARY:
            return life.withColumns({c: F.lit(None).cast("double") for c in jobs.COORDINATE_COLUMNS}).select(DAY, *jobs.REFINED_COLUMNS)
        located = geocode.location_queries(rows)
        with one_asks:
            answers = geocode.answer_queries(located.select(F.col("geocode_query").alias("query")), service, f"{out_dir}/answered_queries")
        own = _own_coordinates(geocode.attach_results(located, answers))
        return (life.join(own, [DAY, "postcode_vest", "address_key"], "left")
                .select(DAY, *[c for c in jobs.REFINED_COLUMNS if c not in jobs.COORDINATE_COLUMNS], "at.*")
                .select(DAY, *jobs.REFINED_COLUMNS))

    done = jobs.for_each_sector(lambda s: run.stage(f"map_points/{s}", [sectors], lambda: points(s), [DAY]), at_once=len(SECTORS))
    first, *more = (s.table.select(DAY, *jobs.REFINED_COLUMNS) for s in done.values())
    for table in more:
        first = first.unionByName(table)
    return first
