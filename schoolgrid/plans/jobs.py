"""The register jobs: each reads its inputs, writes its stage tables and reports, and returns them.

A job writes every table once and reads it back for the steps that follow,
which cuts the lineage (a lost executor recomputes from the written table,
not from the raw register) and keeps reports from recomputing the table.
Output folders are arguments; nothing here picks a location on its own.  The
whole chain, started again in its folder, goes on after the last finished stage.

Job chain::

    register --clean_organizations--> clean table --sector_locations--> sector tables
    sector tables --geocode_locations--> geocoded tables
    sector tables + lookup --refine_locations--> map points (CSV per sector)
    register --audit_register--> audit report
    programme file --clean_programmes--> clean programme table
"""

from __future__ import annotations

import datetime as _dt
import logging
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.functions import dates as D
from schoolgrid.functions import status as ST
from schoolgrid.functions import text as TX
from schoolgrid.operators import cleaning, dedupe, geocode, histories, lifetime, matching, profile, reports
from schoolgrid.operators.classify import SECTORS
from schoolgrid.plans.stages import Stage, StagedRun, file_fingerprint, fingerprint
from schoolgrid.sources import tables as S
from schoolgrid.sources.register_files import load_register_files

log = logging.getLogger(__name__)
Result = TypeVar("Result")

# Columns of a map export, in the order the desktop map tool expects.
EXPORT_COLUMNS = [
    "nr_administratie", "code_functie", "code_soort", "naam_volledig", "full_address",
    "postcode_vest", "naam_plaats_vest", "provincie_vest", "location_status", "facility_type",
    "years_of_operation", "decade_opened", "decade_closed", "operation_period",
    "dt_in_bedrijf", "dt_uit_bedrijf",
]
COORDINATE_COLUMNS = ["latitude", "longitude"]

REFINED_COLUMNS = [
    "line_no", "education_sector", "nr_administratie", "code_functie", "code_soort",
    "naam_volledig", "full_address", "postcode_vest", "naam_plaats_vest", "provincie_vest",
    "location_status", "facility_type", "years_of_operation", "decade_opened", "decade_closed",
    "operation_period", "dt_in_bedrijf", "dt_uit_bedrijf", "latitude", "longitude",
]

# Columns of the sector tables made straight from delivered files.
FILE_LOCATION_COLUMNS = [
    "record_no", "education_sector", "nr_administratie", "location_type", "function_type", "naam_volledig",
    "full_address", "postcode_vest", "postcode_cleaned", "naam_plaats_vest", "provincie_vest",
    "dt_in_bedrijf", "dt_uit_bedrijf", "temporal_status",
]

EXPORT_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c == "years_of_operation"
                  else T.DateType() if c.startswith("dt_") else T.StringType())
    for c in EXPORT_COLUMNS
])


@dataclass
class CleanOrganizations:
    clean: DataFrame
    unknown_codes: DataFrame
    summary: DataFrame


def clean_organizations(spark: SparkSession, register_path: str, book: DataFrame, out_dir: str,
                        as_of: _dt.date) -> CleanOrganizations:
    """Clean the raw register and write the clean table, the unknown-code warning and the summary."""
    register = S.read_register(spark, register_path)
    clean = S.write_parquet(cleaning.clean_organizations(register, book, as_of), f"{out_dir}/clean_organizations")
    # A clean row has sector '' exactly when its code is not in the book.
    unknown = (clean.where(F.col("education_sector") == "").groupBy("code_soort")
               .agg(F.count(F.lit(1)).alias("rows")))
    unknown = S.write_parquet(unknown, f"{out_dir}/unknown_codes")
    if n_codes := unknown.count():
        log.warning("%d codes outside the code book; see %s/unknown_codes", n_codes, out_dir)
    summary = S.write_parquet(reports.organization_summary(clean), f"{out_dir}/organization_summary")
    return CleanOrganizations(clean, unknown, summary)


def clean_programmes(spark: SparkSession, programmes_path: str, out_dir: str,
                     as_of: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Clean the programme file (Windows-1252 when CSV) and write the table and its summary."""
    raw = S.read_programmes(spark, programmes_path)
    clean = S.write_parquet(cleaning.clean_programmes(raw, as_of), f"{out_dir}/clean_programmes")
    summary = S.write_parquet(reports.programme_summary(clean), f"{out_dir}/programme_summary")
    return clean, summary


@dataclass
class SectorTables:
    locations: DataFrame
    removed: DataFrame
    summary: DataFrame


def sector_locations(clean: DataFrame, book: DataFrame, out_dir: str) -> SectorTables:
    """Split the clean table into sector tables, one folder per sector with rows.

    Sectors without rows get no folder.  Also writes rows removed per sector
    and the sector summary.
    """
    locs = S.write_parquet(dedupe.sector_locations(clean, book), f"{out_dir}/sector_locations",
                       partition_by=["education_sector"])
    locs = locs.select(*dedupe.SECTOR_LOCATION_COLUMNS)
    removed = S.write_parquet(dedupe.rows_removed(clean, book, locs), f"{out_dir}/duplicates_removed")
    summary = S.write_parquet(reports.sector_summary(locs), f"{out_dir}/sector_summary")
    return SectorTables(locs, removed, summary)


def sectors_from_files(spark: SparkSession, path: str, book: DataFrame, out_dir: str, as_of: _dt.date) -> DataFrame:
    """Load delivered register files and split them into sector tables, one folder per sector with rows.

    The files are not cleaned first: addresses are built here, postcodes stay
    as read, and dates may be day-first or year-first.
    """
    register = load_register_files(spark, path, f"{out_dir}/loaded").withColumnRenamed("record_no", "line_no")
    records = register.withColumns({
        "full_address": TX.build_address_fallback("naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest"),
        "dt_in_bedrijf": D.parse_inferred("dt_in_bedrijf"),
        "dt_uit_bedrijf": D.open_end(D.parse_inferred("dt_uit_bedrijf")),
    }).withColumn("is_active", ST.is_active("dt_uit_bedrijf", as_of))
    kept = dedupe.keep_latest(dedupe.split_by_sector(records, book)).withColumnRenamed("line_no", "record_no")
    written = S.write_parquet(kept.select(*FILE_LOCATION_COLUMNS), f"{out_dir}/sector_locations", ["education_sector"])
    return written.select(*FILE_LOCATION_COLUMNS)


def location_histories(clean: DataFrame, book: DataFrame, out_dir: str) -> DataFrame:
    """Write the periods of use of every location, and how many records were left out and why."""
    records = histories.location_records(clean, book)
    S.write_parquet(histories.left_out_records(records), f"{out_dir}/left_out_records")
    return S.write_parquet(histories.location_histories(records), f"{out_dir}/location_histories")


GEOCODED_COLUMNS = ["line_no", "education_sector", "full_address", "postcode_vest", "geocode_query", "latitude", "longitude"]


@dataclass
class Geocoded:
    locations: DataFrame
    coverage: DataFrame


def geocode_locations(locations: DataFrame, service, out_dir: str, answered_path: str | None = None,
                      at_once: int = geocode.QUERIES_AT_ONCE) -> Geocoded:
    """Geocode every non-primary location through a service, each distinct query once.

    Results are kept in ``answered_path`` after every ``at_once`` queries; a
    later run with the same folder sends only queries that have no result yet.
    """
    located = geocode.location_queries(locations)
    queries = located.select(F.col("geocode_query").alias("query"))
    results = geocode.answer_queries(queries, service, answered_path or f"{out_dir}/answered_queries", at_once)
    out = geocode.attach_results(located, results).select(*GEOCODED_COLUMNS)
    out = S.write_parquet(out, f"{out_dir}/geocoded_locations", partition_by=["education_sector"])
    out = out.select(*GEOCODED_COLUMNS)
    points = out.select("education_sector", "latitude")
    coverage = S.write_parquet(profile.geocode_coverage(points), f"{out_dir}/geocode_coverage")
    return Geocoded(out, coverage)


def geocoded_lookup(geocoded: DataFrame) -> DataFrame:
    """A matching lookup built from this library's own geocoded tables (one row per location)."""
    g = geocoded.select(F.col("line_no").alias("geo_id"), "education_sector", "full_address",
                        F.col("postcode_vest").alias("postcode"), "latitude", "longitude")
    return matching.coordinate_lookup(g)


def map_points(locations: DataFrame, book: DataFrame, coordinates: DataFrame | None, as_of: _dt.date) -> DataFrame:
    """Every sector location with lifetime fields and its coordinates, if any; without coordinates they are null."""
    life = lifetime.lifetime_fields(locations, book, as_of)
    if coordinates is None:
        return life.withColumns({c: F.lit(None).cast("double") for c in COORDINATE_COLUMNS}).select(*REFINED_COLUMNS)
    return life.join(coordinates.select("line_no", *COORDINATE_COLUMNS), "line_no", "left").select(*REFINED_COLUMNS)


def refine(locations: DataFrame, book: DataFrame, lookup: DataFrame | None, as_of: _dt.date) -> DataFrame:
    """Map points: every sector location with lifetime fields and matched coordinates."""
    return map_points(locations, book, matching.attach_coordinates(locations, lookup) if lookup is not None else None, as_of)


def for_each_sector(work: Callable[[str], Result], at_once: int = 1) -> dict[str, Result]:
    """Do the work of every sector, whatever fails in another one; failures are raised together at the end."""
    done, errors = {}, []
    with ThreadPoolExecutor(at_once) as pool:
        for sector, result in [(s, pool.submit(work, s)) for s in SECTORS]:
            try:
                done[sector] = result.result()
            except Exception as error:
                log.error("sector %s failed", sector, exc_info=error)
                errors.append(error)
    if errors:
        raise ExceptionGroup(f"some sectors failed; finished: {', '.join(done) or 'none'}", errors)
    return done


def export_points(points: DataFrame, out_dir: str) -> dict[str, str]:
    """Write one CSV per sector with a header: the 16 export columns, plus coordinates outside primary.

    Each sector is written on its own, so a failure in one sector is logged
    and does not stop the others; with points partitioned by sector each
    export reads only its own partition.  Returns the folder of every
    written sector.
    """
    def export(sector: str) -> str:
        cols = EXPORT_COLUMNS + ([] if sector == "primary" else COORDINATE_COLUMNS)
        path = f"{out_dir}/{sector}"
        S.write_csv(points.where(F.col("education_sector") == sector).select(*cols), path)
        return path

    return for_each_sector(export)


def read_export(spark: SparkSession, path: str, with_coordinates: bool) -> DataFrame:
    """Read back an exported sector CSV with its declared types."""
    schema = EXPORT_SCHEMA
    if with_coordinates:
        schema = T.StructType(EXPORT_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in COORDINATE_COLUMNS])
    return S.read_csv_as(spark, path, schema)


@dataclass
class Refined:
    points: DataFrame
    summary: DataFrame
    exports: dict[str, str]


def refine_locations(locations: DataFrame, book: DataFrame, lookup: DataFrame | None, out_dir: str,
                     as_of: _dt.date) -> Refined:
    """Build, write and export the map points of all four sectors, with their summary."""
    points = S.write_parquet(refine(locations, book, lookup, as_of), f"{out_dir}/map_points",
                         partition_by=["education_sector"])
    points = points.select(*REFINED_COLUMNS)
    exports = export_points(points, f"{out_dir}/exports")
    summary = S.write_parquet(reports.refined_summary(points), f"{out_dir}/refined_summary")
    return Refined(points, summary, exports)


def audit_register(spark: SparkSession, register_path: str, book: DataFrame, out_dir: str) -> DataFrame:
    """Audit the raw register (read with its declared all-text schema) and write the report."""
    register = S.read_register(spark, register_path)
    return S.write_parquet(reports.audit_register(register, book), f"{out_dir}/audit_register")


@dataclass
class MapPoints:
    """The stage tables of a whole run; points, and what was exported, per sector."""

    clean: Stage
    sectors: Stage
    points: dict[str, Stage]
    exports: dict[str, Stage]

    def all_points(self) -> DataFrame:
        first, *more = (s.table for s in self.points.values())
        for table in more:
            first = first.unionByName(table)
        return first


def register_to_map_points(spark: SparkSession, register_path: str, book_path: str, service,
                           out_dir: str, as_of: _dt.date, answered_path: str | None = None) -> MapPoints:
    """The whole chain from raw register to map points, writing every stage table and report.

    A location's coordinates are those of its standardised address in this
    run's own geocoding results.  Every sector is geocoded, refined and exported
    on its own, so a failure in one leaves the others finished; it is raised at
    the end.  Started again in the same folder, a run repeats no finished stage
    and asks for no answered query.
    """
    run, book = StagedRun(spark, out_dir), S.read_codebook(spark, book_path)
    given = fingerprint(file_fingerprint(spark, register_path), file_fingerprint(spark, book_path), as_of)
    answers = answered_path or f"{out_dir}/answered_queries"

    clean = run.stage("clean_organizations", [given], lambda: cleaning.clean_organizations(S.read_register(spark, register_path), book, as_of))
    run.stage("unknown_codes", [clean], lambda: clean.table.where("education_sector = ''").groupBy("code_soort").agg(F.count("*").alias("rows")))
    run.stage("organization_summary", [clean], lambda: reports.organization_summary(clean.table))
    sectors = run.stage("sector_locations", [clean], lambda: dedupe.sector_locations(clean.table, book), ["education_sector"])
    locations = sectors.table.select(*dedupe.SECTOR_LOCATION_COLUMNS)
    run.stage("duplicates_removed", [sectors], lambda: dedupe.rows_removed(clean.table, book, locations))
    run.stage("sector_summary", [sectors], lambda: reports.sector_summary(locations))

    one_asks = threading.Lock()  # sectors share addresses, whose queries are sent once

    def geocoded(rows: DataFrame) -> DataFrame:
        located = geocode.location_queries(rows)
        with one_asks:
            results = geocode.answer_queries(located.select(F.col("geocode_query").alias("query")), service, answers)
        return geocode.attach_results(located, results).select(*GEOCODED_COLUMNS)

    def publish(sector: str) -> tuple[Stage, Stage]:
        rows = locations.where(F.col("education_sector") == sector)
        if sector == matching.PRIMARY:
            made_from, coordinates = [sectors], None
        else:
            found = run.stage(f"geocoded_locations/{sector}", [sectors], lambda: geocoded(rows))
            run.stage(f"geocode_coverage/{sector}", [found], lambda: profile.geocode_coverage(found.table))
            # Every location finds its own address, so no similar one is ever needed.
            made_from, coordinates = [found], matching.match_exact(rows, geocoded_lookup(found.table))
        points = run.stage(f"map_points/{sector}", made_from, lambda: map_points(rows, book, coordinates, as_of))
        run.stage(f"refined_summary/{sector}", [points], lambda: reports.refined_summary(points.table))
        columns = EXPORT_COLUMNS + ([] if sector == matching.PRIMARY else COORDINATE_COLUMNS)
        export = run.stage(f"exports/{sector}", [points], lambda: points.table.select(*columns), write=S.write_csv,
                           read=lambda path: read_export(spark, path, sector != matching.PRIMARY))
        return points, export

    done = for_each_sector(publish, at_once=len(SECTORS))
    return MapPoints(clean, sectors, {s: d[0] for s, d in done.items()}, {s: d[1] for s, d in done.items()})
