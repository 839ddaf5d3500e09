"""Bring the map up to date after register changes.

The changes are merged into the stored sector tables, and every sector then
gets its map table: coordinates from the lookup of known addresses, and from
the geocoding service only for addresses that the lookup does not know.  Each
sector reads its own part of the tables and is written on its own, so a failure
in one leaves the others finished.

A run is known by its folder.  Started again there, it goes on with the stored
tables and with the answers it already has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.operators import geocode, lifetime, matching
from schoolgrid.plans import jobs
from schoolgrid.session import materialize
from schoolgrid.sources import tables as S
from schoolgrid.streaming import changes as CH

MAP_COLUMNS = [
    "education_sector", "full_address", "postcode_cleaned", "line_no", "change_id", "change_kind",
    "nr_administratie", "code_functie", "code_soort", "naam_volledig", "postcode_vest", "naam_plaats_vest",
    "provincie_vest", *lifetime.LIFETIME_COLUMNS, "dt_in_bedrijf", "dt_uit_bedrijf", "latitude", "longitude",
]


def _coordinates(rows: DataFrame, lookup: DataFrame, service, answered_path: str) -> DataFrame:
    """line_no, latitude and longitude of every non-primary row; a match counts even with null coordinates."""
    matches = materialize(matching.match_cascade(rows, lookup))
    known = F.col("match_method").isNotNull()
    unknown = geocode.location_queries(rows.join(matches.where(~known), "line_no", "left_semi"))
    answers = geocode.answer_queries(unknown.select(F.col("geocode_query").alias("query")), service, answered_path)
    place = ["line_no", "latitude", "longitude"]
    return matches.where(known).select(*place).unionByName(geocode.attach_results(unknown, answers).select(*place))


def refresh_map_points(locations: DataFrame, changes: DataFrame, book: DataFrame, lookup: DataFrame, service,
                       out_dir: str, as_of: _dt.date) -> DataFrame:
    """Merge the changes into the sector tables and write every sector's map points; returns all of them.

    locations are the sector tables before the changes; they are read in the
    first run of a folder only.  change_kind tells whether a row's address is
    new, its record was replaced by a change, or it is unchanged; new and
    replaced rows are also written as the table change_list.  Rejected changes
    go to feed/quarantine with their reason.
    """
    spark = changes.sparkSession
    store = CH.SectorStore(spark, f"{out_dir}/sector_tables")
    if not store.versions():
        store.initialize(locations)
    CH.upsert_changes(store, changes, book, as_of, CH.FeedFolders(f"{out_dir}/feed"), batch_id=0)
    kind = (F.when(F.col("is_new_key"), "new").when(F.col("change_id").isNotNull(), "replaced").otherwise("unchanged"))

    def publish(sector: str) -> str:
        # Matching knows rows by line_no, which changes lack; theirs are negative meanwhile.
        rows = (store.read().where(F.col("education_sector") == sector)
                .withColumn("line_no", F.coalesce("line_no", -1 - F.col("change_id"))))
        points = lifetime.lifetime_fields(rows, book, as_of).withColumn("change_kind", kind)
        if sector == matching.PRIMARY:
            points = points.withColumns({c: F.lit(None).cast("double") for c in jobs.COORDINATE_COLUMNS})
        else:
            points = points.join(_coordinates(rows, lookup, service, f"{out_dir}/answered_queries"), "line_no", "left")
        points = points.withColumn("line_no", F.when(F.col("change_id").isNull(), F.col("line_no")))
        path = f"{out_dir}/map_points/education_sector={sector}"
        points.select(*MAP_COLUMNS).drop("education_sector").write.mode("overwrite").parquet(path)
        return path

    jobs.for_each_sector(publish)
    points = spark.read.parquet(f"{out_dir}/map_points").select(*MAP_COLUMNS)
    S.write_parquet(points.where("change_kind != 'unchanged'"), f"{out_dir}/change_list")
    return points
