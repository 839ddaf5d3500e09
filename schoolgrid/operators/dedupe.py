"""Latest record per address: the deduplication behind the sector tables.

Records are grouped by (education_sector, full_address, postcode_cleaned),
compared case- and space-sensitively, and ordered by recency: latest opening
date first (missing last), then earliest closing date (missing last), then
file position.  One address in two sectors stays in both, and all blank
addresses of a sector share one group.

Plan shape.  Keeping the first row per group is a ``row_number() == 1``
filter, which Spark plans as a WindowGroupLimit: each map task keeps only its
own best row per group before the shuffle, so a hot address (one institution
may own a large share of all records) sends at most one row per map task
instead of all of its records.  Group sizes are a plain hash aggregate with
map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.operators import classify as C
from schoolgrid.operators.cleaning import CLEAN_ORGANIZATION_COLUMNS
from schoolgrid.operators.ranking import rank_within_groups

ADDRESS_KEY = ["education_sector", "full_address", "postcode_cleaned"]

SECTOR_LOCATION_COLUMNS = CLEAN_ORGANIZATION_COLUMNS + [
    "postcode_cleaned", "location_type", "function_type", "temporal_status",
]


def recency_order(tie: list[Column] | None = None) -> list[Column]:
    """Sort order of records within an address group, most recent first.

    ``tie`` breaks remaining ties; the default is file position.  Change rows
    that carry no file position sort after every register row when the tie is
    (line_no nulls last, change_id nulls last).
    """
    tie = tie if tie is not None else [F.col("line_no").asc()]
    return [F.col("dt_in_bedrijf").desc_nulls_last(), F.col("dt_uit_bedrijf").asc_nulls_last(), *tie]


def change_aware_tie(df: DataFrame) -> list[Column]:
    """Tie order for tables that may mix register rows and change rows."""
    if "change_id" in df.columns:
        return [F.col("line_no").asc_nulls_last(), F.col("change_id").asc_nulls_last()]
    return [F.col("line_no").asc()]


def split_by_sector(clean: DataFrame, book: DataFrame) -> DataFrame:
    """Clean records with a recognised code, filed under the splitting sector, with the duplicate key."""
    tagged = C.tag_sector_locations(clean, book)
    return tagged.withColumns({
        "postcode_cleaned": TX.postcode_key("postcode_vest"),
        "temporal_status": F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Historical")),
    })


def keep_latest(df: DataFrame, tie: list[Column] | None = None) -> DataFrame:
    """The most recent record of every address group (one row per group)."""
    w = Window.partitionBy(*ADDRESS_KEY).orderBy(*recency_order(tie or change_aware_tie(df)))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def sector_locations(clean: DataFrame, book: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per-sector location tables: the latest record per address and postcode.

    Running the selection again on its own output changes nothing.
    """
    tagged = split_by_sector(clean, book)
    return keep_latest(tagged).select(*SECTOR_LOCATION_COLUMNS, *(extra or []))


def sort_by_recency(clean: DataFrame, book: DataFrame, chunks: int | None = None) -> DataFrame:
    """Rank every record within its address group, 1 for the record the selection keeps.

    Large address groups are ranked across several tasks
    (see :mod:`schoolgrid.operators.ranking`).
    """
    tagged = split_by_sector(clean, book).select("line_no", *ADDRESS_KEY, "dt_in_bedrijf", "dt_uit_bedrijf")
    ranked = rank_within_groups(tagged, ADDRESS_KEY, recency_order(), "recency_rank", chunks=chunks)
    return ranked.select("line_no", "education_sector", F.col("recency_rank").cast("int"))


def _recency_struct() -> Column:
    """Recency order as one comparable value (smallest is most recent), for min()."""
    return F.struct(
        F.col("dt_in_bedrijf").isNull().alias("start_missing"),
        F.coalesce(-F.unix_date("dt_in_bedrijf"), F.lit(0)).alias("start_desc"),
        F.col("dt_uit_bedrijf").isNull().alias("end_missing"),
        F.coalesce(F.unix_date("dt_uit_bedrijf"), F.lit(0)).alias("end_asc"),
        F.col("line_no").alias("line_no"),
    )


def latest_per_address(clean: DataFrame, book: DataFrame) -> DataFrame:
    """Kept record and size of every address group, as one aggregate.

    min() over the recency order is associative, so partial aggregation runs
    before the shuffle and a hot group costs one row per map task.
    """
    tagged = split_by_sector(clean, book)
    return (tagged.groupBy(*ADDRESS_KEY)
            .agg(F.min(_recency_struct()).alias("_best"), F.count(F.lit(1)).alias("group_rows"))
            .select(*ADDRESS_KEY, F.col("_best.line_no").alias("kept_line_no"), "group_rows"))


def address_group_sizes(clean: DataFrame, book: DataFrame) -> DataFrame:
    """Rows per address group in each sector."""
    return split_by_sector(clean, book).groupBy(*ADDRESS_KEY).agg(F.count(F.lit(1)).alias("n"))


def duplicates_removed(clean: DataFrame, book: DataFrame) -> DataFrame:
    """Rows in, rows kept and rows removed by the latest-per-address selection, per sector."""
    g = address_group_sizes(clean, book)
    return (g.groupBy("education_sector")
            .agg(F.sum("n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))
            .withColumn("removed", F.col("rows_in") - F.col("rows_out"))
            .select("education_sector", "rows_in", "rows_out", "removed"))


def rows_removed(clean: DataFrame, book: DataFrame, locations: DataFrame) -> DataFrame:
    """The same figures as duplicates_removed from sector tables already made: two counts, no grouping by address."""
    rows_in = C.tag_sector_locations(clean, book).groupBy("education_sector").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = locations.groupBy("education_sector").agg(F.count(F.lit(1)).alias("rows_out"))
    return rows_in.join(rows_out, "education_sector").select(
        "education_sector", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed"))


def duplicate_addresses(clean: DataFrame, book: DataFrame) -> DataFrame:
    """Address groups holding two or more records per sector, and the records they involve.

    records_involved counts every member of such a group; records_removed
    counts all but one of them.
    """
    g = address_group_sizes(clean, book)
    dup = F.col("n") >= 2
    return (g.groupBy("education_sector")
            .agg(F.count_if(dup).alias("duplicate_groups"),
                 F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).alias("records_involved"),
                 F.coalesce(F.sum(F.when(dup, F.col("n") - 1)), F.lit(0)).alias("records_removed"))
            .select("education_sector",
                    F.col("duplicate_groups").cast("long"),
                    F.col("records_involved").cast("long"),
                    F.col("records_removed").cast("long")))
