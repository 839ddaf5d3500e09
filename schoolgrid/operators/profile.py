"""Counts and distributions used to check the register and the tables built from it.

Every function is one or two aggregations with map-side partial results;
none collects rows to the driver.  Null keys are left out of groupings unless
a function says otherwise, while '' is a real value (unknown codes get it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolgrid.functions import numbers as N
from schoolgrid.functions import text as TX
from schoolgrid.operators import classify as C


def _one():
    return F.lit(1)


def count_records(register: DataFrame, book: DataFrame) -> DataFrame:
    """Register rows in total, with a recognised code, with a location code, and with an unknown code."""
    r = C.is_recognised(register, book)
    return r.agg(
        F.count(_one()).alias("register_rows"),
        F.count_if(F.col("recognised")).alias("recognised_rows"),
        F.count_if(F.col("is_location_code")).alias("location_code_rows"),
        F.count_if(~F.col("recognised")).alias("unknown_code_rows"),
    )


def value_counts(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Occurrences of each non-null value, compared exactly."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(_one()).alias(name))


def group_sizes(df: DataFrame, keys: list[str], name: str = "rows") -> DataFrame:
    """Rows per combination of keys that occurs; rows with a null key are left out."""
    d = df
    for k in keys:
        d = d.where(F.col(k).isNotNull())
    return d.groupBy(*keys).agg(F.count(_one()).alias(name))


def code_distribution(clean: DataFrame) -> DataFrame:
    """Rows by code and function within each recognised sector; null functions left out."""
    d = clean.where((F.col("education_sector") != "") & F.col("code_functie").isNotNull())
    return d.groupBy("education_sector", "code_soort", "code_functie").agg(F.count(_one()).alias("rows"))


def dense_pairs(counts: DataFrame, group: list[str], key1: str, key2: str, value: str) -> DataFrame:
    """Zero-filled cross table in long form: every key1 paired with every key2 within a group.

    ``counts`` holds the non-zero cells.  Both key domains are distinct values
    of already aggregated cells, so the grid is the size of the requested
    output; groups are matched null-safely.
    """
    d1 = counts.select(*group, key1).distinct()
    d2 = counts.select(*[F.col(g).alias(f"_g_{g}") for g in group], key2).distinct()
    if group:
        grid = d1.join(d2, _null_safe_on(d1, d2, [(g, f"_g_{g}") for g in group]), "inner")
        grid = grid.drop(*[f"_g_{g}" for g in group])
    else:
        grid = d1.crossJoin(d2)
    cells = counts.select(*[F.col(c).alias(f"_c_{c}") for c in [*group, key1, key2]], F.col(value).alias("_v"))
    on = _null_safe_on(grid, cells, [(c, f"_c_{c}") for c in [*group, key1, key2]])
    return grid.join(cells, on, "left").select(*group, key1, key2, F.coalesce("_v", F.lit(0)).alias(value))


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def crosstab(df: DataFrame, a: str, b: str, name: str = "rows") -> DataFrame:
    """Zero-filled two-way count table in long form; rows with a null key are left out."""
    counts = group_sizes(df, [a, b], name)
    return dense_pairs(counts, [], a, b, name)


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing values per column, counting blank text (white space only) as missing."""
    agg = df.agg(*[F.count_if(TX.is_blank(c)).alias(c) for c in columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in columns
    ])).alias("_r")).select("_r.column_name", "_r.missing")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values, compared exactly; null is one value when present."""
    return df.select(column).distinct()


def unknown_codes(register: DataFrame, book: DataFrame) -> DataFrame:
    """Raw codes the book does not recognise, a missing code included, with their row counts."""
    r = C.is_recognised(register, book).where(~F.col("recognised"))
    return r.groupBy("code_soort").agg(F.count(_one()).alias("rows"))


def address_quality(locations: DataFrame) -> DataFrame:
    """Complete and incomplete addresses per sector: complete when address and postcode hold text."""
    complete = TX.has_text("full_address") & TX.has_text("postcode_vest")
    return locations.groupBy("education_sector").agg(
        F.count_if(complete).alias("complete"), F.count_if(~complete).alias("incomplete"))


def approx_distinct(df: DataFrame, group: str, column: str, name: str, lg_k: int = 16) -> DataFrame:
    """Sketch-based distinct count per group (HyperLogLog, mergeable across tasks).

    With 2^16 registers the relative standard error is about 0.4%; small
    counts are held as exact coupon lists inside the sketch, so they come out
    exact.  Nulls are never counted; a group with nothing else has estimate 0.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")
    return df.groupBy(group).agg(F.coalesce(estimate, F.lit(0.0)).alias(name))


def approx_quartiles(df: DataFrame, group: str, column: str, accuracy: int = 10_000) -> DataFrame:
    """p25, p50 and p75 per group from a streaming quantile summary (rank error at most n / accuracy)."""
    q = F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(column).isNotNull()).groupBy(group).agg(q.alias("_q"))
            .select(group, F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def mean_rounded(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Mean of the non-null one-decimal values per group, to one decimal; null when all are null."""
    agg = df.groupBy(*keys).agg(N.sum_tenths(column).alias("_s"), F.count(column).alias("_n"))
    return agg.select(*keys, N.mean_one_decimal(F.col("_s"), F.col("_n")).alias(name))


def sector_status_lifetimes(lifetimes: DataFrame) -> DataFrame:
    """Locations per sector and status, with their mean years of operation."""
    agg = lifetimes.groupBy("education_sector", "location_status").agg(
        F.count(_one()).alias("locations"), N.sum_tenths("years_of_operation").alias("_s"),
        F.count("years_of_operation").alias("_n"))
    return agg.select("education_sector", "location_status", "locations",
                      N.mean_one_decimal(F.col("_s"), F.col("_n")).alias("mean_years"))


def ordered_distribution(df: DataFrame, group: str, key: str) -> DataFrame:
    """Frequency of each key per group with its rank: most frequent first, ties by key.

    The window runs over the aggregated counts, one row per (group, key).
    """
    counts = df.groupBy(group, key).agg(F.count(_one()).alias("rows"))
    w = Window.partitionBy(group).orderBy(F.col("rows").desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def geocode_coverage(points: DataFrame) -> DataFrame:
    """Per non-primary sector: points with coordinates, without, total and the percentage."""
    d = points.where(F.col("education_sector") != "primary")
    agg = d.groupBy("education_sector").agg(F.count("latitude").alias("matched"), F.count(_one()).alias("total"))
    return agg.select("education_sector", "matched", (F.col("total") - F.col("matched")).alias("failed"),
                      "total", N.percent_one_decimal(F.col("matched"), F.col("total")).alias("coverage_pct"))


def match_quality_audit(matched: DataFrame) -> DataFrame:
    """Locations per sector and match method ('none' for no match), with coordinates and mean score."""
    m = matched.withColumn("match_method", F.coalesce("match_method", F.lit("none")))
    return m.groupBy("education_sector", "match_method").agg(
        F.count(_one()).alias("locations"), F.count("latitude").alias("with_coordinates"),
        F.avg("match_score").alias("mean_score"))


def institutions_without_locations(register: DataFrame, book: DataFrame) -> DataFrame:
    """Per sector, distinct institution ids that appear on no location row.

    Institution codes are the book's non-location codes of the sector;
    location codes are all location codes, any sector.  A null id is one id
    value.  One pass: rows with a recognised code are grouped by id (partial
    aggregation keeps a hot id cheap), noting whether the id has a location
    row and under which sectors it has institution rows; that set is bounded
    by the number of sectors in the book.
    """
    b = C.checked_book(book.select(F.col("code").alias("_c"), F.col("sector_split").alias("_s"),
                                   F.col("is_location").alias("_loc")))
    rows = register.join(b, register["code_soort"] == b["_c"], "inner")
    per_id = rows.groupBy("nr_administratie").agg(
        F.max(F.col("_loc").cast("int")).alias("_has_location"),
        F.collect_set(F.when(~F.col("_loc"), F.col("_s"))).alias("_sectors"))
    lonely = per_id.where(F.col("_has_location") == 0).select(F.explode("_sectors").alias("sector"))
    return lonely.groupBy("sector").agg(F.count(_one()).alias("institutions")).where(F.col("institutions") > 0)
