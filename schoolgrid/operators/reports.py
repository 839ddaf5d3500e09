"""Multi-part reports as one long table: (section, sector, key1, key2, value).

Key columns a section does not use are null.  Each report is computed in a
single pass: every input row emits the report cells it contributes to, the
cells are exploded and summed with map-side partial aggregation, so the
shuffle carries one row per cell and task rather than per input row.  Cross
tables that must list zero cells are completed with
:func:`schoolgrid.operators.profile.dense_pairs` over the aggregated cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolgrid.functions import dates as D
from schoolgrid.functions import numbers as N
from schoolgrid.functions import status as ST
from schoolgrid.functions import text as TX
from schoolgrid.operators import classify as C
from schoolgrid.operators.profile import dense_pairs, institutions_without_locations
from schoolgrid.session import materialize

LONG_COLUMNS = ["section", "sector", "key1", "key2", "value"]


def _null():
    return F.lit(None).cast("string")


def cell(section: str, sector: Column | None = None, key1: Column | None = None,
         key2: Column | None = None, weight: Column | None = None, keep: Column | None = None) -> Column:
    """One report cell a row contributes to; ``keep`` false drops it (for example a null key)."""
    return F.struct(
        F.lit(section).alias("section"),
        (sector if sector is not None else _null()).cast("string").alias("sector"),
        (key1 if key1 is not None else _null()).cast("string").alias("key1"),
        (key2 if key2 is not None else _null()).cast("string").alias("key2"),
        (weight if weight is not None else F.lit(1)).cast("long").alias("w"),
        (keep if keep is not None else F.lit(True)).alias("keep"),
    )


def sum_cells(df: DataFrame, cells: list[Column]) -> DataFrame:
    """Explode each row into its cells and add up the weights per cell."""
    c = df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*").where(F.col("keep"))
    return c.groupBy("section", "sector", "key1", "key2").agg(F.sum("w").alias("value"))


def _bool_text(c: str) -> Column:
    return F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false"))


def organization_summary(clean: DataFrame) -> DataFrame:
    """Clean register: total, per sector ('' included), per sector and activity, missing key fields."""
    fields = ("nr_administratie", "code_soort", "postcode_vest")
    # Few rows differ in what is counted, so equal ones are counted before they are put into cells.
    alike = clean.groupBy("education_sector", "is_active", *[TX.is_blank(c).cast("long").alias(c) for c in fields]).agg(F.count(F.lit(1)).alias("n"))
    s, n = F.col("education_sector"), F.col("n")
    cells = [
        cell("total", weight=n),
        cell("by_sector", s, weight=n),
        cell("by_sector_activity", s, _bool_text("is_active"), weight=n),
        *[cell("missing", None, F.lit(c), None, F.col(c) * n) for c in fields],
    ]
    return sum_cells(alike, cells)


def programme_summary(programmes: DataFrame) -> DataFrame:
    """Clean programmes: total, per sector, per sector and activity, per sector and education type."""
    s = F.col("education_sector")
    has_s = s.isNotNull()
    cells = [
        cell("total"),
        cell("by_sector", s, keep=has_s),
        cell("by_sector_activity", s, _bool_text("is_active"), keep=has_s & F.col("is_active").isNotNull()),
        cell("by_sector_type", s, F.col("education_type"), keep=has_s & F.col("education_type").isNotNull()),
    ]
    return sum_cells(programmes, cells)


def sector_summary(locations: DataFrame) -> DataFrame:
    """Sector tables: counts by location type, function type (null left out) and temporal status."""
    s = F.col("education_sector")
    cells = [
        cell("location_type", s, F.col("location_type"), keep=F.col("location_type").isNotNull()),
        cell("function_type", s, F.col("function_type"), keep=F.col("function_type").isNotNull()),
        cell("temporal_status", s, F.col("temporal_status")),
    ]
    return sum_cells(locations, cells)


def refined_summary(points: DataFrame) -> DataFrame:
    """Map points per sector: total, facility types, statuses, opening decades, coverage and mean years.

    Counts, coverage and the mean come from one aggregation; values are doubles.
    """
    s = F.col("education_sector")
    cells = [
        cell("total", s),
        cell("facility_type", s, F.col("facility_type"), keep=F.col("facility_type").isNotNull()),
        cell("location_status", s, F.col("location_status"), keep=F.col("location_status").isNotNull()),
        cell("decade_opened", s, F.col("decade_opened"), keep=F.col("decade_opened").isNotNull()),
    ]
    counts = sum_cells(points, cells).withColumn("value", F.col("value").cast("double"))
    per_sector = points.groupBy("education_sector").agg(
        F.count(F.lit(1)).alias("_n"), F.count("latitude").alias("_matched"),
        N.sum_tenths("years_of_operation").alias("_s"), F.count("years_of_operation").alias("_y"))
    per_sector = per_sector.withColumn("_mean", N.mean_one_decimal(F.col("_s"), F.col("_y")))
    non_primary = F.col("education_sector") != "primary"
    extra = per_sector.select("education_sector", F.explode(F.array(
        F.struct(F.lit("mean_years").alias("section"), F.col("_mean").alias("value"),
                 F.col("_mean").isNotNull().alias("keep")),
        F.struct(F.lit("matched").alias("section"), F.col("_matched").cast("double").alias("value"),
                 non_primary.alias("keep")),
        F.struct(F.lit("coverage_pct").alias("section"),
                 N.percent_one_decimal(F.col("_matched"), F.col("_n")).alias("value"),
                 non_primary.alias("keep")),
    )).alias("_r")).where(F.col("_r.keep")).select(
        F.col("_r.section").alias("section"), F.col("education_sector").alias("sector"),
        _null().alias("key1"), _null().alias("key2"), F.col("_r.value").alias("value"))
    return counts.unionByName(extra)


def _dense_sections(counts: DataFrame, dense: list[str]) -> DataFrame:
    """Zero-fill the listed sections per (section, sector); keep the others as they are."""
    d = counts.where(F.col("section").isin(*dense))
    rest = counts.where(~F.col("section").isin(*dense))
    filled = dense_pairs(d, ["section", "sector"], "key1", "key2", "value")
    return rest.unionByName(filled.select(*LONG_COLUMNS))


AUDIT_CODE_SECTIONS = ["code_by_function", "code_by_status", "code_by_province"]
DECADE_SECTIONS = ["opened", "closed"]


def _audit_rows(register: DataFrame, book: DataFrame) -> DataFrame:
    """Register rows with their code's audit sectors, location flag and splitting sector."""
    b = C.checked_book(book.select(F.col("code").alias("_c"), F.col("audit_sectors").alias("_aud"),
                                   F.col("is_location").alias("_loc"), F.col("sector_split").alias("_split")))
    return register.join(b, register["code_soort"] == b["_c"], "left")


def _code_cells() -> Column:
    """Cells of the code audit: each row counts once under every audit sector of its code."""
    code, func, prov = F.col("code_soort"), F.col("code_functie"), F.col("provincie_vest")

    def per_sector(s: Column) -> Column:
        return F.array(
            cell("total", s),
            cell("code_by_function", s, code, func, keep=func.isNotNull()),
            cell("code_by_status", s, code, ST.audit_status("dt_uit_bedrijf")),
            cell("code_by_province", s, code, prov, keep=prov.isNotNull()),
        )

    sectors = F.coalesce(F.col("_aud"), F.array().cast("array<string>"))
    return F.flatten(F.transform(sectors, per_sector))


def _relationship_cells() -> list[Column]:
    recognised = F.col("_c").isNotNull()
    return [
        cell("institutions", F.col("_split"), keep=recognised & ~F.col("_loc")),
        cell("location_rows", None, F.col("code_soort"), keep=recognised & F.col("_loc")),
    ]


def _decade_cells() -> list[Column]:
    code = F.col("code_soort")
    opened = D.decade_bucket(D.parse_dmy("dt_in_bedrijf")).cast("string")
    closed = D.decade_bucket(D.parse_dmy("dt_uit_bedrijf")).cast("string")
    return [cell("opened", None, opened, code, keep=code.isNotNull()),
            cell("closed", None, closed, code, keep=code.isNotNull())]


def _sum_cell_array(df: DataFrame, cells: Column) -> DataFrame:
    c = df.select(F.explode(cells).alias("_c")).select("_c.*").where(F.col("keep"))
    return c.groupBy("section", "sector", "key1", "key2").agg(F.sum("w").alias("value"))


def _relationship_rows(counts: DataFrame, lonely: DataFrame, book: DataFrame) -> DataFrame:
    """Institution and location row counts with zeros, plus institutions without locations (lonely: sector, institutions)."""
    sectors = F.explode(F.array(*[F.lit(x) for x in C.SECTORS])).alias("sector")
    inst_rows = counts.where(F.col("section") == "institutions").select("sector", "value")
    inst_rows = (counts.sparkSession.range(1).select(sectors)
                 .join(inst_rows, "sector", "left")
                 .select(F.lit("institutions").alias("section"), "sector", _null().alias("key1"),
                         _null().alias("key2"), F.coalesce("value", F.lit(0)).cast("long").alias("value")))
    loc_codes = C.checked_book(book.where(F.col("is_location")).select(F.col("code").alias("key1")))
    per_code = loc_codes.join(counts.where(F.col("section") == "location_rows").select("key1", "value"),
                              "key1", "left")
    loc_rows = per_code.select(F.lit("location_rows").alias("section"), sectors, "key1", _null().alias("key2"),
                               F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    lonely = lonely.select(
        F.lit("without_locations").alias("section"), "sector", _null().alias("key1"),
        _null().alias("key2"), F.col("institutions").cast("long").alias("value"))
    return inst_rows.unionByName(loc_rows).unionByName(lonely)


def audit_codes(register: DataFrame, book: DataFrame) -> DataFrame:
    """Per audit sector: total rows; code by function, by closing-text status and by province, zero-filled.

    Rows count under every audit sector their code is listed under.
    """
    counts = materialize(_sum_cell_array(_audit_rows(register, book), _code_cells()))
    return _dense_sections(counts, AUDIT_CODE_SECTIONS)


def audit_decades(register: DataFrame) -> DataFrame:
    """Raw rows by opening decade and code, and by closing decade and code, zero-filled."""
    return _dense_sections(materialize(sum_cells(register, _decade_cells())), DECADE_SECTIONS)


def audit_relationships(register: DataFrame, book: DataFrame) -> DataFrame:
    """Institution-location relationships, in three sections.

    'institutions': rows with the sector's institution codes, per sector
    (zero included).  'location_rows': rows per location code, zeros included,
    listed under every sector since locations are not tied to one.
    'without_locations': distinct institution ids of a sector
    that appear on no location row, only where above zero.
    """
    counts = materialize(sum_cells(_audit_rows(register, book), _relationship_cells()))
    return _relationship_rows(counts, institutions_without_locations(register, book), book)


def audit_register(register: DataFrame, book: DataFrame) -> DataFrame:
    """The three register audits in one long table; their sections do not overlap.

    One pass over the register emits the cells of all three audits; the
    small table of summed cells is materialised once and completed from
    there.  Only the count of institutions without locations needs a second
    pass (distinct ids and an anti-join).
    """
    return complete_audit(materialize(audit_cells(register, book)), institutions_without_locations(register, book), book)


def audit_cells(register: DataFrame, book: DataFrame) -> DataFrame:
    """The counts of the three audits that add up over parts of the register, without zeros."""
    cells = F.concat(_code_cells(), F.array(*_relationship_cells(), *_decade_cells()))
    return _sum_cell_array(_audit_rows(register, book), cells)


def complete_audit(counts: DataFrame, lonely: DataFrame, book: DataFrame) -> DataFrame:
    """The report from summed cells and the institutions without locations per sector, zeros added."""
    dense = _dense_sections(counts.where(~F.col("section").isin("institutions", "location_rows")),
                            AUDIT_CODE_SECTIONS + DECADE_SECTIONS)
    return dense.unionByName(_relationship_rows(counts, lonely, book))
