"""Code-book lookups: sectors, institution types, facility labels and audit membership.

The register's type code (``code_soort``) is classified through a code book,
one row per recognised code.  Codes compare exactly: case and padding count,
so ``'bas'`` or ``' VOS'`` are unknown.  The book is small and fixed, so it
is broadcast after a size check; every lookup keeps the register side whole.

The book carries two sector columns on purpose: ``sector_clean`` is the
sector a cleaned record gets, ``sector_split`` the sector table a location is
filed under.  They differ only for ILOC (higher when cleaning, vocational
when splitting), and each stage uses its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolgrid.session import bounded_broadcast

SECTORS = ("primary", "secondary", "vocational", "higher")

# Raw programme sector codes and the four sectors they map onto: special
# education (SO) counts as primary and adult education (VE) as vocational.
PROGRAMME_SECTORS = {
    "PO": "primary", "VO": "secondary", "MBO": "vocational",
    "HO": "higher", "SO": "primary", "VE": "vocational",
}


def checked_book(book: DataFrame) -> DataFrame:
    """The code book, hinted for broadcast once its size is proven small."""
    return bounded_broadcast(book)


def classify_organizations(df: DataFrame, book: DataFrame) -> DataFrame:
    """Add education_sector and institution_type from the cleaning columns of the book.

    Unknown and null codes get '' for both; no row is dropped.
    """
    b = checked_book(book.select(F.col("code").alias("_code"),
                                 F.col("sector_clean").alias("_sector"),
                                 F.col("institution_type").alias("_itype")))
    out = df.join(b, df["code_soort"] == b["_code"], "left")
    return (out.withColumn("education_sector", F.coalesce("_sector", F.lit("")))
               .withColumn("institution_type", F.coalesce("_itype", F.lit("")))
               .drop("_code", "_sector", "_itype"))


def tag_sector_locations(df: DataFrame, book: DataFrame) -> DataFrame:
    """Keep rows with a recognised code and file them under the book's splitting sector.

    Copies code_soort to location_type and code_functie to function_type.
    """
    b = checked_book(book.select(F.col("code").alias("_code"), F.col("sector_split").alias("_split")))
    out = df.join(b, df["code_soort"] == b["_code"], "inner")
    if "education_sector" in df.columns:
        out = out.drop("education_sector")
    return (out.withColumn("education_sector", F.col("_split"))
               .withColumn("location_type", F.col("code_soort"))
               .withColumn("function_type", F.col("code_functie"))
               .drop("_code", "_split"))


def filter_by_sector_codes(df: DataFrame, book: DataFrame, sector: str) -> DataFrame:
    """Rows whose code is one of the codes the book files under ``sector`` when splitting."""
    b = checked_book(book.where(F.col("sector_split") == sector).select(F.col("code").alias("_code")))
    return df.join(b, df["code_soort"] == b["_code"], "left_semi")


def filter_by_codes(df: DataFrame, codes: list[str]) -> DataFrame:
    """Rows whose code is in an explicit list; null codes drop out."""
    return df.where(F.col("code_soort").isin(codes))


def facility_type(df: DataFrame, book: DataFrame, default: str = "Other") -> DataFrame:
    """Display label for (education_sector, code_soort), matched on the splitting sector."""
    b = checked_book(book.select(F.col("code").alias("_code"), F.col("sector_split").alias("_split"),
                                 F.col("facility_type").alias("_label")))
    cond = (df["code_soort"] == b["_code"]) & (df["education_sector"] == b["_split"])
    out = df.join(b, cond, "left")
    if "facility_type" in df.columns:
        out = out.drop(df["facility_type"])
    return (out.withColumn("facility_type", F.coalesce("_label", F.lit(default)))
               .drop("_code", "_split", "_label"))


def audit_membership(df: DataFrame, book: DataFrame) -> DataFrame:
    """One row per (register row, audit sector) whose code list holds the row's code.

    A code listed under two audit sectors (ILOC) puts its rows in both.
    """
    b = checked_book(book.select(F.col("code").alias("_code"),
                                 F.explode("audit_sectors").alias("audit_sector")))
    return df.join(b, df["code_soort"] == b["_code"], "inner").drop("_code")


def is_recognised(df: DataFrame, book: DataFrame) -> DataFrame:
    """Add recognised and is_location_code flags for the raw code."""
    b = checked_book(book.select(F.col("code").alias("_code"), F.col("is_location").alias("_loc")))
    out = df.join(b, df["code_soort"] == b["_code"], "left")
    return (out.withColumn("recognised", F.col("_code").isNotNull())
               .withColumn("is_location_code", F.coalesce("_loc", F.lit(False)))
               .drop("_code", "_loc"))


def map_programme_sector(code, mapping: dict[str, str] | None = None):
    """Raw programme sector code to one of the four sectors; unknown or null gives null."""
    m = mapping or PROGRAMME_SECTORS
    lit_map = F.create_map(*[F.lit(x) for kv in m.items() for x in kv])
    return F.try_element_at(lit_map, F.col(code) if isinstance(code, str) else code)


def programme_type(sector, vocational_type, general_type):
    """Vocational training type for vocational programmes (even when null), else the general type."""
    return (F.when(_as_col(sector) == F.lit("vocational"), _as_col(vocational_type))
             .otherwise(_as_col(general_type)))


def _as_col(c):
    return F.col(c) if isinstance(c, str) else c
