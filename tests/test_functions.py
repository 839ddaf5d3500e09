"""Edge cases of the column functions and code-book lookups on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from schoolgrid.functions import dates as D
from schoolgrid.functions import status as ST
from schoolgrid.functions import text as TX
from schoolgrid.operators import classify as C
from schoolgrid.operators import cleaning, profile
from schoolgrid.sources.tables import REGISTER_SCHEMA, REGISTER_TEXT_COLUMNS, read_codebook

AS_OF = dt.date(2025, 1, 21)


def code_book(spark):
    """The code book of the test tables."""
    return read_codebook(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "soort_codes.parquet"))


def register(spark, rows: list[dict]):
    """A register with the declared schema; unspecified fields are null."""
    full = [(i + 1, *[r.get(c) for c in REGISTER_TEXT_COLUMNS], None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, REGISTER_SCHEMA)


def one(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_build_address_keeps_padding(spark):
    df = spark.createDataFrame([(" Kerkstraat ", "12", None), (None, None, None),
                                ("Laan van Ouds", "\t3", "a ")], "s string, n string, x string")
    assert one(df, TX.build_address("s", "n", "x")) == ["Kerkstraat 12 ", "  ", "Laan van Ouds 3 a"]


def test_build_address_fallback_strips_whole_only(spark):
    df = spark.createDataFrame([(" Kerkstraat ", "12", None), (None, None, None)], "s string, n string, x string")
    assert one(df, TX.build_address_fallback("s", "n", "x")) == ["Kerkstraat  12", ""]


def test_postcodes(spark):
    df = spark.createDataFrame([(" 1234 ab ",), (None,), ("123",), ("1234\tAB",)], "p string")
    assert one(df, TX.clean_postcode("p")) == ["1234AB", "", "123", "1234\tAB"]
    assert one(df, TX.postcode_key("p")) == ["1234ab", "", "123", "1234\tab"]


def test_geocode_query_keeps_empty_slots(spark):
    df = spark.createDataFrame([("Kerkstraat 12 ", None, "Delft", None)], "a string, p string, c string, v string")
    assert one(df, TX.geocode_query("a", "p", "c", "v")) == ["Kerkstraat 12 , , Delft, , Netherlands"]


def test_standardize_address(spark):
    # Made-up addresses exercising abbreviations, punctuation and accents.
    df = spark.createDataFrame([("Kerkstr.  12-A",), ("Industrieweg 5",), ("Café - 1",), (None,),
                                ("Dorpsstr nr. 4",), ("Schoolstraat \t9",)], "a string")
    assert one(df, TX.standardize_address("a")) == [
        "kerkstraat 12a", "industraatieweg 5", "café  1", "", "dorpsstraat nr 4", "schoolstraat 9"]


def test_parse_dates(spark):
    texts = ["1-8-1985", "01-08-1985", "31-02-2020", "1985-08-01", "31-12-9999", "29-02-2000",
             " 01-08-1985", "01-08-85", "onbekend", "", None, "01-01-0000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    d = dt.date
    assert one(df, D.parse_dmy("t")) == [d(1985, 8, 1), d(1985, 8, 1), None, None, d(9999, 12, 31),
                                         d(2000, 2, 29), None, None, None, None, None, None]
    assert one(df, D.parse_inferred("t"))[3] == d(1985, 8, 1)


def test_active_status_on_the_boundary(spark):
    df = spark.createDataFrame([("21-01-2025",), ("22-01-2025",), ("31-12-9999",), (None,), ("soon",)], "t string")
    end = D.open_end(D.parse_dmy("t"))
    assert one(df, ST.is_active(end, AS_OF)) == [False, True, True, True, True]
    assert one(df, ST.audit_status("t")) == ["Historical"] * 3 + ["Active", "Historical"]
    assert one(df, ST.location_status_from_text(F.lit(None), "t", AS_OF)) == [
        "Closed", "Active", "Active", "Active", "Unknown"]


def test_lifetime_functions(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1), dt.date(2010, 1, 1)), (None, None),
                                (dt.date(1987, 5, 1), None)], "s date, e date")
    assert one(df, D.years_of_operation("s", "e", AS_OF)) == [10.0, None, 37.7]
    assert one(df, D.decade_label("s")) == ["2000s", None, "1980s"]
    assert one(df, D.decade_bucket("e")) == [2010, -1, -1]
    assert one(df, D.operation_period("s", "e")) == ["2000-01-01 to 2010-01-01", None, "1987-05-01 to Present"]


def test_classification_of_unknown_and_iloc(spark):
    book = code_book(spark)
    reg = register(spark, [{"code_soort": "ILOC"}, {"code_soort": "ZZ1"}, {"code_soort": None},
                           {"code_soort": "bas"}, {"code_soort": " VOS"}])
    out = C.classify_organizations(reg, book).orderBy("line_no")
    assert [(r.education_sector, r.institution_type) for r in out.collect()] == [
        ("higher", "international"), ("", ""), ("", ""), ("", ""), ("", "")]
    tagged = C.tag_sector_locations(reg, book)
    assert [(r.education_sector, r.location_type) for r in tagged.collect()] == [("vocational", "ILOC")]
    members = C.audit_membership(reg, book)
    assert sorted(r.audit_sector for r in members.collect()) == ["higher", "vocational"]
    unknown = {r.code_soort: r.rows for r in profile.unknown_codes(reg, book).collect()}
    assert unknown == {"ZZ1": 1, None: 1, "bas": 1, " VOS": 1}


def test_facility_label_uses_splitting_sector(spark):
    book = code_book(spark)
    clean = cleaning.clean_organizations(register(spark, [{"code_soort": "ILOC"}, {"code_soort": "BAS"},
                                                          {"code_soort": "XX"}]), book, AS_OF)
    out = C.facility_type(clean, book).orderBy("line_no")
    assert one(out, "facility_type") == ["Other", "Regular Primary School", "Other"]


def test_programme_mapping_and_type(spark):
    df = spark.createDataFrame([("VE", None, "educatie"), ("SO", None, "so"), ("mbo", "bol", "x"),
                                (None, "t", "general")], "s string, v string, g string")
    sector = C.map_programme_sector("s")
    assert one(df, sector) == ["vocational", "primary", None, None]
    assert one(df, C.programme_type(sector, "v", "g")) == [None, "so", "x", "general"]


def test_null_profile_counts_blank_text(spark):
    reg = register(spark, [{"postcode_vest": ""}, {"postcode_vest": " \t"}, {"postcode_vest": "1234AB",
                                                                                    "nr_administratie": "1"}])
    got = {r.column_name: r.missing for r in profile.null_profile(
        reg, ["nr_administratie", "code_soort", "postcode_vest"]).collect()}
    assert got == {"nr_administratie": 2, "code_soort": 3, "postcode_vest": 2}


def test_filter_by_code_list_is_exact(spark):
    reg = register(spark, [{"code_soort": "ROC"}, {"code_soort": "ROC "}, {"code_soort": None},
                           {"code_soort": "VAK"}])
    assert sorted(one(C.filter_by_codes(reg, ["ROC", "VAK"]), "line_no")) == [1, 4]
    assert sorted(one(C.filter_by_sector_codes(reg, code_book(spark), "vocational"), "line_no")) == [1, 4]
