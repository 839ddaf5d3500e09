"""Latest record per address: tie rules, idempotence and independence of partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from test_functions import code_book, register

from schoolgrid.operators import classify as C
from schoolgrid.operators import cleaning, dedupe, reports
from schoolgrid.queries import Inputs

AS_OF = dt.date(2025, 1, 21)


def _clean(spark, rows):
    book = code_book(spark)
    return cleaning.clean_organizations(register(spark, rows), book, AS_OF), book


def test_ties(spark):
    same = {"code_soort": "BAS", "naam_straat_vest": "Kerkstraat", "nr_huis_vest": "1", "postcode_vest": "1234AB"}
    rows = [
        {**same, "dt_in_bedrijf": "01-08-1990"},                                   # open
        {**same, "dt_in_bedrijf": "01-08-1990", "dt_uit_bedrijf": "31-07-2000"},  # closed, same start: kept
        {**same, "dt_in_bedrijf": "01-08-1980"},                                   # older
        {**same, "code_soort": "ROC"},                                             # other sector: kept too
        {**same, "code_soort": "ROC"},                                             # same key and dates
    ]
    clean, book = _clean(spark, rows)
    kept = {(r.education_sector, r.line_no) for r in dedupe.sector_locations(clean, book).collect()}
    assert kept == {("primary", 2), ("vocational", 4)}
    ranks = {r.line_no: r.recency_rank for r in dedupe.sort_by_recency(clean, book).collect()}
    assert ranks == {2: 1, 1: 2, 3: 3, 4: 1, 5: 2}


def test_group_counts(spark):
    base = {"code_soort": "BAS", "postcode_vest": "1234AB"}
    rows = ([{**base, "naam_straat_vest": "A"}] * 3 + [{**base, "naam_straat_vest": "B"}] * 2
            + [{**base, "naam_straat_vest": "C"}])
    clean, book = _clean(spark, rows)
    dup = dedupe.duplicate_addresses(clean, book).collect()[0]
    assert (dup.duplicate_groups, dup.records_involved, dup.records_removed) == (2, 5, 3)
    rem = dedupe.duplicates_removed(clean, book).collect()[0]
    assert (rem.rows_in, rem.rows_out, rem.removed) == (6, 3, 3)


def test_selection_is_idempotent_and_partition_independent(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    clean, book = t.clean(), t.book()
    once = dedupe.sector_locations(clean, book)
    reshuffled = dedupe.sector_locations(clean.repartition(7, F.rand(seed=3)), book)
    assert sorted(once.collect()) == sorted(reshuffled.collect())
    again = dedupe.keep_latest(once.select(*dedupe.SECTOR_LOCATION_COLUMNS))
    assert once.count() == again.count()
    kept = once.count()
    removed = dedupe.duplicates_removed(clean, book).agg(F.sum("removed")).collect()[0][0]
    tagged = C.tag_sector_locations(clean, book).count()
    assert kept + removed == tagged


def test_latest_per_address_agrees_with_window(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    kept = {r.kept_line_no for r in dedupe.latest_per_address(t.clean(), t.book()).collect()}
    assert kept == {r.line_no for r in t.locations().collect()}


def test_summaries_count_every_row(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    clean = t.clean()
    s = {(r.section, r.sector, r.key1): r.value for r in reports.organization_summary(clean).collect()}
    total = clean.count()
    assert s[("total", None, None)] == total
    assert sum(v for (sec, _, _), v in s.items() if sec == "by_sector") == total


def test_ranks_of_hot_groups_equal_a_plain_window(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    plain = {r.line_no: r.recency_rank for r in dedupe.sort_by_recency(t.clean(), t.book()).collect()}
    sizes = dedupe.address_group_sizes(t.clean(), t.book()).agg(F.max("n")).collect()[0][0]
    assert sizes > 20
    split = {r.line_no: r.recency_rank
             for r in dedupe.sort_by_recency(t.clean(), t.book(), chunks=20).collect()}
    assert split == plain
