"""The writing jobs: outputs, exports read back from CSV, and resuming geocoding."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from schoolgrid.functions import dates as D
from schoolgrid.operators import cleaning, dedupe, geocode, profile
from schoolgrid.plans import jobs
from schoolgrid.plans.snapshots import each_day, snapshot_locations, snapshot_map_points
from schoolgrid.queries import Inputs
from schoolgrid.sources.tables import REGISTER_SCHEMA

AS_OF = dt.date(2025, 1, 21)


class CountingService(geocode.RecordedService):
    """Recorded replies that also count how many queries were asked for."""

    def __init__(self, replies):
        super().__init__(replies)
        self.asked = []

    def call_log(self, queries):
        self.asked.append(queries.count())
        return super().call_log(queries)


class FailsFor(CountingService):
    """Recorded replies; queries of the first call that holds this text fail."""

    def __init__(self, replies, text):
        super().__init__(replies)
        self.text, self.sent = text, []

    def call_log(self, queries):
        asked = [r["query"] for r in queries.collect()]
        if self.text and any(self.text in q for q in asked):
            self.text = None
            raise ConnectionError("service is down")
        self.sent += asked
        return super().call_log(queries)


def chain(spark, t, service, folder):
    return jobs.register_to_map_points(spark, t.path("org_register"), t.path("soort_codes"), service, folder, AS_OF)


def test_whole_chain_writes_every_stage(spark, odd_dir, scratch):
    t = Inputs(spark, odd_dir)
    service = CountingService(t.replies())
    out = chain(spark, t, service, scratch)
    want_unknown = Counter(tuple(r) for r in profile.unknown_codes(t.register(), t.book()).collect())
    written = glob.glob(f"{scratch}/unknown_codes/*")
    assert Counter(tuple(r) for r in spark.read.parquet(*written).collect()) == want_unknown
    points = out.all_points()
    assert points.count() == out.sectors.table.count()
    assert points.where((F.col("education_sector") == "primary") & F.col("latitude").isNotNull()).count() == 0
    for sector, export in out.exports.items():
        cols = jobs.EXPORT_COLUMNS + ([] if sector == "primary" else jobs.COORDINATE_COLUMNS)
        want = points.where(F.col("education_sector") == sector).select(*cols)
        assert export.table.columns == cols
        assert Counter(tuple(r) for r in export.table.collect()) == Counter(tuple(r) for r in want.collect())
    # Coordinates equal those of a match with the run's own geocoding results.
    geo = jobs.geocode_locations(t.locations(), geocode.RecordedService(t.replies()), os.path.join(scratch, "again"))
    lookup = jobs.geocoded_lookup(geo.locations)
    want = jobs.refine(t.locations(), t.book(), lookup, AS_OF)
    assert Counter(tuple(r) for r in points.collect()) == Counter(tuple(r) for r in want.collect())


def test_a_failed_sector_leaves_the_others_finished_and_is_all_that_a_second_run_does(spark, small_dir, scratch):
    t = Inputs(spark, small_dir)
    vocational = geocode.location_queries(t.locations()).where("education_sector = 'vocational'").first().geocode_query
    service = FailsFor(t.replies(), vocational)
    with pytest.raises(ExceptionGroup):
        chain(spark, t, service, scratch)
    parts = lambda: {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/**/part-*", recursive=True)}
    finished = parts()
    assert {os.path.relpath(p, f"{scratch}/exports").split("/")[0] for p in finished if "/exports/" in p} == {"primary", "secondary", "higher"}
    first = chain(spark, t, service, scratch).all_points()
    after = parts()
    assert after.items() >= finished.items()
    assert {p for p in after.keys() - finished.keys() if "vocational" not in p and "answered" not in p} == set()
    assert len(service.sent) == len(set(service.sent)) > 0
    sent = len(service.sent)
    assert Counter(map(str, chain(spark, t, service, scratch).all_points().collect())) == Counter(map(str, first.collect()))
    assert parts() == after and len(service.sent) == sent


def test_yearly_layers_equal_a_run_over_the_records_valid_then(spark, small_dir, odd_dir, scratch):
    days = [dt.date(2014, 12, 31), dt.date(2021, 12, 31)]
    for folder in (small_dir, odd_dir):
        t, out = Inputs(spark, folder), tempfile.mkdtemp(dir=scratch)
        layers = snapshot_map_points(spark, t.path("org_register"), t.path("soort_codes"), geocode.RecordedService(t.replies()), out, days)
        found = Counter(map(str, layers.collect()))
        want = Counter()
        for day in days:
            begin, end = D.parse_dmy("dt_begin_record"), D.parse_dmy("dt_einde_record")
            valid = t.register().where((begin <= F.lit(day)) & (end.isNull() | (end >= F.lit(day))))
            locations = dedupe.sector_locations(cleaning.clean_organizations(valid, t.book(), day), t.book())
            geo = jobs.geocode_locations(locations, geocode.RecordedService(t.replies()), tempfile.mkdtemp(dir=scratch))
            points = jobs.refine(locations, t.book(), jobs.geocoded_lookup(geo.locations), day)
            want += Counter(map(str, points.select(F.lit(day).alias("snapshot_day"), "*").collect()))
        assert found == want and len(want) > 20


def test_a_record_is_kept_once_for_all_days_on_which_it_is_the_latest(spark, small_dir):
    # Made-up records of one address; each is later opened than the one before.
    def record(line_no, opened, begin, end):
        given = {"line_no": line_no, "code_soort": "VOS", "naam_straat_vest": "Laan", "nr_huis_vest": "1", "postcode_vest": "1234AB",
                 "dt_in_bedrijf": opened, "dt_begin_record": begin, "dt_einde_record": end}
        return tuple(given.get(c) for c in REGISTER_SCHEMA.names)

    register = spark.createDataFrame([record(1, "01-01-1990", "01-01-2000", None), record(2, "01-01-1995", "01-01-2013", "31-12-2014"),
                                      record(3, "01-01-1999", None, None), record(4, "01-01-1980", "01-01-2000", None)], REGISTER_SCHEMA)
    days = [dt.date(year, 12, 31) for year in range(2012, 2017)]
    kept = snapshot_locations(register, Inputs(spark, small_dir).book(), days)
    assert sorted(r.line_no for r in kept.collect()) == [1, 2]
    assert {r.snapshot_day.year: r.line_no for r in each_day(kept).collect()} == {2012: 1, 2013: 2, 2014: 2, 2015: 1, 2016: 1}
