"""Institution histories and moves, closures, estimated coordinates and the programme catalogue, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F
from test_places import in_country, km

from schoolgrid import queries as Q
from schoolgrid.functions import dates as D
from schoolgrid.functions import text as TX
from schoolgrid.operators.coordinate_audit import audit_coordinates
from schoolgrid.operators.institutions import INSTITUTION, institution_histories

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def governed_days(records):
    """Who governs on each day, by looking at every day; records: begin, end (or None) and line number."""
    edges = sorted({b for b, _, _ in records} | {e + DAY for _, e, _ in records if e})
    runs = []
    for day, after in zip(edges, [*edges[1:], None]):
        valid = [(b, -line) for b, e, line in records if b <= day and (e is None or e >= day)]
        if valid:
            line = -max(valid)[1]
            last = after - DAY if after else None
            if runs and runs[-1][0] == line and runs[-1][2] == day - DAY:
                runs[-1][2] = last
            else:
                runs.append([line, day, last])
    return {tuple(r) for r in runs}


def test_histories_and_moves(spark, folder):
    t = Q.Inputs(spark, folder)
    codes = {r.code: r for r in t.book().collect()}
    records = collections.defaultdict(list)
    for r in t.register().select("*", D.parse_dmy("dt_begin_record").alias("b"), D.open_end(D.parse_dmy("dt_einde_record")).alias("e")).collect():
        if r.nr_administratie is not None and r.code_soort in codes and not codes[r.code_soort].is_location and r.b and (r.e is None or r.e >= r.b):
            records[r.nr_administratie, r.code_soort].append((r.b, r.e, r.line_no))
    want = {run for rows in records.values() for run in governed_days(rows)}
    histories = Q.institution_histories(spark, folder)
    found = histories.withColumn("key", TX.standardize_address("full_address")).collect()
    assert {(r.line_no, r.valid_from, r.valid_to) for r in found} == want and len(found) == len(want)

    lookup = {(r.education_sector, r.address_key, r.postcode): (r.latitude, r.longitude) for r in t.lookup().collect()}
    moves, stays = {}, collections.defaultdict(list)
    for r in sorted(found, key=lambda r: r.valid_from):
        if r.key and r.postcode_vest:
            stays[r.nr_administratie, r.code_soort].append((r.valid_from, (r.key, r.postcode_vest)))
    for name, rows in stays.items():
        for (_, a), (day, b) in zip(rows, rows[1:]):
            if a != b:
                places = [lookup.get((codes[name[1]].sector_split, *x), (None, None)) for x in (a, b)]
                moves[(*name, day)] = (*a, *b, km(*places) if all(map(in_country, places)) else None)
    got = {(r.nr_administratie, r.code_soort, r.moved_on): r for r in Q.institution_moves(spark, folder).collect()}
    assert got.keys() == moves.keys()
    for k, r in got.items():
        assert tuple(r)[3:7] == moves[k][:4] and (r.distance_km == moves[k][4] or abs(r.distance_km - moves[k][4]) < 1e-6)


def test_an_older_record_returns_when_the_newer_one_ends(spark):
    rows = [(1, "01-01-2000", None), (2, "01-01-2010", "31-12-2010"), (3, "01-01-2010", "30-06-2011"), (4, "01-01-2010", "31-12-2010"),
            (5, "01-06-2010", "01-06-2010"), (6, None, None), (7, "02-01-2000", "01-01-2000")]
    texts = ["naam_volledig", "naam_straat_vest", "nr_huis_vest", "nr_huis_toev_vest", "postcode_vest", "naam_plaats_vest", "provincie_vest"]
    register = spark.createDataFrame(rows, "line_no long, dt_begin_record string, dt_einde_record string").withColumns(
        {**{c: F.lit("x") for c in texts}, "nr_administratie": F.lit("1"), "code_soort": F.lit("B")})
    book = spark.createDataFrame([("B", False), ("L", True)], "code string, is_location boolean")
    found = [(r.line_no, str(r.valid_from), str(r.valid_to)) for r in institution_histories(register, book).orderBy(*INSTITUTION, "valid_from").collect()]
    assert found == [(1, "2000-01-01", "2009-12-31"), (2, "2010-01-01", "2010-05-31"), (5, "2010-06-01", "2010-06-01"),
                     (2, "2010-06-02", "2010-12-31"), (3, "2011-01-01", "2011-06-30"), (1, "2011-07-01", "None")]
    assert institution_histories(register.limit(0), book).count() == 0


def test_nearest_location_still_in_use(spark, folder):
    places = {}
    for r in Q.Inputs(spark, folder).lookup().collect():
        if in_country((r.latitude, r.longitude)):
            places[r.education_sector, r.address_key, r.postcode] = (r.latitude, r.longitude)
    periods = [(r, places[r.education_sector, r.address_key, r.postcode_cleaned.upper()]) for r in Q.location_histories(spark, folder).collect()
               if (r.education_sector, r.address_key, r.postcode_cleaned.upper()) in places]
    want = {}
    for r, at in periods:
        if r.period_end and dt.date(2012, 1, 1) <= r.period_end <= dt.date(2022, 12, 31):
            day = r.period_end + DAY
            near = [(km(at, b), o.postcode_cleaned, o.address_key) for o, b in periods if o.education_sector == r.education_sector
                    and (o.address_key, o.postcode_cleaned) != (r.address_key, r.postcode_cleaned)
                    and o.period_start <= day and (o.period_end is None or o.period_end >= day)]
            want[r.education_sector, r.address_key, r.postcode_cleaned, r.period_end] = min(near, default=(None, None, None))
    found = {tuple(r)[:4]: r for r in Q.closure_impact(spark, folder).collect()}
    assert found.keys() == want.keys() and len(want) > 0
    for k, r in found.items():
        assert r.distance_km == want[k][0] or abs(r.distance_km - want[k][0]) < 1e-6
        assert r.distance_km is None or r.distance_km < 1e-6 or (r.nearest_postcode_cleaned, r.nearest_address_key) == want[k][1:]


def test_estimated_coordinates(spark, folder):
    t = Q.Inputs(spark, folder)
    bad = {r.geo_id for r in audit_coordinates(t.geocoded()).collect()}
    areas = collections.defaultdict(list)
    for r in t.geocoded().withColumn("key", TX.standardize_address("full_address")).collect():
        if None not in (r.latitude, r.longitude) and r.geo_id not in bad:
            parts = [p.strip().lower() for p in r.geocode_query.split(",")]
            for area in [("address", r.key, r.postcode), ("postcode", r.postcode), ("town", *parts[-3:-1])]:
                if area[1] and (area[0] == "town" or r.postcode):
                    areas[area].append((r.latitude, r.longitude))
    clean = lambda x: (x or "").strip().lower()
    points = {r.line_no: r for r in Q.refine_locations(spark, folder).withColumn("key", TX.standardize_address("full_address")).collect()}
    found = Q.complete_map_coordinates(spark, folder).collect()
    assert len(found) == len(points)
    sources = collections.Counter()
    for r in found:
        p = points[r.line_no]
        want = ("none", None, None)
        if in_country((p.latitude, p.longitude)):
            want = ("matched", p.latitude, p.longitude)
        else:
            for area in [("address", p.key, p.postcode_vest), ("postcode", p.postcode_vest), ("town", clean(p.naam_plaats_vest), clean(p.provincie_vest))]:
                if area[1] and (area[0] == "town" or p.postcode_vest) and area in areas:
                    want = (area[0], *(statistics.median(axis) for axis in zip(*areas[area])))
                    break
        sources[want[0]] += 1
        assert r.position_source == want[0] and (r.latitude, r.longitude) == pytest.approx(want[1:]) if want[1] else r.latitude is None
    assert len(sources) >= 3


def test_programme_catalogue(spark, folder):
    p = Q.Inputs(spark, folder).programmes()
    date = lambda c: D.parse_dmy(c).alias(f"_{c}")
    rows = p.distinct().select("*", date("datum_laatste_wijziging"), date("begindatum"), D.open_end(D.parse_dmy("einddatum")).alias("_einddatum")).collect()
    versions = collections.defaultdict(list)
    for r in rows:
        versions[r.opleidingscode].append(r)
    late = lambda d: (d is None, -d.toordinal() if d else 0)
    last = lambda x: (x is None, x if x is not None else "")
    texts = ["onderwijssector", "onderwijstype", "soort_opleiding_mbo", "naam", "omschrijving", "niveau", "leerweg"]
    found = {r.opleidingscode: r for r in Q.programme_catalogue(spark, folder).collect()}
    assert found.keys() == versions.keys()
    for code, rows in versions.items():
        r = min(rows, key=lambda r: (late(r._datum_laatste_wijziging), late(r._begindatum), (r._einddatum is None, r._einddatum or dt.date.min), *[last(r[c]) for c in texts]))
        got = found[code]
        begins = [x._begindatum for x in rows if x._begindatum]
        assert (got.versions, got.first_begindatum) == (len(rows), min(begins, default=None))
        assert [got[c] for c in ("onderwijssector", "onderwijstype", "naam", "omschrijving", "niveau", "leerweg")] == [
            r[c] for c in ("onderwijssector", "onderwijstype", "naam", "omschrijving", "niveau", "leerweg")]
        assert (got.begindatum, got.einddatum) == (r._begindatum, r._einddatum)
