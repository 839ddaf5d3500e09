"""Periods of use of locations, against a day-by-day merge in plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from schoolgrid.operators import histories as H
from schoolgrid.queries import Inputs, location_histories, yearly_location_changes


def merged(records):
    """Periods of one location: its records in order, joined while no free day lies between them."""
    periods = []
    for start, end, institution in sorted(records, key=lambda r: r[0]):
        if periods and start <= periods[-1][1] + dt.timedelta(days=1):
            periods[-1][1] = max(periods[-1][1], end)
        else:
            periods.append([start, end, 0, set()])
        periods[-1][2] += 1
        periods[-1][3] |= {institution} - {None}
    return periods


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_histories_equal_a_plain_merge(spark, request, folder):
    t = Inputs(spark, request.getfixturevalue(folder))
    far = dt.date(9999, 12, 30)
    places = collections.defaultdict(list)
    left_out = 0
    records = H.location_records(t.clean(), t.book())
    for r in records.collect():
        start, end = r.dt_in_bedrijf, r.dt_uit_bedrijf or far
        if r.address_key and r.postcode_cleaned and start and start <= end:
            places[tuple(r[:3])].append((start, end, r.nr_administratie))
        else:
            left_out += 1
    want = {(*place, p[0]): (None if p[1] == far else p[1], p[2], len(p[3]))
            for place, rs in places.items() for p in merged(rs)}
    rows = location_histories(spark, t.dir).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in rows} == want and len(rows) == len(want)
    assert sum(r.records for r in H.left_out_records(records).collect()) == left_out


def test_records_that_touch_join_and_a_free_day_parts_them(spark):
    day = lambda n: dt.date(2015, 1, n)
    rows = [("vocational", "a 1", "1234ab", i, s, e, None) for i, s, e in [
        ("x", day(1), day(3)), ("y", day(4), day(4)), (None, day(6), day(9)), ("x", day(7), day(8)), ("x", day(11), None)]]
    made = spark.createDataFrame(rows, "education_sector string, address_key string, postcode_cleaned string, "
                                       "nr_administratie string, dt_in_bedrijf date, dt_uit_bedrijf date, left_out string")
    found = sorted(tuple(r[3:]) for r in H.location_histories(made).collect())
    assert found == [(day(1), day(4), 2, 2), (day(6), day(9), 2, 1), (day(11), None, 1, 1)]


def test_yearly_balance(spark, small_dir):
    rows = {(r.education_sector, r.year): r for r in yearly_location_changes(spark, small_dir).collect()}
    sectors = {s for s, _ in rows}
    assert sectors and len(rows) == 11 * len(sectors)
    for (sector, year), r in rows.items():
        if year > 2012:
            assert r.open_at_year_end == rows[sector, year - 1].open_at_year_end + r.opened - r.closed
