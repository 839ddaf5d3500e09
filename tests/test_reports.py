"""Values of the map-point table and the reports on it, counted again in plain Python."""

from __future__ import annotations

import collections
from decimal import ROUND_HALF_UP, Decimal

import pytest

from schoolgrid import queries as Q

SAME = ["line_no", "education_sector", "nr_administratie", "code_functie", "code_soort", "naam_volledig", "full_address",
        "postcode_vest", "naam_plaats_vest", "provincie_vest", "dt_in_bedrijf", "dt_uit_bedrijf"]
LIFETIME = ["years_of_operation", "decade_opened", "decade_closed", "facility_type", "location_status", "operation_period"]


def one_decimal(value):
    return float(value.quantize(Decimal("0.1"), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    t = Q.Inputs(spark, mid_dir)
    matches = {r.line_no: r for r in Q.match_cascade(spark, mid_dir).collect()}
    return t.locations().collect(), {r.line_no: r for r in t.lifetimes().collect()}, matches, Q.refine_locations(spark, mid_dir).collect()


def test_map_points_join_their_parts(tables):
    locations, lifetimes, matches, points = tables
    assert len(points) == len(locations)
    found = {p.line_no: p for p in points}
    for loc in locations:
        p, life, match = found[loc.line_no], lifetimes[loc.line_no], matches.get(loc.line_no)
        assert [p[c] for c in SAME] == [loc[c] for c in SAME]
        assert [p[c] for c in LIFETIME] == [life[c] for c in LIFETIME]
        assert (match is None) == (loc.education_sector == "primary")
        assert (p.latitude, p.longitude) == ((match.latitude, match.longitude) if match else (None, None))


def coverage(points):
    sectors = collections.defaultdict(list)
    for p in points:
        if p.education_sector != "primary":
            sectors[p.education_sector].append(p.latitude is not None)
    return {s: (sum(has), len(has) - sum(has), len(has), one_decimal(Decimal(100 * sum(has)) / len(has))) for s, has in sectors.items()}


def test_coverage(spark, mid_dir, tables):
    found = Q.geocode_coverage(spark, mid_dir).collect()
    assert {r.education_sector: (r.matched, r.failed, r.total, r.coverage_pct) for r in found} == coverage(tables[3])


def test_summary_of_map_points(spark, mid_dir, tables):
    points = tables[3]
    want = collections.Counter()
    years = collections.defaultdict(list)
    for p in points:
        want["total", p.education_sector, None, None] += 1
        for section in ("facility_type", "location_status", "decade_opened"):
            if p[section] is not None:
                want[section, p.education_sector, p[section], None] += 1
        if p.years_of_operation is not None:
            years[p.education_sector].append(Decimal(str(p.years_of_operation)))
    for sector, values in years.items():
        want["mean_years", sector, None, None] = one_decimal(sum(values) / len(values))
    for sector, (matched, _, _, percent) in coverage(points).items():
        want["matched", sector, None, None] = matched
        want["coverage_pct", sector, None, None] = percent
    found = Q.refined_summary(spark, mid_dir).collect()
    assert {(r.section, r.sector, r.key1, r.key2): r.value for r in found} == dict(want) and len(found) == len(want)


def test_match_quality(spark, mid_dir, tables):
    locations, _, matches, _ = tables
    groups = collections.defaultdict(list)
    for loc in locations:
        if match := matches.get(loc.line_no):
            groups[loc.education_sector, match.match_method or "none"].append(match)
    found = {(r.education_sector, r.match_method): r for r in Q.match_quality_audit(spark, mid_dir).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        scores = [m.match_score for m in rows if m.match_score is not None]
        assert (found[key].locations, found[key].with_coordinates) == (len(rows), sum(m.latitude is not None for m in rows))
        assert found[key].mean_score == (pytest.approx(sum(scores) / len(scores)) if scores else None)
