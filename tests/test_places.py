"""Places, distances and coordinate faults, against comparisons of all pairs in plain Python."""

from __future__ import annotations

import collections
import math
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from schoolgrid import queries as Q
from schoolgrid.functions import text as TX
from schoolgrid.operators.coordinate_audit import audit_coordinates
from schoolgrid.operators.nearest import nearest
from schoolgrid.plans import jobs


GEOCODED = ("geo_id long, education_sector string, postcode string, full_address string, geocode_query string, "
            "latitude double, longitude double")


def km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in place] for place in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def in_country(place):
    return None not in place and 50.7 <= place[0] <= 53.6 and 3.3 <= place[1] <= 7.3


def expected_faults(rows):
    """Faults per geo_id of (geo_id, sector, postcode, key, query, latitude, longitude)."""
    towns, addresses, want = collections.defaultdict(list), collections.defaultdict(list), {}
    inside = []
    for row in rows:
        place = row[5:7]
        if None in place:
            continue
        if not in_country(place):
            want[row[0]] = (True, False, False)
            continue
        parts = [p.strip().lower() for p in (row[4] or "").split(",")]
        town = tuple(parts[-3:-1]) if len(parts) > 2 and parts[-3] else None
        address = row[1:4] if row[3] and None not in row[1:4] else None
        inside.append((row[0], place, town, address))
        towns[town].append(place)
        addresses[address].append(place)
    centres = {t: [statistics.median(axis) for axis in zip(*places)] for t, places in towns.items()}
    for geo_id, place, town, address in inside:
        far = town is not None and km(place, centres[town]) > 25
        against = address is not None and any(km(place, other) > 1 for other in addresses[address])
        if far or against:
            want[geo_id] = (False, far, against)
    return want


def faults(geocoded):
    keyed = geocoded.withColumn("key", TX.standardize_address("full_address"))
    rows = keyed.select("geo_id", "education_sector", "postcode", "key", "geocode_query", "latitude", "longitude").collect()
    found = audit_coordinates(geocoded).collect()
    assert len({r.geo_id for r in found}) == len(found)
    return {r.geo_id: tuple(r)[1:] for r in found}, expected_faults([tuple(r) for r in rows])


def test_coordinate_faults_of_the_geocoded_table(spark, mid_dir):
    found, want = faults(Q.Inputs(spark, mid_dir).geocoded())
    assert found == want and len(set(want.values())) > 1


def test_answers_close_to_the_limit(spark):
    """Answers for one address in a circle of about 1 km across: many pairs are just within or beyond the limit."""
    rng = random.Random(7)
    rows = []
    for address in range(12):
        for _ in range(40):
            t, r = rng.uniform(0, 2 * math.pi), 0.5 * rng.uniform(0.9, 1.01) / 111.2
            rows.append((len(rows), "higher", "1234AB", f"Laan {address}", f"Laan {address}, 1234AB, Dorp, Drenthe, Netherlands",
                         53.0 + r * math.sin(t), 6.5 + r * math.cos(t) / math.cos(math.radians(53))))
    found, want = faults(spark.createDataFrame(rows, GEOCODED))
    assert found == want and 0 < len(want) < len(rows)


def test_answers_far_from_their_town(spark):
    rng = random.Random(5)
    rows = []
    for n, town in enumerate(["Stad, Utrecht", " stad ,UTRECHT", "Stad, Drenthe", ", Drenthe", "Veen, "] * 41):
        place = 52.1 + rng.gauss(0, 0.15), 5.1 + rng.gauss(0, 0.2)
        rows.append((n, "higher", "1234AB", f"Laan {n}", f"Laan {n}, 1234AB, {town}, Netherlands", *place))
    # No query, too few parts, an answer abroad, and none at all.
    rows += [(900, "higher", None, None, None, 52.0, 5.0), (901, "higher", "", "", "Utrecht, Netherlands", 52.0, 5.0),
             (902, "higher", "1234AB", "Laan 1", "Laan 1, 1234AB, Stad, Utrecht, Netherlands", 0.0, 0.0),
             (903, "higher", "1234AB", "Laan 1", "Laan 1, 1234AB, Stad, Utrecht, Netherlands", None, None)]
    found, want = faults(spark.createDataFrame(rows, GEOCODED))
    assert found == want and (False, True, False) in want.values()


def expected_nearest(points, targets):
    found = {}
    for line_no, kind, *place in points:
        near = min(((km(place, t[2:]), t[0]) for t in targets if t[1] == kind), default=(None, None))
        found[line_no, kind] = near
    return found


def same_nearest(rows, want):
    assert len(rows) == len(want)
    for line_no, kind, nearest_line_no, distance in rows:
        km_away, who = want[line_no, kind]
        assert nearest_line_no == who
        assert distance is None if km_away is None else abs(distance - km_away) < 1e-6


def test_nearest_equals_all_distances(spark):
    rng = random.Random(3)
    # A dense town, places all over the country, and one kind whose only target is at the other end.
    town = lambda: (52.0 + rng.gauss(0, 0.01), 4.3 + rng.gauss(0, 0.01))
    wide = lambda: (rng.uniform(50.7, 53.6), rng.uniform(3.3, 7.3))
    targets = [(i, "a", *(town() if i % 3 else wide())) for i in range(300)]
    targets += [(1000, "b", 53.6, 7.3), (1001, "a", *targets[5][2:]), (999, "a", *targets[7][2:])]
    places = [town() for _ in range(60)] + [wide() for _ in range(60)] + [targets[5][2:], targets[7][2:], (50.7, 3.3)]
    points = [(i, kind, *place) for i, place in enumerate(places) for kind in ("a", "b", "none")]
    schema = "line_no long, kind string, latitude double, longitude double"
    rows = nearest(spark.createDataFrame(points, schema), spark.createDataFrame(targets, schema)).collect()
    same_nearest(rows, expected_nearest(points, targets))


def test_nearest_onward_locations(spark, mid_dir):
    t = Q.Inputs(spark, mid_dir)
    refined = jobs.refine(t.shared_locations(), t.book(), t.shared_lookup(), Q.AS_OF)
    rows = [tuple(r) for r in refined.where("location_status = 'Active'").select(
        "line_no", "education_sector", "latitude", "longitude").collect() if in_country((r.latitude, r.longitude))]
    points = [(r[0], kind, *r[2:]) for r in rows if r[1] == "secondary" for kind in ("vocational", "higher")]
    assert points
    same_nearest(Q.nearest_onward_locations(spark, mid_dir).collect(), expected_nearest(points, rows))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_places_equal_links_of_all_pairs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = Q.Inputs(spark, data_dir).locations().select(
        "line_no", "education_sector", "postcode_cleaned", TX.standardize_address("full_address").alias("key")).collect()
    place = {r.line_no: r.line_no for r in rows}
    blocks = collections.defaultdict(list)
    for r in rows:
        if r.postcode_cleaned and r.key:
            blocks[r.education_sector, r.postcode_cleaned, re.sub("[^0-9]", "", r.key)].append(r)
    links = [(a.line_no, b.line_no) for block in blocks.values() for i, a in enumerate(block) for b in block[:i]
             if 100 * (max(len(a.key), len(b.key)) - edits(a.key, b.key)) >= 85 * max(len(a.key), len(b.key))]
    while changed := [(a, b) for a, b in links if place[a] != place[b]]:
        for a, b in changed:
            place[a] = place[b] = min(place[a], place[b])
    sizes = collections.Counter(place[r.line_no] for r in rows)
    found = Q.link_duplicate_locations(spark, data_dir).collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter(
        (r.line_no, place[r.line_no], sizes[place[r.line_no]]) for r in rows)
    assert max(sizes.values()) > 1
