"""Address matching against brute-force search, and the cascade's rules."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.operators import fuzzy, matching
from schoolgrid.queries import Inputs


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


def brute_force(keys, lookup, threshold=85):
    """Every pair in the same sector and postcode, scored one by one."""
    blocks = collections.defaultdict(list)
    for e in lookup:
        if e.postcode and e.address_key:
            blocks[(e.education_sector, e.postcode)].append(e)
    passing, best = set(), {}
    for k in keys:
        if not k.postcode_vest or not k.address_key:
            continue
        for e in blocks.get((k.education_sector, k.postcode_vest), []):
            d = levenshtein(k.address_key, e.address_key)
            longer = max(len(k.address_key), len(e.address_key))
            score = 100 * (1 - d / longer)
            if 100 * (longer - d) >= threshold * longer:
                passing.add((k.line_no, e.first_geo_id))
            cur = best.get(k.line_no)
            if cur is None or (-score, e.first_geo_id) < (-cur[0], cur[1]):
                best[k.line_no] = (score, e.first_geo_id)
    return passing, best


def _lookup_rows(spark, rows):
    return spark.createDataFrame(rows, "education_sector string, postcode string, address_key string, "
                                       "first_geo_id long, latitude double, longitude double")


def _key_rows(spark, rows):
    return spark.createDataFrame(rows, "line_no long, education_sector string, postcode_vest string, "
                                       "address_key string")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_similarity_join_equals_brute_force(spark, folder, request):
    t = Inputs(spark, request.getfixturevalue(folder))
    locs, lookup = t.locations(), t.lookup()
    keys = matching.location_keys(locs)
    got = {(r.line_no, r.first_geo_id) for r in matching.similar_pairs(keys, lookup).collect()}
    passing, best = brute_force(keys.collect(), lookup.collect())
    assert got == passing
    bc = {r.line_no: (r.best_score, r.best_geo_id)
          for r in matching.best_candidate(locs, lookup).where("best_geo_id is not null").collect()}
    assert bc == best


def test_similarity_join_on_a_crowded_block(spark):
    # Made-up keys: many near-identical addresses sharing one postcode.
    entries = [("higher", "1234AB", f"kerkstraat {i}", i, 52.0, 4.0) for i in range(1, 60)]
    entries += [("higher", "1234AB", "laan van meerdervoort 120", 100, None, None),
                ("higher", "1234AB", "éénhoornstraat 7", 101, 51.0, 5.0)]
    probes = [(1, "higher", "1234AB", "kerkstraat 12"), (2, "higher", "1234AB", "kerkstrat 5"),
              (3, "higher", "1234AB", "laan van merdervoort 120"), (4, "higher", "1234AB", "eenhoornstraat 7"),
              (5, "higher", "9999ZZ", "kerkstraat 12"), (6, "higher", "", "kerkstraat 12"),
              (7, "higher", "1234AB", "x")]
    lookup, keys = _lookup_rows(spark, entries), _key_rows(spark, probes)
    got = {(r.line_no, r.first_geo_id) for r in matching.similar_pairs(keys, lookup).collect()}
    passing, _ = brute_force(keys.collect(), lookup.collect())
    assert got == passing and (3, 100) in got and (4, 101) in got


def test_cascade_exact_hit_with_null_coordinates_does_not_fall_through(spark):
    loc = spark.createDataFrame(
        [(1, "higher", "Kerkstraat 12 ", "1234AB"), (2, "higher", "Kerkstrat 12 ", "1234AB"),
         (3, "primary", "Kerkstraat 12 ", "1234AB"), (4, "higher", "  ", "1234AB")],
        "line_no long, education_sector string, full_address string, postcode_vest string")
    geo = spark.createDataFrame(
        [(10, "higher", "kerkstraat 12", "1234AB", 52.0, 4.0), (11, "higher", "KERKSTRAAT  12", "1234AB", None, None)],
        "geo_id long, education_sector string, full_address string, postcode string, latitude double, "
        "longitude double")
    lookup = matching.coordinate_lookup(geo)
    out = {r.line_no: r for r in matching.match_cascade(loc, lookup).collect()}
    assert set(out) == {1, 2, 4}
    assert (out[1].match_method, out[1].matched_geo_id, out[1].latitude) == ("exact", 10, None)
    # "kerkstrat 12" standardises to "kerkstraatat 12": two edits from "kerkstraat 12".
    assert out[2].match_method == "fuzzy" and out[2].match_score == pytest.approx(100 * (1 - 2 / 15))
    assert out[4].match_method is None
    coords = {r.line_no: r.latitude for r in matching.attach_coordinates(loc, lookup).collect()}
    assert coords == {1: None, 2: None, 3: None, 4: None}


def test_fuzzy_plan_has_no_cartesian_product(spark, small_dir):
    t = Inputs(spark, small_dir)
    plan = matching.match_fuzzy(t.locations(), t.lookup())._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_weighted_scorer():
    assert fuzzy.weighted_score("kerkstraat 12", "kerkstraat 12") == 100
    assert fuzzy.weighted_score("", "kerkstraat") == 0
    long_text = "kerkstraat 12 1234ab delft zuidholland netherlands"
    assert fuzzy.weighted_score("kerkstraat 1", long_text) >= 85
    assert fuzzy.lcs_length("abcbdab", "bdcaba") == 4
    assert fuzzy.ratio("abc", "abd") == 67  # 200 * 2 / 6, rounded


def test_weighted_match_returns_one_row_per_location(spark, small_dir):
    t = Inputs(spark, small_dir)
    locs = t.locations()
    out = fuzzy.match_weighted(locs, t.geocoded())
    n = locs.where(F.col("education_sector") != "primary").count()
    assert out.count() == n == out.select("line_no").distinct().count()


def test_weighted_match_accepts_a_three_column_lookup(spark):
    # Made-up old-shape lookup: only the long query text and coordinates.
    loc = spark.createDataFrame(
        [(1, "higher", "Kerkstraat 12 ", "1234 AB"), (2, "higher", "Dorpsweg 3 ", "1234AB"),
         (3, "higher", "Kerkstraat 12 ", "9999ZZ")],
        "line_no long, education_sector string, full_address string, postcode_vest string")
    lookup = spark.createDataFrame(
        [("Kerkstraat 12 , 1234AB, Delft, Zuid-Holland, Netherlands", 52.0, 4.0),
         ("Molenlaan 8 , 1234AB, Delft, Zuid-Holland, Netherlands", 51.0, 4.5)],
        "geocode_query string, latitude double, longitude double")
    out = {r.line_no: (r.latitude, r.match_score is not None) for r in fuzzy.match_weighted(loc, lookup).collect()}
    assert out[1] == (52.0, True) and out[3] == (None, False)


def plain_ratio(a, b):
    """Percent of both texts in their longest common subsequence, by the table of all prefixes."""
    if not a or not b:
        return 0
    row = [0] * (len(b) + 1)
    for x in a:
        last, row = row, [0]
        for j, y in enumerate(b, 1):
            row.append(last[j - 1] + 1 if x == y else max(last[j], row[-1]))
    return round(200 * row[-1] / (len(a) + len(b)))


def plain_score(a, b):
    """The weighted score of two standardised texts, from its definition."""
    a, b = ("".join(c for c in t if not 0x80 <= ord(c) <= 0xFF).strip() for t in (a, b))
    if not a or not b:
        return 0
    def part(x, y):
        x, y = sorted((x, y), key=len)
        return max(plain_ratio(x, y[i:i + len(x)]) for i in range(len(y) - len(x) + 1))
    q = max(len(a), len(b)) / min(len(a), len(b))
    compare, w = (plain_ratio, 1) if q < 1.5 else (part, 0.6 if q > 8 else 0.9)
    both = sorted(set(a.split()) & set(b.split()))
    s, x, y = (" ".join(both + sorted(set(t.split()) - set(both))) for t in ("", a, b))
    pairs = [(" ".join(sorted(a.split())), " ".join(sorted(b.split()))), (s, x), (s, y), (x, y)]
    return round(max([plain_ratio(a, b), w * compare(a, b)] + [0.95 * w * compare(*p) for p in pairs]))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weighted_match_equals_brute_force(spark, folder, request):
    t = Inputs(spark, request.getfixturevalue(folder))
    locs, geo = t.locations(), t.geocoded()
    got = fuzzy.match_weighted(locs, geo).collect()
    entries = {}
    for e in geo.withColumn("k", TX.standardize_address("geocode_query")).orderBy("geo_id").collect():
        parts = (e.geocode_query or "").split(",")
        if e.k and len(parts) >= 4 and parts[-4].strip():
            first = entries.get((e.education_sector, parts[-4].strip(), e.k), (e.geo_id,))[0]
            entries[e.education_sector, parts[-4].strip(), e.k] = (first, e.latitude, e.longitude)
    want = []
    for loc in locs.where("education_sector != 'primary'").withColumn("k", TX.standardize_address("full_address")).collect():
        scores = [(-plain_score(loc.k, k), *found) for (sector, postcode, k), found in entries.items()
                  if (sector, postcode) == (loc.education_sector, loc.postcode_vest)]
        best = min(scores, key=lambda s: s[:2], default=(0,))
        want.append((loc.line_no, best[1], -float(best[0]), *best[2:]) if best[0] <= -85 else (loc.line_no, None, None, None, None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert any(w[1] for w in want)


def test_weighted_scores_worked_out_by_hand():
    # One letter of eleven differs: 200 * 10 / 22 = 90.9.
    assert fuzzy.weighted_score("kerklaan 12", "kerklaan 13") == 91
    # The same words in another order: 95% of 100.
    assert fuzzy.weighted_score("12 kerklaan", "kerklaan 12") == 95
    # Contained in a text 3 times as long: 90% of 100; more than 8 times as long: 60%.
    assert fuzzy.weighted_score("abcde", "abcde fghijklmn") == 90
    assert fuzzy.weighted_score("ab", "ab" + "x" * 16) == 60
    assert fuzzy.weighted_score("\u00e9\u00e8", "kerk") == 0


def test_pair_scores_equal_the_python_scorer(spark, small_dir):
    pairs = Inputs(spark, small_dir).geocoded().select(
        "geo_id", F.col("full_address").alias("left"), F.col("geocode_query").alias("right"))
    for r in fuzzy.score_pairs(pairs).collect():
        assert r.score == fuzzy.weighted_score(r.left, r.right)


def test_cascade_equals_brute_force(spark, odd_dir):
    t = Inputs(spark, odd_dir)
    locs, lookup = t.locations(), t.lookup()
    keys = matching.location_keys(locs).collect()
    entries = lookup.collect()
    exact = {(e.education_sector, e.postcode, e.address_key): e for e in entries if e.address_key}
    misses = [k for k in keys if (k.education_sector, k.postcode_vest, k.address_key) not in exact
              or not k.address_key]
    passing, best = brute_force(misses, entries)
    by_id = {e.first_geo_id: e for e in entries}
    want = {}
    for k in keys:
        hit = exact.get((k.education_sector, k.postcode_vest, k.address_key)) if k.address_key else None
        if hit is not None:
            want[k.line_no] = ("exact", hit.first_geo_id, 100.0, hit.latitude)
        elif k.line_no in best and (k.line_no, best[k.line_no][1]) in passing:
            score, geo_id = best[k.line_no]
            want[k.line_no] = ("fuzzy", geo_id, score, by_id[geo_id].latitude)
        else:
            want[k.line_no] = (None, None, None, None)
    got = {r.line_no: (r.match_method, r.matched_geo_id, r.match_score, r.latitude)
           for r in matching.match_cascade(locs, lookup).collect()}
    assert got == want


def test_score_bounds_settle_most_pairs_without_the_scorer(spark, mid_dir):
    t = Inputs(spark, mid_dir)
    geocoded = t.geocoded().withColumns({"postcode": fuzzy.postcode_from_text("geocode_query"), "full_address": F.col("geocode_query")})
    texts = matching.location_keys(t.shared_locations()).dropDuplicates(["education_sector", "postcode_vest", "address_key"])
    pairs = fuzzy.bounded_pairs(texts, matching.coordinate_lookup(geocoded), 0)
    every = pairs.select("address_key", "entry_key", "least", "most").collect()
    assert all(r.least <= fuzzy.weighted_score(r.address_key, r.entry_key) <= r.most for r in every)
    _, open_ = fuzzy.undecided_pairs(pairs.where("most >= 85"))
    assert open_.count() < 0.2 * len(every) and len(every) > 1_000


def test_only_locations_with_nothing_alike_are_compared_with_their_whole_postcode(spark, monkeypatch):
    streets = [f"{a}{b}straat {n}" for a in ("kerk", "molen", "haven") for b in ("", "veld", "dijk") for n in range(1, 60)]
    entries = spark.createDataFrame([(i, "higher", "1234AB", a, 52.0, 5.0) for i, a in enumerate(streets)],
                                    "geo_id long, education_sector string, postcode string, full_address string, latitude double, longitude double")
    asked = ["kerkstraat 9x", "molenstr 7 a b", "havendijk 12", "zzz", "qqqq 1"]
    locations = spark.createDataFrame([(i, "higher", "1234AB", a) for i, a in enumerate(asked)],
                                      "line_no long, education_sector string, postcode_vest string, full_address string")
    compared, block_pairs = [], matching.block_pairs
    monkeypatch.setattr(matching, "block_pairs", lambda keys, lookup: compared.extend(keys.collect()) or block_pairs(keys, lookup))
    lookup = matching.coordinate_lookup(entries)
    found = {r.line_no: r.best_score for r in matching.best_candidate(locations, lookup).collect()}
    keys = {r.line_no: r.address_key for r in matching.location_keys(locations).collect()}
    best = {i: max(100 * (1 - levenshtein(k, e.address_key) / max(len(k), len(e.address_key))) for e in lookup.collect()) for i, k in keys.items()}
    assert found == pytest.approx(best)
    assert {r.line_no for r in compared} == {i for i, score in best.items() if score < 70} and len(compared) < len(asked)
