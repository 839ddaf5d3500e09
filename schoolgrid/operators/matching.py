"""Address matching: attach coordinates from a geocoded lookup to sector locations.

Both sides are reduced to the crude standardised address key
(:func:`schoolgrid.functions.text.standardize_address`).  The cascade tries
the cheap equi-join first and sends only the misses to the similarity join.

Similarity join.  A location and a lookup entry are candidates when they
share sector and postcode (blank postcodes and blank keys never match) and
their edit similarity ``100 * (1 - d / L)`` reaches the threshold, where d is
the edit distance in characters and L the longer key length.  Instead of
scoring every pair in a postcode block, candidates come from an exact
pigeonhole filter: a lookup key of length m is cut into k segments, k one
more than the largest distance any passing pair with it can have, so a
passing location key must contain at least one segment unchanged, shifted by
no more than the edits allow.  Locations emit the substrings that could be
such a segment, entries emit their segments, and an equi-join on
(sector, postcode, entry length, segment number, text) yields exactly the
pairs worth scoring.  No pair that can pass is lost, and pairs that share no
segment are never formed, so a crowded postcode does not turn into a
quadratic block.  The distance is computed natively with an early-exit bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolgrid.functions import text as TX
from schoolgrid.session import materialize

THRESHOLD = 85
PRIMARY = "primary"
# Thresholds tried in turn for the most similar entry.  Below the last one the segments would
# be single letters, which nearly every entry has.
FALLING = (THRESHOLD, 70)
# Places over which the entries of one postcode are spread when all of them must be scored.
BLOCK_PARTS = 16


def coordinate_lookup(geocoded: DataFrame, id_col: str = "geo_id") -> DataFrame:
    """One coordinate pair per (sector, postcode, address key); the last row wins.

    The row with the highest id gives the coordinates, even when they are
    null, and first_geo_id is the lowest id of the group.  An aggregate with
    map-side partial results, so repeated keys cost little.
    """
    g = geocoded.withColumn("address_key", TX.standardize_address("full_address"))
    return (g.groupBy("education_sector", "postcode", "address_key")
            .agg(F.min(id_col).alias("first_geo_id"),
                 F.max_by(F.struct("latitude", "longitude"), id_col).alias("_last"))
            .select("education_sector", "postcode", "address_key", "first_geo_id",
                    F.col("_last.latitude").alias("latitude"),
                    F.col("_last.longitude").alias("longitude")))


def location_keys(locations: DataFrame) -> DataFrame:
    """Non-primary locations with their matching key."""
    return (locations.where(F.col("education_sector") != PRIMARY)
            .select("line_no", "education_sector", "postcode_vest",
                    TX.standardize_address("full_address").alias("address_key")))


def _exact_join(keys: DataFrame, lookup: DataFrame) -> DataFrame:
    lk = lookup.select(F.col("education_sector").alias("_s"), F.col("postcode").alias("_p"),
                       F.col("address_key").alias("_k"), "first_geo_id", "latitude", "longitude")
    cond = ((keys["education_sector"] == lk["_s"]) & (keys["postcode_vest"] == lk["_p"])
            & (keys["address_key"] == lk["_k"]) & (keys["address_key"] != F.lit("")))
    return keys.join(lk, cond, "left").withColumn("matched", F.col("_k").isNotNull()).drop("_s", "_p", "_k")


def match_exact(locations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exact standardised-address match of non-primary locations; coordinates may be null on a hit."""
    j = _exact_join(location_keys(locations), lookup)
    return j.select("line_no", "matched",
                    F.when(F.col("matched"), F.col("first_geo_id")).alias("matched_geo_id"),
                    "latitude", "longitude")


def _max_distance(length: Column, threshold: int) -> Column:
    """Largest edit distance that still passes at a given longer-key length."""
    return F.floor(F.lit(100 - threshold) * length / F.lit(100)).cast("int")


def _segments(m: Column, threshold: int) -> tuple[Column, Column, Column]:
    """Segment count, base length and number of one-longer segments for a key of length m."""
    longest_partner = F.floor(F.lit(100) * m / F.lit(threshold))
    k = _max_distance(longest_partner, threshold) + 1
    return k, F.floor(m / k).cast("int"), (m % k).cast("int")


def _seg_start(i: Column, k: Column, base: Column, extra: Column) -> Column:
    return i * base + F.greatest(F.lit(0), i - (k - extra))


def _seg_len(i: Column, k: Column, base: Column, extra: Column) -> Column:
    return base + F.when(i >= k - extra, 1).otherwise(0)


def _entry_segments(lookup: DataFrame, threshold: int) -> DataFrame:
    e = (lookup.where((F.col("postcode") != "") & (F.col("address_key") != ""))
         .select("education_sector", "postcode", F.col("address_key").alias("entry_key"),
                 "first_geo_id", "latitude", "longitude")
         .withColumn("m", F.char_length("entry_key")))
    k, base, extra = _segments(F.col("m"), threshold)
    e = e.withColumns({"_k": k, "_base": base, "_extra": extra})
    e = e.withColumn("seg", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    start = _seg_start(F.col("seg"), F.col("_k"), F.col("_base"), F.col("_extra"))
    length = _seg_len(F.col("seg"), F.col("_k"), F.col("_base"), F.col("_extra"))
    return e.select("education_sector", "postcode", "m", "seg",
                    F.substring(F.col("entry_key"), start + 1, length).alias("seg_text"),
                    "entry_key", "first_geo_id", "latitude", "longitude")


def _probe_substrings(keys: DataFrame, lookup: DataFrame, threshold: int) -> DataFrame:
    """For each location key, every substring that could be an unchanged entry segment.

    Only entry lengths that occur in the lookup at the location's sector and
    postcode are tried, so a location without possible partners costs nothing.
    """
    lengths = (lookup.where((F.col("postcode") != "") & (F.col("address_key") != ""))
               .select("education_sector", "postcode", F.char_length("address_key").alias("m")).distinct())
    p = (keys.where((F.col("postcode_vest") != "") & (F.col("address_key") != ""))
         .select("line_no", "education_sector", F.col("postcode_vest").alias("postcode"), "address_key")
         .withColumn("n", F.char_length("address_key")))
    lo = F.ceil(F.lit(threshold) * F.col("n") / F.lit(100)).cast("int")
    hi = F.floor(F.lit(100) * F.col("n") / F.lit(threshold)).cast("int")
    p = p.join(lengths, ["education_sector", "postcode"]).where((F.col("m") >= lo) & (F.col("m") <= hi))
    longer = F.greatest(F.col("n"), F.col("m"))
    p = p.where(F.lit(100) * (longer - F.abs(F.col("n") - F.col("m"))) >= F.lit(threshold) * longer)
    k, base, extra = _segments(F.col("m"), threshold)
    p = p.withColumns({"_k": k, "_base": base, "_extra": extra,
                       "_tau": _max_distance(longer, threshold), "_delta": F.col("n") - F.col("m")})
    p = p.withColumn("seg", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    start = _seg_start(F.col("seg"), F.col("_k"), F.col("_base"), F.col("_extra"))
    length = _seg_len(F.col("seg"), F.col("_k"), F.col("_base"), F.col("_extra"))
    # Edits before the segment shift it by s, edits after it must make up
    # delta - s, and together they cannot exceed tau.
    s_lo = F.ceil((F.col("_delta") - F.col("_tau")) / F.lit(2)).cast("int")
    s_hi = F.floor((F.col("_delta") + F.col("_tau")) / F.lit(2)).cast("int")
    p = p.withColumns({"_start": start, "_len": length})
    first = F.greatest(F.col("_start") + s_lo, F.lit(0))
    last = F.least(F.col("_start") + s_hi, F.col("n") - F.col("_len"))
    p = p.where(first <= last).withColumn("pos", F.explode(F.sequence(first, last)))
    return p.select("line_no", "education_sector", "postcode", "m", "seg",
                    F.substring(F.col("address_key"), F.col("pos") + 1, F.col("_len")).alias("seg_text"),
                    "address_key")


def _score(d: Column, longer: Column) -> Column:
    return F.lit(100.0) * (F.lit(1.0) - d / longer)


def best_per_location(pairs: DataFrame) -> DataFrame:
    """Highest score per location, ties to the lowest first_geo_id (an associative min)."""
    best = F.min(F.struct((-F.col("match_score")).alias("neg"), "first_geo_id", "latitude", "longitude"))
    return (pairs.groupBy("line_no").agg(best.alias("_b"))
            .select("line_no", F.col("_b.first_geo_id").alias("matched_geo_id"),
                    (-F.col("_b.neg")).alias("match_score"),
                    F.col("_b.latitude").alias("latitude"), F.col("_b.longitude").alias("longitude")))


def similar_pairs(keys: DataFrame, lookup: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Every (location, entry) pair in the same sector and postcode that reaches the threshold."""
    probes = _probe_substrings(keys, lookup, threshold)
    segs = _entry_segments(lookup, threshold)
    j = probes.join(segs, ["education_sector", "postcode", "m", "seg", "seg_text"], "inner")
    j = j.select("line_no", "address_key", "entry_key", "first_geo_id", "latitude", "longitude").dropDuplicates(
        ["line_no", "first_geo_id"])
    longer = F.greatest(F.char_length("address_key"), F.char_length("entry_key"))
    j = j.withColumn("_L", longer).withColumn(
        "_d", F.call_function("levenshtein", F.col("address_key"), F.col("entry_key"),
                                 _max_distance(F.col("_L"), threshold)))
    j = j.where((F.col("_d") >= 0)
                & (F.lit(100) * (F.col("_L") - F.col("_d")) >= F.lit(threshold) * F.col("_L")))
    return j.withColumn("match_score", _score(F.col("_d"), F.col("_L")))


def fuzzy_best(keys: DataFrame, lookup: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Best passing entry per location key (only locations with a passing candidate)."""
    return best_per_location(similar_pairs(keys, lookup, threshold))


def match_fuzzy(locations: DataFrame, lookup: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Fuzzy match for non-primary locations without an exact hit; one row per such location."""
    j = _exact_join(location_keys(locations), lookup)
    misses = j.where(~F.col("matched")).select("line_no", "education_sector", "postcode_vest", "address_key")
    best = fuzzy_best(misses, lookup, threshold)
    return misses.select("line_no").join(best, "line_no", "left").select(
        "line_no", "matched_geo_id", "match_score", "latitude", "longitude")


def block_pairs(keys: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every location key with every entry of its sector and postcode, for scorers that no filter can serve.

    The entries of each postcode are spread over BLOCK_PARTS places, and keys go
    to all of them, so that a crowded postcode is the work of many tasks.
    """
    entries = lookup.where((F.col("postcode") != "") & (F.col("address_key") != "")).select(
        "education_sector", F.col("postcode").alias("postcode_vest"), F.col("address_key").alias("entry_key"),
        "first_geo_id", "latitude", "longitude", *[c for c in lookup.columns if c == "entry_facts"],
        F.pmod(F.xxhash64("address_key"), F.lit(BLOCK_PARTS)).cast("int").alias("part"))
    spread = keys.where((F.col("postcode_vest") != "") & (F.col("address_key") != "")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_PARTS - 1))))
    return spread.join(entries, ["education_sector", "postcode_vest", "part"])


def best_candidate(locations: DataFrame, lookup: DataFrame, thresholds: tuple[int, ...] = FALLING) -> DataFrame:
    """Most similar entry in the same sector and postcode for every non-primary location, however low its score.

    The segment filter runs at falling thresholds, each time only for locations
    still without a candidate, since any candidate at a threshold beats every
    one below it.  Only locations with nothing alike are scored against their
    whole postcode block.
    """
    keys = location_keys(locations)
    rest, best = keys, None
    for threshold in thresholds:
        found = materialize(fuzzy_best(rest, lookup, threshold))
        best = found if best is None else best.unionByName(found)
        rest = materialize(rest.join(found.select("line_no"), "line_no", "left_anti"))
    pairs = block_pairs(rest, lookup)
    longer = F.greatest(F.char_length("address_key"), F.char_length("entry_key"))
    pairs = pairs.withColumn("match_score", _score(F.levenshtein("address_key", "entry_key"), longer))
    best = best.unionByName(best_per_location(pairs))
    return keys.select("line_no").join(best, "line_no", "left").select(
        "line_no", F.col("matched_geo_id").alias("best_geo_id"), F.col("match_score").alias("best_score"))


def match_cascade(locations: DataFrame, lookup: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Exact match first, fuzzy match for the misses; one row per non-primary location.

    An exact hit wins even when its coordinates are null (no fall-through).
    """
    # Written once: both the result and the search for the misses begin here.
    j = materialize(_exact_join(location_keys(locations), lookup))
    misses = j.where(~F.col("matched")).select("line_no", "education_sector", "postcode_vest", "address_key")
    found = ["matched_geo_id", "match_score", "latitude", "longitude"]
    best = fuzzy_best(misses, lookup, threshold).select("line_no", F.struct(*found).alias("fuzzy"))
    exact = F.struct(F.col("first_geo_id").alias("matched_geo_id"), F.lit(100.0).alias("match_score"),
                     "latitude", "longitude")
    method = F.when(F.col("matched"), F.lit("exact")).when(F.col("fuzzy").isNotNull(), F.lit("fuzzy"))
    match = F.when(F.col("matched"), exact).otherwise(F.col("fuzzy"))
    return (j.join(best, "line_no", "left").select("line_no", method.alias("match_method"), match.alias("match"))
            .select("line_no", "match_method", *[f"match.{c}" for c in found]))


def attach_coordinates(locations: DataFrame, lookup: DataFrame | None,
                       threshold: int = THRESHOLD) -> DataFrame:
    """Coordinates for every sector location: matched outside primary, null in primary.

    Without a lookup every row gets null coordinates.
    """
    base = locations.select("line_no", "education_sector")
    if lookup is None:
        return base.withColumns({"latitude": F.lit(None).cast("double"),
                                 "longitude": F.lit(None).cast("double")})
    m = match_cascade(locations, lookup, threshold).select("line_no", "latitude", "longitude")
    return base.join(m, "line_no", "left")
