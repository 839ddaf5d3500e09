"""Weighted token similarity (0-100) between address texts, and a match that uses it.

This scorer suits lookups that only carry the long query text sent to the
geocoding service (address, postcode, city, province, country): it compares
whole texts, their sorted words, their shared words and, when one text is much
longer, the best stretch of the longer one.

It runs per pair in Python, in an Arrow-batched pandas UDF.  The match sends it
few pairs: lengths, shared words and shared letters bound the score of a pair in
native code, which settles most pairs that share a sector and a postcode.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolgrid.functions import text as TX
from schoolgrid.operators import matching
from schoolgrid.session import materialize

THRESHOLD = 85
_LATIN_1 = re.compile("[\u0080-ÿ]")
_NO_WORD = re.compile(r"\W")


def process(text: str | None) -> str:
    """Text without accented Latin letters, in lower case, every sign a space; keeps a standardised address as it is."""
    return _NO_WORD.sub(" ", _LATIN_1.sub("", text or "").lower()).strip()


def _places(text: str) -> dict[str, int]:
    """For each character the bits of the places where it stands."""
    places: dict[str, int] = {}
    for i, character in enumerate(text):
        places[character] = places.get(character, 0) | 1 << i
    return places


def _common(places: dict[str, int], length: int, other: str) -> int:
    """Longest common subsequence of another text and one of this length with these places."""
    full = (1 << length) - 1
    free = full
    for character in other:
        hit = free & places.get(character, 0)
        free = (free + hit | free - hit) & full
    return length - free.bit_count()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence."""
    return _common(_places(a), len(a), b)


def ratio(a: str, b: str) -> int:
    """Share of both texts that their longest common subsequence covers, in percent; 0 if either is empty."""
    return round(200 * lcs_length(a, b) / (len(a) + len(b))) if a and b else 0


def partial_ratio(a: str, b: str) -> int:
    """Highest ratio of the shorter text with any equally long stretch of the longer one."""
    short, long = sorted((a, b), key=len)
    if not short:
        return 0
    places, n = _places(short), len(short)
    return round(100 * max(_common(places, n, long[i:i + n]) for i in range(len(long) - n + 1)) / n)


def weighted_score(a: str | None, b: str | None) -> int:
    """Weighted similarity of two texts, 0 to 100.

    Texts of similar length are compared as a whole, others by stretches of the
    longer one, which count for less.  Comparisons of words in sorted order
    count 5% less than those of the texts as written.
    """
    a, b = process(a), process(b)
    if not a or not b:
        return 0
    longer = max(len(a), len(b)) / min(len(a), len(b))
    compare, weight = (ratio, 1.0) if longer < 1.5 else (partial_ratio, 0.6 if longer > 8 else 0.9)
    words, others = set(a.split()), set(b.split())
    shared = " ".join(sorted(words & others))
    left, right = (" ".join(filter(None, [shared, *sorted(w - s)])) for w, s in ((words, others), (others, words)))
    in_order = [(" ".join(sorted(a.split())), " ".join(sorted(b.split()))), (shared, left), (shared, right), (left, right)]
    return round(max(ratio(a, b), weight * compare(a, b), *(0.95 * weight * compare(*pair) for pair in in_order)))


@F.pandas_udf(T.IntegerType())
def weighted_score_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([weighted_score(a, b) for a, b in zip(left, right)], dtype="int32")


def score_pairs(pairs: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Add the weighted score of each (left, right) text pair as ``score``."""
    return pairs.withColumn("score", weighted_score_udf(F.col(left), F.col(right)))


def text_facts(address_key: Column) -> Column:
    """What the bounds need of a standardised address: the text as it is compared, its different words, their length, its letters.

    Repeated letters are numbered, so that sets of letters show how many two texts share.
    """
    text = TX.strip(F.regexp_replace(address_key, "[\u0080-\u00ff]", ""))
    words = F.array_distinct(F.filter(F.split(text, " +"), lambda w: w != ""))
    letter = lambda c, i: F.concat(c, F.size(F.filter(F.slice(F.split(text, ""), 1, i + 1), lambda other: other == c)).cast("string"))
    return F.struct(text.alias("text"), words.alias("words"), F.char_length(F.array_join(words, " ")).alias("words_length"),
                    F.transform(F.split(text, ""), letter).alias("letters"))


def score_bounds(a: Column, b: Column) -> tuple[Column, Column]:
    """The least and the highest weighted score that two texts with these facts can have.

    Shared words, followed by the others, begin with the shared ones, so those
    comparisons are known exactly.  No common subsequence is longer than the
    letters in common, and only a text that lies in the other has a perfect stretch.
    """
    one, other = F.char_length(a["text"]), F.char_length(b["text"])
    short, long = F.least(one, other), F.greatest(one, other)
    whole = long / short < 1.5
    weight = F.when(whole, 1.0).when(long / short > 8, 0.6).otherwise(0.9)
    letters = F.size(F.array_intersect(a["letters"], b["letters"]))
    inside = F.contains(a["text"], b["text"]) | F.contains(b["text"], a["text"])
    shared = F.char_length(F.array_join(F.array_intersect(a["words"], b["words"]), " "))

    as_written = F.rint(200 * letters / (one + other))
    stretch = F.when(inside, 100.0).otherwise(F.least(F.rint(100 * letters / short), F.rint(100 * (short - 1) / short)))
    in_order = F.when(whole, F.rint(200 * letters / F.least(one + other, a["words_length"] + b["words_length"]))).otherwise(F.rint(100 * letters / F.least(
        short, a["words_length"], b["words_length"])))
    known = F.when(shared == 0, 0.0).when(whole, F.greatest(*[F.rint(200 * shared / (shared + x["words_length"])) for x in (a, b)])).otherwise(100.0)
    least = F.greatest(0.95 * weight * known, F.when(inside & ~whole, weight * 100.0).otherwise(0.0))
    most = F.greatest(as_written, F.when(whole, as_written).otherwise(weight * stretch), 0.95 * weight * F.least(F.lit(100.0), in_order), least)
    empty = short == 0
    return F.when(empty, 0.0).otherwise(F.rint(least)), F.when(empty, 0.0).otherwise(F.rint(most))


def undecided_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Best pair per text among those whose bounds settle the score, and the pairs that may still be better.

    pairs: line_no, first_geo_id, least and most.
    """
    settled = pairs.where("least = most").withColumn("match_score", F.col("most"))
    best = settled.groupBy("line_no").agg(F.max("match_score").alias("reached"))
    open_ = pairs.where("least < most").join(best, "line_no", "left").where("reached IS NULL OR most >= reached")
    return settled, open_


def postcode_from_text(query: Column | str) -> Column:
    """The postcode of a query text (address, postcode, city, province, country), stripped; null when it has too few parts.

    It is the fourth part from the end, since an address may hold commas and
    numbers that look like a postcode; short postcodes are kept.
    """
    return TX.strip(F.try_element_at(F.split(query, ","), F.lit(-4)))


def bounded_pairs(texts: DataFrame, entries: DataFrame, threshold: int) -> DataFrame:
    """The pairs within a sector and postcode whose score can reach the threshold, with its bounds."""
    texts = materialize(texts.withColumn("facts", text_facts(F.col("address_key"))))
    entries = materialize(entries.withColumn("entry_facts", text_facts(F.col("address_key"))))
    least, most = score_bounds(F.col("facts"), F.col("entry_facts"))
    pairs = matching.block_pairs(texts, entries).withColumns({"least": least, "most": most})
    return materialize(pairs.where(F.col("most") >= threshold).drop("facts", "entry_facts"))


def match_weighted(locations: DataFrame, lookup: DataFrame, threshold: int = THRESHOLD,
                   text_col: str = "geocode_query", id_col: str = "geo_id") -> DataFrame:
    """Match non-primary locations against lookup entries that carry only a long query text.

    The lookup needs the query text, latitude and longitude.  Without a sector
    column its entries stand for every sector, and without an id column a hash
    of the entry orders them.  Entries with the same sector, postcode and
    standardised text are one, with the coordinates of the last.  The best entry
    at or above the threshold wins, ties to the lowest id; no candidate gives
    nulls.  One row per location.
    """
    place = ["latitude", "longitude"]
    entry_id = F.col(id_col) if id_col in lookup.columns else F.xxhash64(text_col, *place)
    every_sector = F.explode(F.array(*[F.lit(s) for s in ("higher", "secondary", "vocational")]))
    sector = F.col("education_sector") if "education_sector" in lookup.columns else every_sector
    entries = matching.coordinate_lookup(lookup.select(
        entry_id.alias("geo_id"), sector.alias("education_sector"), F.col(text_col).alias("full_address"),
        postcode_from_text(text_col).alias("postcode"), *place))
    keys = matching.location_keys(locations).withColumn("postcode_vest", TX.clean_postcode("postcode_vest"))
    texts = keys.select("education_sector", "postcode_vest", "address_key").distinct()
    text = F.struct("education_sector", "postcode_vest", "address_key")
    settled, open_ = undecided_pairs(bounded_pairs(texts.withColumn("line_no", text), entries, threshold))
    scored = score_pairs(open_, "address_key", "entry_key").withColumn("match_score", F.col("score").cast("double"))
    columns = ["line_no", "first_geo_id", *place, "match_score"]
    best = matching.best_per_location(settled.select(*columns).unionByName(
        scored.where(F.col("score") >= threshold).select(*columns)))
    return keys.select("line_no", text.alias("text")).join(best.withColumnRenamed("line_no", "text"), "text", "left").drop("text")
