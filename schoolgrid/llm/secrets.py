"""Finding and masking of secrets in texts.

Three patterns find assigned passwords and keys, access key ids and long hex
strings.  A fourth search looks for random-looking strings without a telling
name: a window slides over every candidate string, the Shannon entropy of its
characters is kept up to date from running counts, and a string is a secret if
some window is random enough for its class of characters, unless an allow list
knows it as harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolgrid.llm.texts import quoted

# Kind, pattern, the group whose length counts, and its least length.  A shorter match is no
# secret, but what it covers isn't searched again.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"
WINDOW = 24
# Character classes, from the narrowest, and the entropy in bits per character of a window
# that random strings of the class nearly always exceed somewhere.  Letters of one case with
# digits have few characters to vary, and short strings few windows: their values are what 99%
# of random strings of A-Z and 2-7 exceed at the least length of each row.
CLASSES = [("^[0-9A-Fa-f-]+$", 3.1), ("^([0-9a-z]{48,}|[0-9A-Z]{48,})$", 3.85), ("^([0-9a-z]{32,}|[0-9A-Z]{32,})$", 3.71),
           ("^([0-9a-z]+|[0-9A-Z]+)$", 3.54), ("^[0-9A-Za-z]+$", 4.0), ("", 4.1)]
# Harmless strings: without digits or in one case (words, paths, names), dates and numbers,
# and one short pattern over and over.
ALLOWED = [r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^(.{1,8})\1+.{0,8}$",
           r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^[a-z]+[0-9]{1,4}$"]
# A placeholder excuses no more than the part it stands in, with the signs around that part.
PLACEHOLDER = r"(?i)example|placeholder|x{6}|your[_-]"
# A path mixes many names, so it looks random as a whole and is judged by its parts alone.
PATH = r"/.*/.*/"
KINDS = [p[0] for p in PATTERNS] + ["entropy"]
MASK = "[secret]"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start and end of each match, in characters from 0, end exclusive; short matches are left out.

    Splitting at the pattern gives what lies between the matches, so their
    places follow from running lengths.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    walked = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("match"), judged.alias("judged")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(F.length(x["judged"]) >= least, F.array_append(acc["spans"], F.struct(
                (acc["at"] + x["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (acc["at"] + x["gap"] + F.length(x["match"])).alias("end"),
                F.lit(kind).alias("kind")))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return walked


def window_entropy(string: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window over a string of ASCII letters, digits and signs.

    The window moves one character at a time.  Only the counts of the character
    that leaves and of the one that enters change, and with them the sum of
    count * log2(count).  A string shorter than the window is one window.
    """
    term = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))
    count = lambda counts, c: F.coalesce(F.element_at(counts, c), F.lit(0.0))
    entropy = lambda window, total: F.log2(F.length(window)) - total / F.length(window)
    put = lambda counts, c, n: F.map_concat(F.map_filter(counts, lambda k, _: k != c), F.create_map(c, n))

    def move(acc: Column, new: Column) -> Column:
        n = count(acc["counts"], new)
        counts, total = put(acc["counts"], new, n + 1), acc["total"] - term(n) + term(n + 1)
        old = F.substring(acc["window"], 1, 1)
        m = count(counts, old)
        gone = F.length(acc["window"]) == width
        total = F.when(gone, total - term(m) + term(m - 1)).otherwise(total)
        window = F.concat(F.when(gone, F.substring(acc["window"], 2, width)).otherwise(acc["window"]), new)
        full = F.length(window) == width
        return F.struct(window.alias("window"), F.when(gone, put(counts, old, m - 1)).otherwise(counts).alias("counts"),
                        total.alias("total"),
                        F.when(full, F.greatest(acc["most"], entropy(window, total))).otherwise(acc["most"]).alias("most"))

    start = F.struct(F.lit("").alias("window"), F.create_map().cast("map<string,double>").alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    # Each step looks at the window alone, never at the string, so a very long string takes linear time.
    return F.aggregate(F.split(string, ""), start, move,
                       lambda acc: F.greatest(acc["most"], entropy(acc["window"], acc["total"])))


def looks_random(string: Column) -> Column:
    """Whether a string is random and not known as harmless, or a part of it that is as long as a window.

    Parts lie between slashes, or between any signs, as a key behind a prefix does.
    """
    harmless = lambda s: F.exists(F.array(*map(F.lit, ALLOWED)), lambda a: F.rlike(s, a))
    least = lambda s: F.coalesce(*[F.when(s.rlike(c), F.lit(e)) for c, e in CLASSES])
    parts = F.filter(F.array_union(F.split(string, "/"), F.split(string, "[+/_-]")), lambda p: F.length(p) >= WINDOW)
    judged = F.when(string.rlike(PATH) | string.rlike(PLACEHOLDER), F.filter(parts, lambda p: ~p.rlike(PLACEHOLDER))).otherwise(
        F.array_union(parts, F.array(string)))
    return ~harmless(string) & F.exists(judged, lambda s: ~harmless(s) & (window_entropy(s) > least(s)))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, which are in order of start; all else keeps its place."""
    def blank(acc: Column, s: Column) -> Column:
        start = F.greatest(acc["at"], s["start"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.array_append(acc["parts"], F.concat(
            F.substring(text, acc["at"] + 1, start - acc["at"]), F.repeat(F.lit(" "), s["end"] - start))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, blank, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as structs of start, rank, end and kind, in order of start; null counts as empty.

    Spans of the three patterns may overlap each other; those found by entropy
    lie in what these leave of the text.
    """
    text = F.coalesce(text, F.lit(""))

    def random(named: Column) -> Column:
        # transform() names the rest of the text once, so that it is not made anew at each use.
        return F.transform(F.array(_blanked(text, named)), lambda rest: F.filter(
            _spans(rest, "entropy", CANDIDATE, 0, WINDOW),
            lambda s: looks_random(F.substring(rest, s["start"] + 1, s["end"] - s["start"]))))[0]

    named = F.array_sort(F.concat(*[_spans(text, *p) for p in PATTERNS]))
    return F.transform(F.array(named), lambda n: F.array_sort(F.concat(n, random(n))))[0]


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The secrets of every document: doc_id and spans, an empty array for a clean or empty text.

    One row per input row, repeated ones included.  Places count characters from
    0, ends exclusive.  Other columns are not read.
    """
    return docs.select(F.col(quoted(doc_id)).alias("doc_id"), secret_spans(F.col(quoted(text))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in a text column by MASK, overlapping ones by a single MASK.

    Rows, column order and all other columns stay as they are; a null text stays null.
    """
    old = F.col(quoted(text))

    def cut(acc: Column, s: Column) -> Column:
        apart = s["start"] >= acc["at"]
        before = F.substring(old, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(apart, F.concat(
            acc["parts"], F.array(before, F.lit(MASK)))).otherwise(acc["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = lambda spans: F.aggregate(spans, start, cut, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(old, acc["at"] + 1, F.length(old))))
    # transform() names the spans once, so that they are not searched for again at each use.
    new = F.transform(F.array(secret_spans(old)), lambda s: F.when(F.size(s) > 0, masked(s)).otherwise(old))
    return docs.select(*[new[0].alias(c) if c == text else F.col(quoted(c)) for c in docs.columns])
