"""Generated text: the Spark column functions against plain Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from schoolgrid.functions import dates as D
from schoolgrid.functions import text as TX

# Characters that make address text hard: white space of several kinds,
# accents, punctuation, the abbreviations the key rewrites, digits.
PIECES = [" ", "\t", " ", " ", "  ", "-", ".", ",", "'", "/", "straat", "str.", "str", "nr.", "nr",
          "nummer", "é", "ë", "Ä", "ß", "12", "3a", "Kerk", "WEG", "laan", "_", "(", ")", "²"]
texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join))

SETTINGS = settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))


def py_strip(s: str) -> str:
    return s.strip()


def py_key(s: str | None) -> str:
    k = (s or "").lower()
    k = re.sub(r"\s+", " ", k)
    k = re.sub(r"straat|str\.|str", "straat", k)
    k = re.sub(r"nummer|nr\.|nr", "nr", k)
    k = re.sub(r"[^\w\s]", "", k)
    return k.strip()


def run(spark, rows, *exprs):
    df = spark.createDataFrame([(r,) for r in rows], "a string")
    return [tuple(r) for r in df.select(*exprs).collect()]


@SETTINGS
@given(st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=20))
def test_address_text(spark, parts):
    df = spark.createDataFrame(parts, "s string, n string, x string")
    got = [tuple(r) for r in df.select(TX.build_address("s", "n", "x"), TX.build_address_fallback("s", "n", "x"),
                                       TX.standardize_address(TX.build_address("s", "n", "x"))).collect()]
    for (s, n, x), (short, fallback, key) in zip(parts, got):
        want_short = " ".join(py_strip(p or "") for p in (s, n, x))
        assert short == want_short
        assert fallback == py_strip(" ".join(p or "" for p in (s, n, x)))
        assert key == py_key(want_short)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=20))
def test_postcodes(spark, values):
    got = run(spark, values, TX.clean_postcode("a"), TX.postcode_key("a"))
    for v, (clean, key) in zip(values, got):
        assert clean == py_strip(v or "").upper().replace(" ", "")
        assert key == (v or "").lower().replace(" ", "")


def py_dmy(s: str | None) -> dt.date | None:
    if s is None or not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", s):
        return None
    d, m, y = (int(p) for p in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


dates = st.one_of(
    st.none(),
    st.tuples(st.integers(0, 40), st.integers(0, 14), st.integers(0, 9999), st.booleans()).map(
        lambda t: (f"{t[0]:02d}-{t[1]:02d}-{t[2]:04d}" if t[3] else f"{t[0]}-{t[1]}-{t[2]}")),
    st.sampled_from(["", "onbekend", "n.v.t.", "1985-08-01", " 01-08-1985", "01-08-85", "31-12-9999"]),
)


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=30))
def test_day_month_year_parsing(spark, values):
    got = run(spark, values, D.parse_dmy("a"))
    for v, (parsed,) in zip(values, got):
        assert parsed == py_dmy(v)
