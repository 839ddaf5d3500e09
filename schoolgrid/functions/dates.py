"""Column expressions for register dates and the lifetime fields derived from them.

The register writes dates as day-month-year text.  Parsing is strict: a text
is a date only when it has exactly that shape and names a real calendar day.
Everything here is a native expression (no Python on executors) and uses the
``try_`` forms, so it behaves the same with ANSI mode on or off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A closing date on or after this day is treated as "still open"; it is the
# last day a nanosecond timestamp can hold, where the original tables lost
# such dates.  '31-12-9999' therefore reads as open.
OPEN_END_FROM = _dt.date(2262, 4, 12)

# Days per year used for years of operation.
DAYS_PER_YEAR = 365.25

# Exact shapes of the accepted texts; year 0000 names no calendar day.
_DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}$"
_YMD_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(d: _dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d))


def parse_dmy(text: Column | str) -> Column:
    """Day-month-year text ('1-8-1985', '01-08-1985') to a date; anything else is null."""
    t = _col(text)
    day, month = F.substring_index(t, "-", 1), F.substring_index(F.substring_index(t, "-", 2), "-", -1)
    # Casting year-first text takes a fraction of the time that a date pattern does.
    return F.when(t.rlike(_DMY_SHAPE), F.concat_ws("-", F.substring(t, -4, 4), month, day).try_cast("date"))


def parse_inferred(text: Column | str) -> Column:
    """Date text without a declared format: day-first first, then year-first; else null."""
    t = _col(text)
    ymd = F.when(t.rlike(_YMD_SHAPE), t.try_cast("date"))
    return F.coalesce(parse_dmy(t), ymd)


def is_invalid_date_text(text: Column | str) -> Column:
    """True when a date text is present (not null, not '') but does not parse as day-month-year."""
    t = _col(text)
    return t.isNotNull() & (t != F.lit("")) & parse_dmy(t).isNull()


def open_end(end: Column | str, open_from: _dt.date = OPEN_END_FROM) -> Column:
    """Closing date with far-future values turned into null (still open)."""
    e = _col(end)
    return F.when(e < F.lit(open_from), e)


def decade_start(d: Column | str) -> Column:
    """First year of the decade of a date (1987 gives 1980); null stays null."""
    return (F.floor(F.year(_col(d)) / 10) * 10).cast("int")


def decade_bucket(d: Column | str) -> Column:
    """Numeric decade for audits; -1 when the date is missing."""
    return F.coalesce(decade_start(d), F.lit(-1))


def decade_label(d: Column | str) -> Column:
    """Decade as text such as '1990s'; null stays null."""
    return F.concat(decade_start(d).cast("string"), F.lit("s"))


def years_of_operation(start: Column | str, end: Column | str,
                       as_of: _dt.date | str | Column) -> Column:
    """Whole days from start to end (or to as_of when open) over 365.25, one decimal.

    A future end is used as it is, an end before the start gives a negative
    value, and a null start gives null.
    """
    days = F.datediff(F.coalesce(_col(end), _date_lit(as_of)), _col(start))
    return F.round(days / F.lit(DAYS_PER_YEAR), 1)


def operation_period(start: Column | str, end: Column | str) -> Column:
    """'yyyy-MM-dd to yyyy-MM-dd', or '... to Present' when open; null when the start is null."""
    s = F.date_format(_col(start), "yyyy-MM-dd")
    e = F.coalesce(F.date_format(_col(end), "yyyy-MM-dd"), F.lit("Present"))
    return F.when(_col(start).isNotNull(), F.concat(s, F.lit(" to "), e))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
