"""Activity and status labels, as column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolgrid.functions.dates import OPEN_END_FROM, _date_lit, is_invalid_date_text, open_end, parse_dmy


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(end: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Active when the (parsed) closing date is null or later than as_of.

    An end equal to as_of is inactive; the opening date plays no part.
    """
    e = _col(end)
    return e.isNull() | (e > _date_lit(as_of))


def temporal_status(end: Column | str, as_of: _dt.date | str | Column) -> Column:
    """'Active' or 'Historical' from the parsed closing date."""
    return F.when(is_active(end, as_of), F.lit("Active")).otherwise(F.lit("Historical"))


def location_status(end: Column | str, as_of: _dt.date | str | Column) -> Column:
    """'Active' or 'Closed' from a parsed closing date."""
    return F.when(is_active(end, as_of), F.lit("Active")).otherwise(F.lit("Closed"))


def location_status_from_text(start_text: Column | str, end_text: Column | str,
                              as_of: _dt.date | str | Column,
                              open_from: _dt.date = OPEN_END_FROM) -> Column:
    """'Unknown' when either raw date text is present but invalid; otherwise Active or Closed."""
    invalid = is_invalid_date_text(start_text) | is_invalid_date_text(end_text)
    end = open_end(parse_dmy(end_text), open_from)
    return F.when(invalid, F.lit("Unknown")).otherwise(location_status(end, as_of))


def audit_status(end_text: Column | str) -> Column:
    """'Historical' when any closing text is present, even a future or invalid one; else 'Active'."""
    t = _col(end_text)
    return F.when(t.isNotNull() & (t != F.lit("")), F.lit("Historical")).otherwise(F.lit("Active"))
