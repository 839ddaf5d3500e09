"""Exact one-decimal rounding of means and percentages, half away from zero.

Averaging doubles makes the result depend on summation order, so a mean that
is exactly halfway (34.15) could round either way depending on how the rows
were partitioned.  Values that already have one decimal are summed as whole
tenths instead, and the rounding is done on integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _round_ratio(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for whole numbers num and den > 0."""
    q = F.floor((F.lit(2) * F.abs(num) + den) / (F.lit(2) * den))
    return F.when(den > 0, F.signum(num) * q)


def sum_tenths(c: Column | str) -> Column:
    """Aggregate: sum of one-decimal values as whole tenths."""
    return F.sum(F.round(_col(c) * F.lit(10)).cast("long"))


def mean_one_decimal(tenths_sum: Column, n: Column) -> Column:
    """Mean of one-decimal values from their tenths sum and count, to one decimal; null when n is 0."""
    return (_round_ratio(tenths_sum, n) / F.lit(10.0)).cast("double")


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """100 * part / whole to one decimal, half away from zero; null when whole is 0."""
    return (_round_ratio(part * F.lit(1000), whole) / F.lit(10.0)).cast("double")
