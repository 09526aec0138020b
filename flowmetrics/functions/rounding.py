"""Exact decimal rounding in integer arithmetic.

Durations, means and percentages are reported to one decimal, halves away from
zero. Floating means depend on summation order, so every such value is carried
as a whole number of tenths (``long``) and divided by ten only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def div_half_away(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded to an integer, halves away from zero.

    Both operands are integers; the result is a ``long``, NULL when either is
    NULL or the denominator is 0. Uses ``(2|n| + d) div 2d`` so no floating
    point is involved. The denominator must not be negative.
    """
    n = _c(numerator).cast("long")
    d = F.nullif(_c(denominator).cast("long"), F.lit(0))
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def tenths_to_double(tenths) -> Column:
    """Whole tenths as a one-decimal double (the division is correctly rounded)."""
    return _c(tenths).cast("double") / F.lit(10.0)


def to_tenths(value) -> Column:
    """A one-decimal double back to whole tenths."""
    return F.round(_c(value) * 10).cast("long")


def mean_tenths(sum_tenths, count) -> Column:
    """Mean of one-decimal values given as a sum of tenths and a count, in tenths."""
    return div_half_away(sum_tenths, count)


def percent_tenths(part, whole) -> Column:
    """``100 * part / whole`` to one decimal, in tenths of a percent."""
    return div_half_away(_c(part).cast("long") * 1000, whole)
