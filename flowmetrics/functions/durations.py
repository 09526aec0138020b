"""Durations between timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmetrics.functions.rounding import div_half_away

MICROS_PER_HOUR = 3_600_000_000
# One tenth of an hour in microseconds.
MICROS_PER_TENTH_HOUR = 360_000_000
MICROS_PER_DAY = 86_400_000_000


def elapsed_micros(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)


def elapsed_tenths_of_hour(start: Column, end: Column) -> Column:
    """Elapsed hours to one decimal, halves away from zero, as whole tenths."""
    return div_half_away(elapsed_micros(start, end), MICROS_PER_TENTH_HOUR)


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch in UTC (floor), so equal hours share an index."""
    micros = F.unix_micros(ts)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)), F.lit(MICROS_PER_HOUR)
    )


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Number of UTC hour boundaries crossed from ``start`` to ``end`` (may be negative)."""
    return hour_index(end) - hour_index(start)


def day_index(ts: Column) -> Column:
    """Whole days since the epoch in UTC (floor)."""
    micros = F.unix_micros(ts)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)
    )
