"""A ticket with very many changes on one day takes time in proportion to them."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from flowmetrics.operators.sessions import sessions_by_day
from flowmetrics.streaming.overdue import reviews_by_day

CHANGES = 40_000
MIDNIGHT = 1_736_121_600_000_000  # 2025-01-06, in microseconds


def busy_day(spark):
    """A change every second, with nine hours of quiet in the middle."""
    number = F.col("id")
    pause = F.when(number >= CHANGES // 2, 9 * 3600).otherwise(0)
    return spark.range(CHANGES).select(
        F.lit("A-1").alias("issue_key"), F.lit("status").alias("field"),
        F.when(number % 2 == 0, "In Review").otherwise("Done").alias("to_status"),
        F.timestamp_micros(F.lit(MIDNIGHT) + (number + pause) * 1_000_000).alias("changed_at"),
        number.alias("change_id"), F.lit("a").alias("author_id"))


def test_sessions_of_a_busy_day(spark):
    began = time.monotonic()
    [day] = sessions_by_day(busy_day(spark)).collect()
    assert time.monotonic() - began < 30
    half, second = CHANGES // 2, 1_000_000
    later = MIDNIGHT + (half + 9 * 3600) * second
    assert [tuple(s) for s in day.sessions] == [
        (MIDNIGHT, MIDNIGHT + (half - 1) * second, half, half, ["a"]),
        (later, later + (half - 1) * second, half, half, ["a"])]


def test_reviews_of_a_busy_day(spark):
    began = time.monotonic()
    [day] = reviews_by_day(busy_day(spark)).collect()
    assert time.monotonic() - began < 30
    assert [r.change_id for r in day.reviews] == list(range(0, CHANGES, 2))
    assert all(r.left - r.entered == 1_000_000 for r in day.reviews)
