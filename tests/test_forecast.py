"""Forecasts against all possible sequences of days, and against hand-worked tables."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from flowmetrics.operators import forecast
from flowmetrics.operators.forecast import days_needed, delivery_forecast
from flowmetrics.sources.schemas import SCHEMAS

from fixtures import at


@pytest.mark.parametrize("daily, work", [([0, 1, 3], 7), ([0, 0, 0, 2], 3), ([5], 11), ([4, 9], 2), ([0, 1, 1, 2, 6], 9)])
def test_equals_trying_all_sequences(daily, work):
    for chance in (0.5, 0.85):
        days = 1
        while days < 9 and np.mean([sum(s) >= work for s in itertools.product(daily, repeat=days)]) < chance:
            days += 1
        if days < 9:
            assert days_needed(np.array(daily), work, (chance,)) == [days]


@pytest.mark.parametrize("scale, work", [(1, 90_000), (1, 3_000_000), (1000, 3_000_000)])
def test_much_work_takes_its_share_of_days(scale, work):
    daily = scale * np.array([0, 10, 20, 30] * 21)
    p50, p85 = days_needed(daily, work, (0.5, 0.85))
    # the sum of that many days is close to normal
    days = work / daily.mean()
    assert abs(p50 - days) <= 1 and abs(p85 - p50 - 1.0364 * daily.std() * days**0.5 / daily.mean()) < 2


def test_open_and_finished_tickets(spark):
    # made-up tickets: one finished on each of the last 84 days but the newest, older ones do not count
    rows, issues = [], []
    for day in range(100):
        key = f"A-{day}"
        rows += [(key, "status", None, s, at(24 * day + h), 2 * day + h, "a", at(0)) for h, s in ((0, "Staging"), (1, "Accepted"))]
        issues.append((key, "Red"))
    rows += [("A-200", "status", None, "Done", at(5), 900, "a", at(0)), ("A-200", "status", None, "Staging", at(30), 901, "a", at(0)),
             ("B-1", "status", None, "Dismissed", at(5), 902, "a", at(0))]
    issues += [("A-200", "Red"), ("A-201", "Red"), ("A-202", "Red"), ("B-1", "Blue"), ("C-1", None)]
    table = spark.createDataFrame([(k, "Story", "x", None, None, at(0), None, at(1), None, None, s, None) for k, s in issues], SCHEMAS["issues"])
    found = delivery_forecast(table, spark.createDataFrame(rows, SCHEMAS["changelog"])).collect()
    assert {tuple(r) for r in found} == {("Red", 3, forecast.HISTORY_DAYS, 3, 3), (None, 1, 0, None, None)}
