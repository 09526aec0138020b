"""The hot-key split of per-ticket windows gives exactly the unsplit result."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowmetrics import Workflow
from flowmetrics.operators import ticket_timeline, time_in_status
from flowmetrics.operators.changelog import STATUS_ORDER, status_rows
from flowmetrics.operators.ordering import _slice_plan, sequence_by_key
from flowmetrics.plans import jobs
from flowmetrics.sources.schemas import SCHEMAS

# Small thresholds force the split on the sample's busiest tickets.
SPLIT = Workflow(hot_key_rows=50, rows_per_split=37)


def test_busiest_ticket_is_split(spark, data_root):
    log = status_rows(jobs.Tables(spark, str(data_root / "sf0.01")).changelog)
    plan = _slice_plan(log, "issue_key", STATUS_ORDER, SPLIT.hot_key_rows, SPLIT.rows_per_split).collect()
    parts = {r["issue_key"]: len(r["_cuts"]) for r in plan}
    assert parts.get("OPST-7", 0) > 10
    counts = {r["issue_key"]: r["count"] for r in log.groupBy("issue_key").count().collect()}
    assert set(parts) == {key for key, n in counts.items() if n > SPLIT.hot_key_rows}


def _random_log(seed: int):
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1)
    labels = ["Staging", "In Review", "Done", "Code Review", "Blocked", None]
    rows, cid = [], 0
    for key, n in [("HOT-1", 400), ("HOT-2", 120), ("A-1", 3), ("A-2", 1), ("A-3", 7)]:
        for _ in range(n):
            cid += 1
            ts = t0 + dt.timedelta(minutes=rnd.choice([rnd.randint(0, 50_000), 600]))  # many equal times
            row = (key, "status", rnd.choice(labels), rnd.choice(labels[:-1]), ts, cid, "a", ts)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)  # a re-delivered copy
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_split_equals_plain_window_on_random_logs(spark, seed):
    log = spark.createDataFrame(_random_log(seed), SCHEMAS["changelog"])
    rows = status_rows(log)
    split = sequence_by_key(rows, "issue_key", STATUS_ORDER, hot_key_rows=10, rows_per_split=9,
                            step_col="step", next_col="next_ts")
    plain = sequence_by_key(rows, "issue_key", STATUS_ORDER, hot_key_rows=10**9, rows_per_split=9,
                            step_col="step", next_col="next_ts")
    cols = ["issue_key", "changed_at", "change_id", "step", "next_ts"]
    assert sorted(map(tuple, split.select(cols).collect())) == sorted(map(tuple, plain.select(cols).collect()))
    steps = split.groupBy("issue_key").agg(F.max("step").alias("m"), F.count("*").alias("n")).collect()
    assert all(r["m"] == r["n"] for r in steps)


def test_timeline_and_visits_agree_under_split(spark, data_root):
    log = jobs.Tables(spark, str(data_root / "sf0.01")).changelog
    a = time_in_status(log, SPLIT).where("issue_key = 'OPST-7'").agg(F.sum("hours_in_status")).first()[0]
    b = ticket_timeline(log, ["OPST-7"], SPLIT).agg(F.sum("hours_in_status")).first()[0]
    assert a == pytest.approx(b)


def test_slices_are_even_under_a_burst_and_clustered_history(spark):
    t0 = dt.datetime(2025, 1, 1)
    # made-up import: 600 moves at one instant, 300 within a minute, 100 over a year
    times = [t0] * 600 + [t0 + dt.timedelta(seconds=1 + i / 5) for i in range(300)] + [
        t0 + dt.timedelta(days=3 * i + 1) for i in range(100)]
    rows = status_rows(spark.createDataFrame(
        [("HOT-1", "status", None, "Staging", ts, i, "a", ts) for i, ts in enumerate(times)], SCHEMAS["changelog"]))
    cuts = _slice_plan(rows, "issue_key", STATUS_ORDER, 500, 100).first()["_cuts"]
    ties = [c["tie"] for c in cuts] + [1000]  # change numbers follow the order here
    assert len(cuts) >= 9
    assert max(b - a for a, b in zip([0, *ties], ties)) <= 200
