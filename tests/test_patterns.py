"""Routes, pace, sessions and activity against brute force and planted cases."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from flowmetrics import Workflow
from flowmetrics.operators.activity import period_activity
from flowmetrics.operators.pace import pace_changes, steady_stretches
from flowmetrics.operators.routes import common_routes
from flowmetrics.plans import activity, jobs
from flowmetrics.sources.schemas import SCHEMAS
from flowmetrics.streaming.jobs import read_stream
from flowmetrics.streaming.sessions import read_work_sessions, start_work_sessions

from fixtures import at


@pytest.mark.parametrize("split, share", [(10**9, 0.05), (20, 0.01)])
def test_common_routes_match_brute_force(spark, split, share):
    # made-up histories with equal times, null labels, copies, and one very busy ticket
    rnd, log, paths = random.Random(split), [], defaultdict(list)
    for i in range(900):
        key = f"P-{rnd.choice([0, 0, *range(90)])}"
        log.append((key, rnd.choice(["status"] * 4 + ["labels"]), None, rnd.choice(["Staging", "Code Review", "In Review", None,
                                                                                    "Done"]), at(rnd.randint(0, 300)), i, "a", at(0)))
    names = {"Code Review": "In Review", "Accepted": "Done"}
    for key, field, _, status, when, i, _, _ in sorted(log, key=lambda r: (r[4], r[5])):
        if field == "status":
            paths[key].append(names.get(status, status))
    tickets = defaultdict(set)
    for key, path in paths.items():
        for begin, end in itertools.combinations(range(len(path) + 1), 2):
            if end - begin > 1:
                tickets[tuple(path[begin:end])].add(key)
    want = {(route, len(route), len(keys)) for route, keys in tickets.items()
            if len(keys) >= max(2, share * len(paths))}
    found = common_routes(spark.createDataFrame(log + log[:40], SCHEMAS["changelog"]), share,
                          wf=Workflow(hot_key_rows=split, rows_per_split=10)).collect()
    assert len(found) == len(want) and {(tuple(r.route), r.steps, r.tickets) for r in found} == want


def cheapest_division(output, shortest, penalty):
    """Tries every division of the days."""
    days = len(output)
    noise = np.mean(np.diff(output.astype(float)) ** 2) / 2
    best = None
    for n in range(days // shortest):
        for borders in itertools.combinations(range(1, days), n):
            edges = [0, *borders, days]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((output[a:b] - output[a:b].mean()) ** 2).sum() + penalty * math.log(days) * noise
                           for a, b in itertools.pairwise(edges))
                if best is None or cost < best[0] * (1 - 1e-9):
                    best = cost, list(itertools.pairwise(edges))
    return best[1]


def test_stretches_are_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for _ in range(40):
        output = np.concatenate([rng.poisson(rng.integers(0, 9), rng.integers(2, 9)) for _ in range(3)])
        assert steady_stretches(output, 3, 1.0) == cheapest_division(output, 3, 1.0)


def test_equal_costs_take_fewer_and_earlier_borders():
    assert steady_stretches(np.full(60, 5)) == [(0, 60)]
    assert steady_stretches(np.arange(27)) == [(0, 27)]
    symmetric = np.array([0] * 3 + [1] * 1 + [0] * 3)
    assert steady_stretches(symmetric, 3, 0.0) == [(0, 3), (3, 7)]


def test_planted_surge_is_dated(spark):
    rows, issues = [], []
    for day in range(120):
        for i in range(9 if 40 <= day < 70 else 2 + day % 2):
            for squad in ("Surge", "Flat") if i < 2 + day % 2 else ("Surge",):
                key = f"{squad}-{day}-{i}"
                rows += [(key, "status", None, s, at(24 * day + h), len(rows) + h, "a", at(0)) for s, h in (("Staging", 1), ("Done", 5))]
                issues.append((key, "Story", None, None, None, at(0), None, at(1), None, None, squad, None))
    found = pace_changes(spark.createDataFrame(issues, SCHEMAS["issues"]), spark.createDataFrame(rows, SCHEMAS["changelog"]))
    day = lambda n: at(24 * n).date()
    got = sorted(tuple(r) for r in found.collect())
    assert got == [("Flat", day(0), day(119), 300, 2.5), ("Surge", day(0), day(39), 100, 2.5), ("Surge", day(40), day(69), 270, 9.0),
                   ("Surge", day(70), day(119), 125, 2.5)]


def test_sessions_of_a_stream_equal_those_of_the_table(spark, scratch, data_root):
    root = str(data_root / "sf0.001")
    log = jobs.Tables(spark, root).changelog.orderBy("ingested_at").limit(4000).toPandas()
    for begin, end in ((0, 1500), (1500, 4000)):
        for part in (log[begin : (begin + end) // 2], log[(begin + end) // 2 : end]):
            spark.createDataFrame(part, SCHEMAS["changelog"]).coalesce(1).write.mode("append").parquet(f"{scratch}/changelog.parquet")
        start_work_sessions(read_stream(spark, f"{scratch}/changelog.parquet", "changelog", 1), f"{scratch}/table",
                            f"{scratch}/ckpt", compact_every=2).awaitTermination()
    found = read_work_sessions(spark, f"{scratch}/table").collect()
    assert found and set(found) == set(jobs.work_sessions(spark, scratch).collect()) and len(found) == len(set(found))


def test_periods_from_daily_summaries(spark, scratch, data_root):
    root = str(data_root / "sf0.01")
    daily = activity.store_daily_activity(spark, root, f"{scratch}/daily")
    tables = jobs.Tables(spark, root)
    squads = {r.issue_key: r.squad for r in tables.issues.orderBy("updated").collect()}
    moves = [(r.issue_key, r.entered_at, r.hours_in_status if r.status == "In Review" else None)
             for r in jobs.ticket_timeline(spark, root).collect()]
    # besides months and years, ten days across the end of a month
    day = lambda when: (when - dt.datetime(1970, 1, 1)).days
    span = range(day(dt.datetime(2025, 3, 27)), day(dt.datetime(2025, 4, 6)))
    periods = spark.createDataFrame([("ten days", d) for d in span], "period string, day bigint")
    seen, hours = defaultdict(set), defaultdict(list)
    for key, when, length in moves:
        names = [when.strftime("%Y-%m"), when.strftime("%Y")] + ["ten days"] * (day(when) in span)
        for name, squad in itertools.product(names, ((False, squads.get(key)), (True, None))):
            seen[name, *squad].add(key)
            if length is not None:
                hours[name, *squad].append(length)
    rows = [*period_activity(daily).collect(), *period_activity(daily, periods).collect()]
    assert {tuple(r)[:3] for r in rows} == set(seen) and len(rows) == len(seen)
    for row in rows:
        times = np.sort(hours[tuple(row)[:3]])
        count = len(seen[tuple(row)[:3]])
        assert abs(row.tickets - count) <= max(1, 0.05 * count) and row.reviews == len(times)
        for value, rank in ((row.p50_hours, 0.5), (row.p85_hours, 0.85)):
            if not len(times):
                assert value is None
                continue
            low, high = np.searchsorted(times, value) + 1, np.searchsorted(times, value, side="right")
            slack = math.ceil(0.02 * len(times))
            assert value in times and low - slack <= rank * len(times) <= high + slack
