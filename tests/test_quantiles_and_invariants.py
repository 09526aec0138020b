"""Approximate percentiles meet their rank bound (checked by brute force), and
results do not depend on input order or partitioning."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import (
    closed_visits,
    cycle_time_percentiles,
    squad_summary,
    status_bottleneck,
    status_time_percentiles,
    ticket_facts,
    time_in_status,
)
from flowmetrics.sources.tables import Tables


def _within_rank(values: list[float], got: float, q: float) -> bool:
    """``got`` is a group value whose 1-based ascending rank lies within
    0.01 * n of q * n (at least one rank)."""
    values = sorted(values)
    n = len(values)
    target = q * n
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, str(data_root / "sf0.01"))


def test_cycle_time_percentiles_rank_bound(tables):
    facts = ticket_facts(tables.issues, tables.changelog, tables.projects)
    groups = defaultdict(list)
    for r in facts.where("cycle_time_hours is not null").select("squad", "cycle_time_hours").collect():
        groups[r[0]].append(r[1])
    result = cycle_time_percentiles(facts).collect()
    assert {r["squad"] for r in result} == set(groups)
    for r in result:
        vals = groups[r["squad"]]
        assert r["completed"] == len(vals)
        for col, q in (("p50_hours", 0.5), ("p85_hours", 0.85), ("p95_hours", 0.95)):
            assert _within_rank(vals, r[col], q), (r["squad"], col)


def test_status_time_percentiles_rank_bound(tables):
    visits = closed_visits(tables.changelog)
    groups = defaultdict(list)
    for r in visits.select("status", (F.col("tenths") / 10.0).alias("h")).collect():
        groups[r[0]].append(r[1])
    result = status_time_percentiles(visits).collect()
    assert {r["status"] for r in result} == set(groups)
    for r in result:
        vals = groups[r["status"]]
        assert r["n"] == len(vals)
        for col, q in (("p50_hours", 0.5), ("p90_hours", 0.9)):
            assert _within_rank(vals, r[col], q), (r["status"], col)


def test_results_ignore_order_and_partitioning(spark, tables):
    shuffled_log = tables.changelog.repartition(13).orderBy(F.rand(7))
    shuffled_issues = tables.issues.repartition(3).orderBy(F.rand(11))
    for build in (
        lambda log, iss: squad_summary(ticket_facts(iss, log, tables.projects)),
        lambda log, iss: status_bottleneck(closed_visits(log)),
        lambda log, iss: time_in_status(log),
    ):
        a = sorted(map(tuple, build(tables.changelog, tables.issues).collect()), key=str)
        b = sorted(map(tuple, build(shuffled_log, shuffled_issues).collect()), key=str)
        assert a == b


def test_facts_one_row_per_issue_row_when_keys_are_unique(spark, tables):
    unique_projects = tables.projects.dropDuplicates(["project_key"])
    facts = ticket_facts(tables.issues, tables.changelog, unique_projects)
    assert facts.count() == tables.issues.count()


def test_closed_visits_equal_status_rows_minus_tickets(tables):
    status = tables.changelog.where("field = 'status'")
    expected = status.count() - status.select("issue_key").distinct().count()
    assert closed_visits(tables.changelog).count() == expected
