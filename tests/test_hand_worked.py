"""Reports on the hand-written sample, with every row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators.balance import priority_gap
from flowmetrics.plans import jobs

import fixtures
from fixtures import at

CYCLES = {"PAY-1": 24.0, "PAY-2": 30.0, "PAY-3": None, "PAY-4": None, "PAY-5": 10.0, "WEB-1": None, "WEB-2": -2.0,
          "WEB-3": 0.3, "WEB-4": None, "OPS-1": 6.0}
FIRST, SECOND = dt.date(2024, 3, 4), dt.date(2024, 3, 5)

EXPECTED = {
    "incident_counts": {("S1", "Core payments rebuild", "PAY", 2), ("S3", "Core payments rebuild", "PAY", 1),
                        ("S2", "Website Refresh", "WEB", 1), ("S1", None, "OPS", 1)},
    # visits that have ended: 42.3 hours in Staging, 47 in review, 5 in Done
    "bottleneck_share": {("Staging", 4.7, 9, 21.3, 44.9), ("In Review", 15.7, 3, 71.0, 49.8), ("Done", 1.7, 3, 7.7, 5.3)},
    "throughput_trend": {
        ("S1", "Payments", 2, 33.3, None, None, None, None, None), ("S2", "Payments", 1, 0.0, "S1", 2, 33.3, -1, -33.3),
        ("S1", "Website", 2, 0.0, None, None, None, None, None), ("S2", "Website", 0, 0.0, "S1", 2, 0.0, -2, 0.0),
        ("S1", "Operations", 1, 0.0, None, None, None, None, None)},
    "status_hours_per_ticket": {
        ("PAY-1", "Staging", 1, 4.0), ("PAY-1", "In Review", 1, 20.0), ("PAY-2", "Staging", 2, 3.0),
        ("PAY-2", "In Review", 2, 27.0), ("PAY-3", "Staging", 1, 8.0), ("PAY-4", "Staging", 1, 3.0),
        ("PAY-5", "Staging", 2, 18.0), ("PAY-5", "Done", 1, 2.0), ("WEB-2", "Done", 1, 2.0), ("WEB-3", "Staging", 1, 0.3),
        ("OPS-1", "Staging", 1, 6.0), ("OPS-1", "Done", 1, 1.0)},
    "status_bottleneck_by_squad": {
        ("Payments", "Staging", 5.1, 7), ("Payments", "In Review", 15.7, 3), ("Payments", "Done", 2.0, 1),
        ("Website", "Staging", 0.3, 1), ("Website", "Done", 2.0, 1), ("Operations", "Staging", 6.0, 1),
        ("Operations", "Done", 1.0, 1)},
    "squad_summary_priority": {("Payments", 5, 21.3, 3, 20.0)},
    "kpi_summary_priority": {(5, 3, 21.3, 20.0)},
    "throughput_by_completion_sprint": {("S1", "Payments", 3), ("S1", "Website", 2), ("S1", "Operations", 1)},
    "assignee_summary": {(f"u-{key}", "Ada" if key == "PAY-1" else None, 1, int(hours is not None), hours)
                         for key, hours in CYCLES.items()},
    # reviews of 20, 3 and 24 hours, the second sent back
    "reviewer_load": {("acct-1", None, 3, 1, 15.7, 100.0)},
    "reopen_rate": {("Payments", 3, 1, 33.3), ("Website", 2, 1, 50.0), ("Operations", 1, 0, 0.0)},
    "flow_efficiency": {("Payments", 36.0, 47.0, 43.4), ("Website", 0.3, 0.0, 100.0), ("Operations", 6.0, 0.0, 100.0)},
    "aging_wip": {("PAY-3", "Payments", "In Review", at(0), at(30), 30.0), ("WEB-2", "Website", "Staging", at(3), at(30), 27.0)},
    # PAY-1 and PAY-2 are done on the second day
    "cumulative_flow": {
        (day, squad, status, tickets) for squad, status, *counts in [
            ("Payments", "Staging", 0, 0), ("Payments", "In Review", 3, 1), ("Payments", "Done", 1, 3),
            ("Payments", "Dismissed", 1, 1), ("Website", "Staging", 1, 1), ("Website", "Done", 2, 2),
            ("Operations", "Staging", 0, 0), ("Operations", "Done", 0, 0), ("Operations", "Dismissed", 1, 1)]
        for day, tickets in zip((FIRST, SECOND), counts)},
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return fixtures.write_tables(spark, str(tmp_path_factory.mktemp("sample")))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, root, name):
    found = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert len(found) == len(EXPECTED[name]) and set(found) == EXPECTED[name]


def test_names_of_assignees(spark, root):
    facts = {r.issue_key: (r.cycle_time_hours, r.assignee_name) for r in jobs.resolve_assignees(spark, root).collect()}
    assert facts == {key: (hours, "Ada" if key == "PAY-1" else None) for key, hours in CYCLES.items()}


def test_priority_gap(spark):
    # made-up cycle times: Fast has most priority work, Slow treats it no better
    facts = spark.createDataFrame(
        [("Fast", "Yes", 10.0)] * 3 + [("Fast", None, 12.0), ("Slow", "Yes", 40.0)] + [("Slow", "No", 40.0)] * 3
        + [("Alone", "Yes", 1.0), ("Slow", "Yes", None), (None, "No", 5.0)], "squad string, is_priority string, cycle_time_hours double")
    # 132 / 4 against 70 / 4 hours; within squads 2 hours for three tickets and none for one
    assert [tuple(r) for r in priority_gap(facts).collect()] == [(2, 4, 4, 15.5, 1.5, 14.0)]
    assert [tuple(r) for r in priority_gap(facts.where("squad = 'Alone'")).collect()] == [(0, 0, 0, None, None, None)]


def test_copies_and_older_snapshots_change_nothing(spark, root, tmp_path):
    """The log delivered twice, and every ticket once more as it was two hours before."""
    tables = fixtures.frames(spark)
    older = tables["issues"].withColumn("updated", F.lit(at(38))).withColumn("squad", F.lit("Old"))
    tables["issues"] = tables["issues"].unionByName(older)
    tables["changelog"] = tables["changelog"].unionByName(tables["changelog"])
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    same = lambda a, b: sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert same(jobs.changelog_dedup(spark, str(tmp_path)), jobs.Tables(spark, root).changelog)
    assert same(jobs.ticket_facts_deduplicated(spark, str(tmp_path)), jobs.ticket_facts(spark, root))
