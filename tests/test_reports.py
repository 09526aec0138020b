"""Reports and checks on the hand-written sample, with hand-computed values."""

from __future__ import annotations

import pytest

from flowmetrics.operators import (
    canonical_changelog,
    closed_visits,
    cycle_time,
    kpi_summary,
    priority_comparison,
    reconcile_completed,
    reconcile_rows,
    sprint_quality,
    sprint_quality_by_home_project,
    sprint_throughput,
    sprint_velocity,
    squad_project_match,
    squad_summary,
    status_bottleneck,
    ticket_facts,
    unmatched_projects,
    weekly_throughput,
)
from flowmetrics.operators.reports import delivery_sums, squad_summary_from_sums
from flowmetrics.sources.schemas import SCHEMAS

import fixtures


@pytest.fixture(scope="module")
def sample(spark):
    return fixtures.frames(spark)


@pytest.fixture(scope="module")
def facts(sample):
    return ticket_facts(sample["issues"], sample["changelog"], sample["projects"])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_squad_summary_slowest_first(facts):
    assert rows(squad_summary(facts)) == [
        ("Payments", 5, 21.3, 3, 20.0), ("Operations", 1, 6.0, 1, 0.0), ("Website", 4, -0.9, 2, 0.0)]


def test_squad_summary_from_its_sums(spark, facts):
    # Extra made-up rows: a squad with no completed ticket and a NULL squad.
    extra = spark.createDataFrame(
        [("X-1", "Idle", None, 0), ("X-2", None, 12.5, 1), ("X-3", None, None, 0)],
        "issue_key string, squad string, cycle_time_hours double, is_rework int")
    more = facts.select("issue_key", "squad", "cycle_time_hours", "is_rework").unionByName(extra)
    assert rows(squad_summary_from_sums(delivery_sums(more, ["squad"]))) == rows(squad_summary(more))
    assert ("Idle", 1, None, 0, 0.0) in rows(squad_summary(more))


def test_status_bottleneck(sample):
    assert rows(status_bottleneck(closed_visits(sample["changelog"]))) == [
        ("In Review", 15.7, 3), ("Staging", 4.7, 9), ("Done", 1.7, 3)]


def test_sprint_quality(sample, facts):
    matches = squad_project_match(sample["issues"], sample["projects"])
    got = rows(sprint_quality(sprint_throughput(facts), matches, sample["incidents"]))
    assert got == [("S1", "Operations", 1, 0.0, 0), ("S1", "Payments", 2, 33.3, 2), ("S1", "Website", 2, 0.0, 0),
                   ("S2", "Payments", 1, 0.0, 0), ("S2", "Website", 0, 0.0, 1)]


def test_sprint_quality_by_home_project(sample, facts):
    got = rows(sprint_quality_by_home_project(sprint_throughput(facts), sample["squads"], sample["incidents"]))
    assert [r[4] for r in got] == [0, 2, 0, 0, 0]


def test_priority_comparison(facts):
    assert rows(priority_comparison(facts)) == [("Non-priority", 3, 1.4), ("Priority projects", 3, 21.3)]


def test_kpi_summary(facts):
    assert rows(kpi_summary(facts)) == [(10, 6, 11.4, 10.0)]
    assert rows(kpi_summary(facts.where("1 = 0"), priority_only=True)) == [(0, 0, None, None)]


def test_reconciliations(spark, sample, facts):
    assert rows(reconcile_rows(sample["issues"], facts)) == [("modeled_rows", 10, 10, True)]
    log = sample["changelog"]
    assert rows(reconcile_completed(canonical_changelog(log), cycle_time(log))) == [("completed", 7, 7, True)]
    doubled = sample["projects"].unionByName(sample["projects"].where("project_key = 'PAY'"))
    fanned = ticket_facts(sample["issues"], log, doubled)
    assert rows(reconcile_rows(sample["issues"], fanned)) == [("modeled_rows", 10, 15, False)]


def test_velocity_skips_unpointed(sample):
    got = sorted(rows(sprint_velocity(sample["issues"], cycle_time(sample["changelog"]))))
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [
        ("S1", "Operations", 5, 1), ("S1", "Payments", 8, 2), ("S1", "Website", 2, 1), ("S2", "Payments", 8, 1)]


def test_weekly_throughput_unknown_sprint(spark, sample, facts):
    thr = sprint_throughput(facts).unionByName(
        spark.createDataFrame([("S9", "Payments", 4, 0.0)], "sprint string, squad string, completed bigint, rework_pct double"))
    got = {(r["sprint"], r["squad"]): (r["weeks"], r["per_week"]) for r in weekly_throughput(thr, sample["sprints"]).collect()}
    assert got[("S9", "Payments")] == (None, None)
    assert got[("S2", "Payments")] == (2.0, 0.5)


def test_squad_match_literal_wildcards_and_two_projects(spark):
    issues = spark.createDataFrame([("A-1", "Ri_k"), ("A-2", "Risk Team"), ("A-3", None), ("A-4", "Ops")],
                                   "issue_key string, squad string")
    projects = spark.createDataFrame(
        [("P1", "RISK scoring", "RISK", "Funded", "Yes"), ("P2", "legacy risk", "RISK", "Closed", "No"),
         ("P3", "Ri_k lab", "RLAB", "Funded", "No"), ("P4", "DevOps", "DOPS", "Funded", "No")], SCHEMAS["projects"])
    got = sorted(rows(squad_project_match(issues, projects)), key=str)
    assert got == sorted([("Ri_k", "RLAB"), ("Risk Team", "RISK"), ("Risk Team", "RISK"), ("Ops", "DOPS")], key=str)


def test_squad_match_when_lower_case_is_longer(spark, sample):
    issues = spark.createDataFrame([("İzmir team",)], "squad string")
    projects = spark.createDataFrame([("P1", "A", "İzmir rollout"), ("P2", "B", "izmir rollout")],
                                     "project_id string, project_key string, project_name string")
    assert rows(squad_project_match(issues, projects)) == [("İzmir team", "A")]


def test_unmatched_projects_case_sensitive(spark, sample):
    issues = spark.createDataFrame([("pay-9",), ("TMP-1",), ("TMP-2",), ("PAY-1",)], "issue_key string")
    got = sorted(rows(unmatched_projects(issues, sample["projects"])))
    assert got == [("TMP", 2), ("pay", 1)]


def test_empty_inputs(spark, sample):
    empty_log = spark.createDataFrame([], SCHEMAS["changelog"])
    empty_issues = spark.createDataFrame([], SCHEMAS["issues"])
    facts = ticket_facts(empty_issues, empty_log, sample["projects"])
    assert rows(squad_summary(facts)) == []
    assert rows(kpi_summary(facts)) == [(0, 0, None, None)]
    assert rows(status_bottleneck(closed_visits(empty_log))) == []
