"""Model operators on the hand-written sample: values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flowmetrics import Workflow
from flowmetrics.operators import (
    canonical_changelog,
    cycle_time,
    cycle_time_excluding_dismissed,
    cycle_time_hour_boundaries,
    dedup_latest_issues,
    issue_priority,
    lead_time,
    rework_flag,
    status_label_profile,
    ticket_facts,
    ticket_timeline,
    time_in_status,
    time_in_status_hour_boundaries,
)
from flowmetrics.sources.schemas import SCHEMAS

import fixtures


@pytest.fixture(scope="module")
def sample(spark):
    return fixtures.frames(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_canonical_changelog_keeps_status_rows_and_maps_aliases(sample):
    rows = canonical_changelog(sample["changelog"]).collect()
    assert len(rows) == 24
    labels = {r["to_status_canon"] for r in rows}
    assert labels == {"Staging", "In Review", "Done", "Dismissed"}


def test_cycle_time_cases(sample):
    hours = as_dict(cycle_time(sample["changelog"]), "issue_key", "cycle_time_hours")
    assert hours == {
        "PAY-1": 24.0, "PAY-2": 30.0, "PAY-5": 10.0, "WEB-1": None,
        "WEB-2": -2.0, "WEB-3": 0.3, "OPS-1": 6.0,
    }


def test_rework_needs_review_to_staging(sample):
    flags = as_dict(rework_flag(sample["changelog"]), "issue_key", "is_rework")
    assert flags["PAY-2"] == 1
    assert sum(flags.values()) == 1
    assert "WEB-4" not in flags


def test_excluding_dismissed_drops_last_dismissal(sample):
    keys = {r["issue_key"] for r in cycle_time_excluding_dismissed(sample["changelog"]).collect()}
    assert "OPS-1" not in keys and "PAY-5" in keys and len(keys) == 6


def test_hour_boundaries_differ_from_elapsed(spark):
    # 10:50 to 11:10 crosses one boundary but lasts a third of an hour.
    rows = [("X-1", "status", "To Do", "Staging", dt.datetime(2024, 1, 1, 10, 50), 1, "a", dt.datetime(2024, 1, 1)),
            ("X-1", "status", "Staging", "Done", dt.datetime(2024, 1, 1, 11, 10), 2, "a", dt.datetime(2024, 1, 1)),
            ("X-2", "status", "To Do", "Staging", dt.datetime(2024, 1, 1, 10, 5), 3, "a", dt.datetime(2024, 1, 1)),
            ("X-2", "status", "Staging", "Done", dt.datetime(2024, 1, 1, 10, 55), 4, "a", dt.datetime(2024, 1, 1))]
    log = spark.createDataFrame(rows, SCHEMAS["changelog"])
    assert as_dict(cycle_time_hour_boundaries(log), "issue_key", "cycle_time_hours") == {"X-1": 1, "X-2": 0}
    assert as_dict(cycle_time(log), "issue_key", "cycle_time_hours") == {"X-1": 0.3, "X-2": 0.8}
    got = sorted(((r["issue_key"], r["hours_in_status"]) for r in time_in_status_hour_boundaries(log).collect()),
                 key=str)
    assert got == sorted([("X-1", 1), ("X-1", None), ("X-2", 0), ("X-2", None)], key=str)


def test_time_in_status_credits_status_entered(sample):
    rows = time_in_status(sample["changelog"]).where("issue_key = 'PAY-2'").collect()
    got = sorted((r["status"], r["hours_in_status"]) for r in rows if r["hours_in_status"] is not None)
    assert got == [("In Review", 3.0), ("In Review", 24.0), ("Staging", 1.0), ("Staging", 2.0)]


def test_equal_times_and_repeated_rows(spark):
    t = dt.datetime(2024, 5, 1, 9)
    rows = [("K-1", "status", "To Do", "Staging", t, 1, "a", t),
            ("K-1", "status", "To Do", "Staging", t, 1, "a", t),  # re-delivered copy
            ("K-1", "status", "Staging", "Done", t, 2, "a", t),
            ("K-1", "status", "Done", "Staging", t + dt.timedelta(minutes=90), 3, "a", t)]
    log = spark.createDataFrame(rows, SCHEMAS["changelog"])
    trace = [(r["step"], r["status"], r["hours_in_status"]) for r in ticket_timeline(log).orderBy("step").collect()]
    assert trace == [(1, "Staging", 0.0), (2, "Staging", 0.0), (3, "Done", 1.5), (4, "Staging", None)]
    assert as_dict(cycle_time(log), "issue_key", "cycle_time_hours") == {"K-1": 0.0}


def test_ticket_timeline_for_selected_keys(sample):
    rows = ticket_timeline(sample["changelog"], ["PAY-1", "NOPE-1"]).orderBy("step").collect()
    assert [(r["step"], r["status"], r["hours_in_status"]) for r in rows] == [
        (1, "Staging", 4.0), (2, "In Review", 20.0), (3, "Done", None)]
    assert rows[2]["left_at"] is None and rows[0]["left_at"] == fixtures.at(4)


def test_issue_priority_prefix_rules(spark):
    issues = spark.createDataFrame(
        [("RISK-1",), ("payc-2",), ("NODASH",), ("PAYC-3",)], "issue_key string"
    ).selectExpr("issue_key", *[f"cast(null as {t}) as {n}" for n, t in
                                [("issue_type", "string"), ("current_status", "string")]])
    projects = spark.createDataFrame(
        [("P1", "Risk A", "RISK", "Funded", "Yes"), ("P2", "Risk B", "RISK", "Closed", "No"),
         ("P3", "Payments", "PAYC", "Funded", None)], SCHEMAS["projects"])
    got = sorted((r["issue_key"], r["project_key"], r["is_priority"]) for r in
                 issue_priority(issues, projects).collect())
    assert got == sorted([("RISK-1", "RISK", "Yes"), ("RISK-1", "RISK", "No"), ("payc-2", "payc", None),
                          ("NODASH", "NODASH", None), ("PAYC-3", "PAYC", None)])


def test_ticket_facts_one_row_per_ticket(sample):
    facts = ticket_facts(sample["issues"], sample["changelog"], sample["projects"]).collect()
    assert len(facts) == 10
    by_key = {r["issue_key"]: r for r in facts}
    assert by_key["WEB-4"]["is_rework"] == 0 and by_key["WEB-4"]["cycle_time_hours"] is None
    assert by_key["OPS-1"]["is_priority"] is None and by_key["PAY-3"]["is_priority"] == "Yes"


def test_repeated_ticket_key_is_not_squared(spark, sample):
    issues = sample["issues"].unionByName(sample["issues"].where("issue_key = 'PAY-1'"))
    facts = ticket_facts(issues, sample["changelog"], sample["projects"])
    assert facts.where("issue_key = 'PAY-1'").count() == 2


def test_dedup_latest_keeps_last_update(spark, sample):
    older = sample["issues"].where("issue_key = 'PAY-1'").selectExpr(
        *[c if c not in ("updated", "current_status") else
          ("updated - interval 1 day as updated" if c == "updated" else "'Staging' as current_status")
          for c in sample["issues"].columns])
    latest = dedup_latest_issues(sample["issues"].unionByName(older)).where("issue_key = 'PAY-1'").collect()
    assert len(latest) == 1 and latest[0]["current_status"] == "Done"


def test_lead_time_queue(spark, sample):
    issues = sample["issues"].selectExpr(
        *[c if c != "resolved" else "created + interval 30 hours as resolved" for c in sample["issues"].columns])
    rows = {r["issue_key"]: r for r in lead_time(issues, sample["changelog"]).collect()}
    assert rows["PAY-1"]["lead_time_hours"] == 30.0
    assert rows["PAY-1"]["queue_hours"] == 6.0
    assert rows["WEB-4"]["cycle_time_hours"] is None and rows["WEB-4"]["queue_hours"] is None


def test_label_profile_counts_null_and_variants(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A-1", "status", None, "In review", t, 1, "a", t),
            ("A-1", "status", "In review", "DONE", t, 2, "a", t),
            ("A-1", "status", "DONE", "Accepted", t, 3, "a", t)]
    prof = {r["label"]: (r["canonical_label"], r["to_rows"], r["from_rows"])
            for r in status_label_profile(spark.createDataFrame(rows, SCHEMAS["changelog"])).collect()}
    assert prof == {None: (None, 0, 1), "In review": ("In review", 1, 1), "DONE": ("DONE", 1, 1),
                    "Accepted": ("Done", 1, 0)}


def test_custom_workflow_aliases(sample):
    wf = Workflow(aliases=(("Code Review", "In Review"),))
    hours = as_dict(cycle_time(sample["changelog"], wf), "issue_key", "cycle_time_hours")
    assert "PAY-2" not in hours
