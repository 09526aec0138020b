"""Outcome reports and rebuilt history against hand-worked rows and brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from flowmetrics import Workflow
from flowmetrics.operators import history, outcomes
from flowmetrics.operators.tickets import ticket_facts
from flowmetrics.operators.visits import closed_visits
from flowmetrics.sources.schemas import SCHEMAS

from fixtures import at, frames


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reviews_over_target(spark):
    t = frames(spark)
    visits = closed_visits(t["changelog"])
    assert _rows(outcomes.review_turnaround(visits, t["issues"])) == [("Payments", 3, 0, 0.0)]  # 20, 3 and 24 hours
    assert _rows(outcomes.review_turnaround(visits, t["issues"], 20)) == [("Payments", 3, 1, 33.3)]


def test_what_became_of_a_sprints_tickets(spark):
    t = frames(spark)
    found = outcomes.sprint_outcomes(t["issues"], t["changelog"], t["projects"], t["sprints"].where("sprint = 'S1'"))
    assert set(_rows(found)) == {
        ("S1", "Payments", 3, 2, 2, 0, 1), ("S2", "Payments", 2, 1, None, 1, 0), ("S1", "Website", 3, 2, 2, 0, 1),
        ("S2", "Website", 1, 0, None, 0, 1), ("S1", "Operations", 1, 0, 0, 1, 0)}


def test_incidents_beside_a_surge(spark):
    t = frames(spark)
    throughput = spark.createDataFrame(
        [("S1", "Payments", 2, 0.0), ("S2", "Payments", 5, 20.0), ("S1", None, 1, 0.0), ("S2", None, 3, 0.0)],
        "sprint string, squad string, completed long, rework_pct double")
    found = outcomes.surge_incidents(throughput, t["sprints"], t["issues"], t["projects"], t["incidents"])
    assert set(_rows(found)) == {("Payments", "S2", "S1", 3, 20.0, 0, -2), (None, "S2", "S1", 2, 0.0, 0, 0)}


def test_scorecard(spark):
    t = frames(spark)
    facts = ticket_facts(t["issues"], t["changelog"], t["projects"])
    found = outcomes.squad_scorecard(facts, closed_visits(t["changelog"]), t["issues"], t["incidents"], t["squads"])
    assert set(_rows(found)) == {
        ("Payments", 5, 3, 21.3, 20.0, 2, 1, 100.0, 5.1, 15.7, 3),
        ("Website", 4, 2, -0.9, 0.0, 1, 2, 0.0, 0.3, None, 0),
        (None, 1, 1, 6.0, 0.0, None, None, 0.0, 6.0, None, 0)}


def _random_log(seed: int):
    """Made-up changes with many equal times, changes to null and re-delivered copies."""
    rnd, rows = random.Random(seed), []
    fields = ["status", "assignee", "priority", "Story Points", "Sprint", "labels"]
    for i in range(900):
        ts = at(rnd.choice([5, 5.5, 400, rnd.randint(0, 900)]))
        value = rnd.choice(["Staging", "In Review", "Done", "Accepted", None])
        key = rnd.choice(["PAY-1", "PAY-1", "PAY-1", "PAY-2", "WEB-1", "WEB"])
        rows.append((key, rnd.choice(fields[:1] * 4 + fields), rnd.choice(["In Review", None]), value, ts, i, "a", ts))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_incidents_after_releases_match_brute_force(spark, seed):
    rnd, log = random.Random(seed), _random_log(seed)
    # one ticket per change, so that many tickets finish at equal times
    log = [(f"{r[0].split('-')[0]}-{r[5]}", *r[1:]) for r in log]
    incidents = [(f"I{i}", rnd.choice(["PAY", "WEB", "LAB", None]), None, None, at(rnd.choice([5, 341, rnd.randint(0, 1300)])))
                 for i in range(60)]
    done = {r[0]: r[4] for r in log if r[1] == "status" and r[3] in ("Done", "Accepted")}
    want = set()
    for name, project, _, _, opened in incidents:
        near = [d for key, d in done.items() if key.split("-")[0] == project and opened - dt.timedelta(14) < d <= opened]
        want.add((name, project, opened, len(near), 0, max(near, default=None)))
    found = outcomes.incident_release_context(
        spark.createDataFrame(incidents + incidents[:5], SCHEMAS["incidents"]), spark.createDataFrame(log, SCHEMAS["changelog"]))
    assert sorted(_rows(found), key=str) == sorted(want, key=str)


def test_incident_counts_reworked_releases(spark):
    t = frames(spark)
    found = {r[0]: r[3:] for r in _rows(outcomes.incident_release_context(
        spark.createDataFrame([("A", "PAY", None, None, at(30)), ("B", "PAY", None, None, at(29))], SCHEMAS["incidents"]),
        t["changelog"]))}
    assert found == {"A": (3, 1, at(30)), "B": (2, 0, at(24))}


@pytest.mark.parametrize("seed", [1, 2])
def test_state_history_matches_a_replay(spark, seed):
    log = _random_log(seed)
    canon = {"Accepted": "Done", "Code Review": "In Review"}
    columns = ["status", "assignee", "priority", "Story Points", "Sprint"]
    states, want = defaultdict(dict), {}
    for key, field, _, value, ts, _, _, _ in sorted(log, key=lambda r: (r[4], r[5])):
        if field in columns:
            states[key][field] = canon.get(value, value) if field == "status" else value
            want[key, ts] = tuple(states[key].get(c) for c in columns)
    found = _rows(history.ticket_state_history(spark.createDataFrame(log, SCHEMAS["changelog"])))
    assert {(r[0], r[1]): r[3:] for r in found} == want and len(found) == len(want)
    for key in states:
        spans = sorted(r[1:3] for r in found if r[0] == key)
        assert [end for _, end in spans] == [start for start, _ in spans[1:]] + [None]


@pytest.mark.parametrize("split", [10, 10**9])
def test_steps_of_a_burst_follow_the_change_number(spark, split):
    # made-up import: 60 moves at one instant, landed in mixed order, then one later move
    labels = ["Staging", "Code Review"]
    moves = [("ARCH-1", "status", None, labels[i % 2], at(0), i, "a", at(0)) for i in range(60)]
    random.Random(0).shuffle(moves)
    moves.append(("ARCH-1", "status", None, "Accepted", at(2.25), 60, "a", at(3)))
    wf = Workflow(hot_key_rows=split, rows_per_split=7)
    found = sorted(_rows(history.status_steps(spark.createDataFrame(moves, SCHEMAS["changelog"]), wf)), key=lambda r: r[1])
    names = ["Staging", "In Review"] * 30 + ["Done", None]
    assert found == [("ARCH-1", i, names[i], names[i + 1], 0.0 if i < 59 else 2.3 if i == 59 else None) for i in range(61)]
