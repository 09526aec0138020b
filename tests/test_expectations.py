"""Durations with unfinished work counted, scope changes and name links, by hand and by
direct calculation."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from flowmetrics.operators.expectations import hours_left_by_status, time_to_done
from flowmetrics.operators.linkage import link_one_to_one, squad_project_link
from flowmetrics.operators.scope import sprint_scope_change
from flowmetrics.plans import jobs
from flowmetrics.sources.schemas import SCHEMAS

from fixtures import at, frames


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def log_of(spark, moves, field="status"):
    """``moves`` are (ticket, hour, old value, new value)."""
    return spark.createDataFrame([(key, field, old, new, at(hour), i, "a", at(hour))
                                  for i, (key, hour, old, new) in enumerate(moves)], SCHEMAS["changelog"])


def issues_of(spark, squads, sprint=None, created=-1):
    return spark.createDataFrame([(key, "Story", "To Do", None, None, at(created), None, at(5), None, sprint, squad, None)
                                  for key, squad in squads.items()], SCHEMAS["issues"])


def test_open_tickets_count_for_the_time_they_have_run(spark):
    t = frames(spark)
    # Payments: done after 10, 24 and 30 hours, dismissed after 3, one open at the end of the log
    # Operations: dismissed after it was done
    assert rows_of(time_to_done(t["issues"], t["changelog"])) == {
        ("Payments", 5, 3, 24.0, None), ("Website", 1, 1, 0.3, 0.3), ("Operations", 1, 1, 6.0, 6.0)}


def test_hours_left_with_a_rework_loop(spark):
    # work takes 2 hours, a review 4; one review in two goes back to work
    moves = [("A-1", 0, None, "Staging"), ("A-1", 2, None, "In Review"), ("A-1", 6, None, "Staging"),
             ("A-1", 8, None, "Code Review"), ("A-1", 12, None, "Done"),
             # these two statuses only lead to each other, or to work that is never left
             ("B-1", 0, None, "Parked"), ("B-1", 1, None, None), ("B-1", 4, None, "Parked"),
             ("C-1", 0, None, "Parked"), ("C-1", 3, None, "Waiting")]
    found = rows_of(hours_left_by_status(issues_of(spark, {"A-1": "Red", "B-1": "Blue"}), log_of(spark, moves + moves[:0])))
    assert found == {("Red", "Staging", 2, 2.0, 12.0), ("Red", "In Review", 2, 4.0, 10.0),
                     ("Blue", "Parked", 1, 1.0, None), ("Blue", None, 1, 3.0, None), (None, "Parked", 1, 3.0, 3.0)}


def test_hours_left_match_a_long_walk(spark, data_root):
    """The hours left are what an endless number of steps through the visits adds up to."""
    root = str(data_root / "sf0.001")
    found = {(r.squad, r.status): r for r in jobs.hours_left_by_status(spark, root).collect()}
    tables = jobs.Tables(spark, root)
    squads = {r.issue_key: r for r in tables.issues.orderBy("updated").collect()}
    names = {"Code Review": "In Review", "Accepted": "Done"}
    paths = {}
    for r in tables.changelog.where("field = 'status'").dropDuplicates(["change_id"]).orderBy("changed_at", "change_id").collect():
        paths.setdefault(r.issue_key, []).append((names.get(r.to_status, r.to_status), r.changed_at))
    visits = {}
    for key, path in paths.items():
        squad = squads[key].squad if key in squads else None
        for (status, begin), (after, end) in itertools.pairwise(path):
            if status not in ("Done", "Dismissed"):
                visits.setdefault((squad, status), []).append((after, (end - begin).total_seconds() / 3600))
    assert set(found) == set(visits)
    left = {state: 0.0 for state in visits}
    for _ in range(3000):
        left = {(squad, status): np.mean([hours + left.get((squad, after), 0) for after, hours in seen])
                for (squad, status), seen in visits.items()}
    for state, row in found.items():
        assert row.visits == len(visits[state])
        assert row.hours_left is None or row.hours_left == pytest.approx(left[state], rel=1e-6)


def test_scope_change_of_a_sprint(spark):
    t = frames(spark)  # S1 runs from hour -24 to 312, S2 from there to 648
    moves = [("A-1", 0, "S1", "S2"), ("A-2", 5, None, "S1"), ("A-3", 5, "S1", None), ("A-3", 6, None, "S1"),
             ("A-4", 312, "S1", "S2"), ("A-5", 400, "S2", "S9")]
    issues = issues_of(spark, {f"A-{i}": "Red" for i in range(1, 8)}, sprint="S1", created=-30)
    new = issues_of(spark, {"B-1": None}, sprint="S1", created=10)
    found = rows_of(sprint_scope_change(issues.union(new), log_of(spark, moves, "Sprint"), t["sprints"]))
    # A-1 left, A-2 came, A-3 left and came back, A-4 moved at the border; A-6 and A-7 stay
    assert found == {("S1", "Red", 5, 1, 2, 4), ("S1", None, 0, 1, 0, 1), ("S2", "Red", 3, 0, 1, 2)}


def test_link_beats_the_first_four_letters(spark, data_root):
    tables = jobs.Tables(spark, str(data_root / "sf0.01"))
    linked = {r.squad: r.project_key for r in jobs.squad_project_link(spark, tables.root).collect()}
    home = {r.squad: r.home_project_key for r in tables.squads.collect()}
    guessed = jobs.squad_project_match(spark, tables.root).distinct().collect()
    right = sum(linked[s] == home[s] for s in home)
    alone = {r.squad for r in guessed if sum(g.squad == r.squad for g in guessed) == 1}
    assert right > sum(r.squad in alone and home.get(r.squad) == r.project_key for r in guessed)
    assert set(linked) == set(home) and right >= 0.9 * len(home)


def test_likeness_by_hand(spark):
    squads = spark.createDataFrame([("Ops_Tools", "OPS"), ("Pay", None), ("x", None)], SCHEMAS["squads"])
    projects = spark.createDataFrame([("P1", "OPS tools 2", "OPS", "Funded", "Yes"), ("P2", "Ops-Tool", "OPX", "Funded", "No"),
                                      ("P3", "Payday", "PAY", "Funded", "No")], SCHEMAS["projects"])
    names = ["opstools", "pay", "x", "opstools2", "opstool", "payday"]
    pieces = [{n[i : i + 3] for i in range(len(n) - 2)} for n in names]
    weight = lambda ps: sum(math.log(6 / sum(p in other for other in pieces)) for p in sorted(ps))
    assert round(weight(pieces[0] & pieces[3]) / weight(pieces[0]), 6) == 1.0
    assert rows_of(squad_project_link(squads, projects)) == {
        ("Ops_Tools", "P1", "OPS", 1.0), ("Pay", "P3", "PAY", 1.0), ("x", None, None, None)}


def test_links_equal_one_by_one_assignment(spark):
    rnd = random.Random(1)
    pairs = [(f"s{i}", f"p{j}", rnd.choice([0.5, 0.6, 0.7])) for i in range(12) for j in range(12) if rnd.random() < 0.5]
    taken, want = set(), set()
    for left, right, score in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        if not taken & {left, right}:
            taken |= {left, right}
            want.add((left, right, score))
    found = link_one_to_one(spark.createDataFrame(pairs, "a string, b string, score double"), "a", "b", "score")
    assert rows_of(found) == want
