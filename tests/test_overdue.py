"""Overdue reviews are reported while they wait, once each, and corrected by late rows."""

from __future__ import annotations

import datetime as dt
import random

from flowmetrics.sources.schemas import SCHEMAS
from flowmetrics.streaming.jobs import read_stream
from flowmetrics.streaming.overdue import read_overdue_reviews, start_overdue_reviews

from fixtures import at


def land(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMAS["changelog"]).coalesce(1).write.mode("append").parquet(f"{scratch}/log")


def run(spark, scratch):
    start_overdue_reviews(read_stream(spark, f"{scratch}/log", "changelog", 1), f"{scratch}/work", f"{scratch}/ckpt",
                          compact_every=3).awaitTermination()


def overdue(log):
    """Every review of more than a day, by a plain reading of all rows."""
    moves, want = {}, set()
    for key, field, _, status, when, change_id, _, _ in log:
        if field == "status":
            moves.setdefault(key, set()).add((when, change_id, status))
    now = max(m[0] for ms in moves.values() for m in ms)
    for key, ms in moves.items():
        ms = sorted(ms, key=lambda m: m[:2])
        for (when, change_id, status), left in zip(ms, [m[0] for m in ms[1:]] + [None]):
            due = when + dt.timedelta(hours=24)
            if status in ("In Review", "Code Review") and (left or now) > due:
                want.add((key, change_id, when, due, left))
    return want


def test_reports_over_time(spark, scratch):
    def move(key, number, hour, status):
        return (key, "status", None, status, at(hour), number, "a", at(hour))

    slow, other, quick = move("A-1", 1, 0, "In Review"), move("B-1", 2, 23, "Staging"), move("C-1", 3, 20, "In Review")
    steps = [
        ([slow, other, quick], set()),
        ([move("B-1", 4, 24, "Blocked")], set()),  # exactly on time
        ([move("B-1", 5, 25, "Staging")], {("A-1", None)}),  # still waits, no row of its own
        ([move("C-1", 6, 40, "Done"), slow], {("A-1", None)}),
        ([move("A-1", 7, 50, "Done")], {("A-1", at(50))}),
        ([move("A-1", 8, 10, "Blocked")], set()),  # a late row withdraws the report
    ]
    written = []
    for rows, want in steps:
        land(spark, scratch, rows)
        run(spark, scratch)
        assert {(r.issue_key, r.left_at) for r in read_overdue_reviews(spark, f"{scratch}/work").collect()} == want
        written.append(spark.read.parquet(f"{scratch}/work/reports/log").count())
    assert written == [0, 0, 1, 1, 2, 3]  # every report and correction once


def test_arrivals_give_the_result_of_the_whole_table(spark, scratch):
    # made-up moves with equal times, late landings and copies
    rnd = random.Random(5)
    log = []
    for i in range(900):
        when = at(rnd.choice([rnd.uniform(0, 900), 24 * rnd.randint(0, 30)]))
        log.append((f"P-{rnd.choice([1, 1, *range(90)])}", rnd.choice(["status"] * 5 + ["labels"]), None,
                    rnd.choice(["In Review", "Code Review", "Done", "Staging", None, "In review"]), when, i, "a",
                    when + dt.timedelta(days=rnd.choice([0, 0, 0, 3, 15]))))
    log = sorted(log + log[:60], key=lambda r: r[7])
    for begin, end in ((0, 500), (500, 510), (510, 960)):
        half = (begin + end) // 2
        land(spark, scratch, log[begin:half])
        land(spark, scratch, log[half:end])
        run(spark, scratch)
    found = read_overdue_reviews(spark, f"{scratch}/work").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == overdue(log)
