"""Suspects of incidents, in one batch and as both tables arrive, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators.suspects import incident_suspects, releases
from flowmetrics.sources.schemas import SCHEMAS
from flowmetrics.streaming import suspects
from flowmetrics.streaming.jobs import read_stream

from fixtures import at


def made_up(seed):
    """Made-up releases with equal times, reopened tickets, late landings and copies."""
    rnd, log = random.Random(seed), []
    for i in range(700):
        done = at(rnd.choice([rnd.uniform(0, 1500), rnd.uniform(700, 703), 720, 720.5]))
        key = f"{rnd.choice(['PAY', 'PAY', 'WEB'])}-{rnd.randint(1, 150)}"
        landed = done + dt.timedelta(days=rnd.choice([0, 0, 0, 5, 6.9, 8, 12]))
        log.append((key, "status", None, rnd.choice(["Done", "Accepted", "DONE"]), done, i, "a", landed))
    incidents = [(f"I{i}", rnd.choice(["PAY", "WEB", "LAB", None]), None, None,
                  at(rnd.choice([rnd.uniform(0, 1700), rnd.uniform(700, 725), 720]))) for i in range(80)]
    return log + log[:50], incidents + incidents[:5]


def by_hand(log, incidents):
    want = set()
    for name, project, _, _, opened in set(incidents):
        last = {}
        for key, _, _, status, done, change_id, _, landed in log:
            if (status != "DONE" and key.split("-")[0] == project and landed - done <= dt.timedelta(days=7)
                    and opened - dt.timedelta(days=14) < done <= opened):
                last[key] = max(last.get(key, (done, change_id)), (done, change_id))
        best = sorted(((when, key) for key, when in last.items()), reverse=True)[:5]
        want |= {(name, rank, key, opened, done) for rank, ((done, _), key) in enumerate(best, 1)}
    return want


@pytest.mark.parametrize("seed", [1, 2])
def test_suspects_in_one_batch(spark, seed):
    log, incidents = made_up(seed)
    in_time = [r for r in log if r[7] - r[4] <= dt.timedelta(days=7)]
    found = incident_suspects(spark.createDataFrame(incidents, SCHEMAS["incidents"]),
                              releases(spark.createDataFrame(in_time, SCHEMAS["changelog"])))
    rows = found.select("incident_id", "rank", "issue_key", "opened_at", "done_at").collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == by_hand(log, incidents)


@pytest.mark.parametrize("ahead", ["incidents", "changelog"])
def test_suspects_of_arriving_tables(spark, scratch, ahead):
    log, incidents = made_up(3)
    arriving = {"changelog": sorted(log, key=lambda r: r[7]), "incidents": sorted(incidents, key=lambda r: r[4])}
    for resumed in (False, True):
        for name, rows in arriving.items():
            size, stop = len(rows) // 6 + 1, 4 if name == ahead else 1
            for i in range(stop, 6) if resumed else range(stop):
                part = spark.createDataFrame(rows[i * size : (i + 1) * size], SCHEMAS[name])
                part.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams = [read_stream(spark, f"{scratch}/{name}", name, 1) for name in ("incidents", "changelog")]
        suspects.start_incident_suspects(*streams, f"{scratch}/work", f"{scratch}/ckpt", compact_every=2).awaitTermination()
    found = suspects.read_incident_suspects(spark, f"{scratch}/work").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == by_hand(log, incidents)
    late = {r[5]: r[0].split("-")[0] for r in log if r[3] != "DONE" and r[7] - r[4] > dt.timedelta(days=7)}
    counted = dict(map(tuple, suspects.read_late_releases(spark, f"{scratch}/work").collect()))
    assert counted == {p: sum(v == p for v in late.values()) for p in set(late.values())}
    kept = spark.read.parquet(f"{scratch}/work/kept")
    newest = kept.agg(F.max("batch_id")).first()[0]
    assert 0 < kept.where(F.col("batch_id") == newest).count() < 400


def most_rows(node):
    """The most rows that any step of an executed plan gave out."""
    metric, children = node.metrics().get("numOutputRows"), node.children()
    own = metric.get().value() if metric.isDefined() else 0
    return max([own, *(most_rows(children.apply(i)) for i in range(children.size()))])


def test_busy_projects_do_not_multiply_rows(spark):
    done = [("PAY", f"PAY-{i}", i, at(i / 3600)) for i in range(3600)]
    incidents = [(f"I{i}", "PAY", None, None, at(0.9 + i / 3600)) for i in range(200)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = incident_suspects(spark.createDataFrame(incidents, SCHEMAS["incidents"]),
                                  spark.createDataFrame(done, "project_key string, issue_key string, change_id long, done_at timestamp"))
        rows = found.collect()
        assert {r.change_id for r in rows if r.incident_id == "I7"} == set(range(3243, 3248)) and len(rows) == 1000
        assert most_rows(found._jdf.queryExecution().executedPlan()) < 2 * (len(done) + len(incidents))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
