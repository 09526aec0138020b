"""Jobs that write: the refresh publishes only on passing checks, views show
later table contents, incremental stores and streams end at the batch result."""

from __future__ import annotations

import datetime as dt
import glob
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowmetrics.operators import milestones as ms_ops
from flowmetrics.operators import squad_summary, ticket_facts, time_in_status
from flowmetrics.plans import incremental as inc
from flowmetrics.plans.refresh import EXTRACTS, RefreshFailed, delivery_refresh
from flowmetrics.plans.views import register_views, view_statements
from flowmetrics.sources.schemas import SCHEMAS
from flowmetrics.streaming import jobs as sj

import fixtures


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_refresh_publishes_five_extracts(spark, scratch):
    root = fixtures.write_tables(spark, f"{scratch}/tables")
    out = f"{scratch}/out"
    result = delivery_refresh(spark, root, out)
    assert result.published
    assert rows(result.checks) == [("completed", 7, 7, True), ("modeled_rows", 10, 10, True)]
    for name in EXTRACTS:
        files = glob.glob(f"{out}/{name}/*.csv")
        assert files, name
    text = open(glob.glob(f"{out}/squad_summary/*.csv")[0], newline="").read()
    assert text.splitlines()[1] == "Payments,5,21.3,3,20.0"
    assert "\r\n" in text
    again = delivery_refresh(spark, root, out)
    assert open(glob.glob(f"{out}/squad_summary/*.csv")[0], newline="").read() == text and again.published


def test_failed_publishing_leaves_the_earlier_extracts(spark, scratch):
    root = fixtures.write_tables(spark, f"{scratch}/in")
    delivery_refresh(spark, root, f"{scratch}/out")
    read = lambda: {p.name: "".join(x.read_text() for x in sorted(p.glob("part-*"))) for p in Path(f"{scratch}/out").iterdir()
                    if p.name[0] != "_"}
    before = read()
    # the last extract's place is taken by something that is no extract
    Path(f"{scratch}/out/priority_comparison").rename(f"{scratch}/kept")
    Path(f"{scratch}/out/priority_comparison").mkdir()
    Path(f"{scratch}/out/priority_comparison/notes.txt").write_text("own")
    for name in ("issues", "changelog"):  # other rows than before
        fixtures.frames(spark)[name].where("issue_key LIKE 'PAY%'").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    with pytest.raises(FileExistsError):
        delivery_refresh(spark, root, f"{scratch}/out")
    assert {**read(), "priority_comparison": before["priority_comparison"]} == before


def test_refresh_refuses_on_fan_out(spark, scratch):
    doubled = fixtures.PROJECTS + [("PPM-9", "Payments again", "PAY", "Funded", "Yes")]
    root = fixtures.write_tables(spark, f"{scratch}/tables", projects=doubled)
    out = f"{scratch}/out"
    result = delivery_refresh(spark, root, out)
    assert not result.published
    assert ("modeled_rows", 10, 15, False) in rows(result.checks)
    assert not glob.glob(f"{out}/*/*.csv")
    with pytest.raises(RefreshFailed):
        result.raise_for_failure()


def test_views_show_later_contents(spark):
    frames = fixtures.frames(spark)
    for name in ("changelog", "issues", "projects"):
        frames[name].createOrReplaceTempView(name)
    assert register_views(spark) == [n for n, _ in view_statements()]
    assert spark.table("ticket_facts").count() == 10
    assert rows(spark.table("ticket_facts")) == rows(
        ticket_facts(frames["issues"], frames["changelog"], frames["projects"]))
    frames["issues"].unionByName(frames["issues"].where("issue_key = 'PAY-1'")).createOrReplaceTempView("issues")
    assert spark.table("ticket_facts").where("issue_key = 'PAY-1'").count() == 2
    assert spark.sql("SELECT COUNT(*) FROM time_in_status").first()[0] == 24


def _arrivals(spark):
    """The sample log with made-up landing times: some rows land late, one twice."""
    log = fixtures.frames(spark)["changelog"]
    late = F.when(F.col("issue_key").isin("PAY-2", "WEB-2"), F.expr("changed_at + interval 3 days"))
    log = log.withColumn("ingested_at", F.coalesce(late, F.col("changed_at")))
    return log.unionByName(log.where("issue_key = 'PAY-5'"))


def test_incremental_visits_and_facts_match_batch(spark, scratch):
    log = _arrivals(spark)
    issues = fixtures.frames(spark)["issues"].withColumn("updated", F.expr("created + interval 2 days"))
    projects = fixtures.frames(spark)["projects"]
    marks = [int((fixtures.at(h) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) for h in (6, 20, 200)]
    visits = inc.visits_store(spark, f"{scratch}/visits")
    facts = inc.facts_store(spark, f"{scratch}/facts")
    for m in marks[:2]:
        inc.upsert_status_visits(visits, log, m)
        inc.upsert_ticket_facts(facts, issues, log, projects, m)
    inc.upsert_status_visits(visits, log, marks[1])
    resumed_v = inc.visits_store(spark, f"{scratch}/visits")
    resumed_f = inc.facts_store(spark, f"{scratch}/facts")
    assert inc.pending_marks(resumed_v, marks) == marks[2:]
    for m in inc.pending_marks(resumed_v, marks):
        inc.upsert_status_visits(resumed_v, log, m)
        inc.upsert_ticket_facts(resumed_f, issues, log, projects, m)
    assert rows(resumed_v.read()) == rows(time_in_status(log))
    assert rows(resumed_f.read()) == rows(ticket_facts(issues, log, projects))


def test_milestone_stream_resumes_to_batch_result(spark, scratch):
    log = _arrivals(spark)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    cut = F.col("ingested_at") <= F.lit(fixtures.at(12))
    log.where(cut).coalesce(1).write.mode("append").parquet(landing)
    sj.start_incremental_milestones(sj.read_stream(spark, landing, "changelog", 1), table, ckpt,
                                    compact_every=1).awaitTermination()
    log.where(~cut).coalesce(1).write.mode("append").parquet(landing)
    log.where(~cut).where("issue_key = 'PAY-2'").coalesce(1).write.mode("append").parquet(landing)
    sj.start_incremental_milestones(sj.read_stream(spark, landing, "changelog", 1), table, ckpt,
                                    compact_every=2).awaitTermination()
    expected = ms_ops.milestones(log).select("issue_key", "started_at", "done_at", "is_rework")
    assert glob.glob(f"{table}/compacted/upto=*/_SUCCESS")
    assert rows(sj.read_milestones(spark, table)) == rows(expected)


def test_squad_summary_stream_adds_changes_to_batch_result(spark, scratch):
    log = _arrivals(spark)
    tables = fixtures.frames(spark)
    landing, work, ckpt = f"{scratch}/landing", f"{scratch}/work", f"{scratch}/ckpt"
    cut = F.col("ingested_at") <= F.lit(fixtures.at(12))
    log.where(cut).coalesce(1).write.mode("append").parquet(landing)
    sj.start_squad_summary_stream(sj.read_stream(spark, landing, "changelog", 1), tables["issues"],
                                  tables["projects"], work, ckpt, compact_every=1).awaitTermination()
    # Late rows change tickets already counted in the first run; they land in
    # three files, one batch each.
    for part in ("issue_key = 'PAY-2'", "issue_key = 'WEB-2'", "issue_key NOT IN ('PAY-2', 'WEB-2')"):
        log.where(~cut).where(part).coalesce(1).write.mode("append").parquet(landing)
    sj.start_squad_summary_stream(sj.read_stream(spark, landing, "changelog", 1), tables["issues"],
                                  tables["projects"], work, ckpt, compact_every=2).awaitTermination()
    expected = squad_summary(ticket_facts(tables["issues"], log, tables["projects"]))
    assert rows(sj.read_squad_summary(spark, work)) == rows(expected)
    sums = sorted(glob.glob(f"{work}/squad_sums/batch_id=*/_SUCCESS"))
    # The first run's folder stays; the second keeps its newest two of three.
    assert [int(p.split("batch_id=")[1].split("/")[0]) for p in sums] == [0, 2, 3]
    last = 3
    again = sj.squad_sums_after_batch(spark, f"{work}/milestones", f"{work}/squad_sums", last,
                                      tables["issues"], tables["projects"])
    assert rows(again) == rows(spark.read.parquet(f"{work}/squad_sums/batch_id={last:012d}"))


def test_incident_stream_counts_repeats(spark, scratch):
    inc_rows = fixtures.INCIDENTS + [fixtures.INCIDENTS[0], ("INC9", None, None, None, fixtures.at(1))]
    df = spark.createDataFrame(inc_rows, SCHEMAS["incidents"])
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    first = F.col("incident_id").isin("INC1", "INC2", "INC3")
    df.where(first).coalesce(1).write.mode("append").parquet(landing)
    sj.start_incident_counts_stream(sj.read_stream(spark, landing, "incidents", 1), table, ckpt).awaitTermination()
    # The second arrival repeats INC1 once more.
    df.where(~first).unionByName(df.where("incident_id = 'INC1'").limit(1)).coalesce(1) \
        .write.mode("append").parquet(landing)
    sj.start_incident_counts_stream(sj.read_stream(spark, landing, "incidents", 1), table, ckpt).awaitTermination()
    got = {(r["sprint"], r["project_key"]): (r["project_name"], r["incidents"]) for r in
           sj.read_incident_counts(spark, table, fixtures.frames(spark)["projects"]).collect()}
    assert got == {("S1", "PAY"): ("Core payments rebuild", 4), ("S2", "WEB"): ("Website Refresh", 1),
                   ("S1", "OPS"): (None, 1), ("S3", "PAY"): ("Core payments rebuild", 1), (None, None): (None, 1)}


def test_late_rows_split_earlier_visits(spark, scratch):
    t0 = dt.datetime(2025, 3, 1)

    def row(cid, frm, to, hour, landed):
        return ("L-1", "status", frm, to, t0 + dt.timedelta(hours=hour), cid, "a", t0 + dt.timedelta(days=landed))

    rows = [row(1, "To Do", "Staging", 0, 0), row(2, "Staging", "In Review", 10, 0), row(3, "In Review", "Done", 20, 0),
            row(4, "Staging", "Blocked", 5, 2),      # late: splits the first visit
            row(2, "Staging", "In Review", 10, 3),   # late copy of a middle row
            row(5, "Done", "Staging", 25, 4)]        # extends the last visit
    log = spark.createDataFrame(rows, SCHEMAS["changelog"])
    store = inc.visits_store(spark, f"{scratch}/late")
    for day in (1, 2, 3, 5):
        upto = int((t0 + dt.timedelta(days=day) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        inc.upsert_status_visits(store, log, upto)
    assert rows_of(store.read()) == rows_of(time_in_status(log))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_time_in_status_view_splits_hot_tickets(spark, data_root):
    from flowmetrics import Workflow
    from flowmetrics.plans.views import register_base_tables

    register_base_tables(spark, str(data_root / "sf0.01"))
    register_views(spark, Workflow(hot_key_rows=50, rows_per_split=37))
    split = rows(spark.table("time_in_status"))
    register_views(spark)
    assert split == rows(spark.table("time_in_status"))
    assert split == rows(time_in_status(spark.table("changelog")))


def test_time_in_status_view_splits_a_burst(spark):
    from flowmetrics import Workflow

    # made-up import: 200 moves at one instant, then one an hour later
    t0 = dt.datetime(2025, 3, 1)
    rows = [("B-1", "status", None, "Staging", t0 + dt.timedelta(hours=i // 200), i, "a", t0) for i in range(201)]
    spark.createDataFrame(rows, SCHEMAS["changelog"]).createOrReplaceTempView("changelog")
    spark.createDataFrame([], SCHEMAS["issues"]).createOrReplaceTempView("issues")
    spark.createDataFrame([], SCHEMAS["projects"]).createOrReplaceTempView("projects")
    register_views(spark, Workflow(hot_key_rows=50, rows_per_split=20))
    hours = [r.hours_in_status for r in spark.table("time_in_status").collect()]
    assert sorted(hours, key=str) == [0.0] * 199 + [1.0, None]


def test_incident_stream_runs_continuously(spark, scratch):
    df = spark.createDataFrame(fixtures.INCIDENTS, SCHEMAS["incidents"])
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    df.coalesce(1).write.mode("append").parquet(landing)
    query = sj.start_incident_counts_stream(sj.read_stream(spark, landing, "incidents"), table, ckpt,
                                            available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r["sprint"], r["project_key"]): r["incidents"] for r in
           sj.read_incident_counts(spark, table, fixtures.frames(spark)["projects"]).collect()}
    assert got[("S1", "PAY")] == 2 and sum(got.values()) == 5


def test_views_show_files_that_land_later(spark, data_root, tmp_path):
    from flowmetrics.plans.views import warehouse_views

    source = str(data_root / "sf0.001")
    for name in ("changelog", "issues", "projects"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = warehouse_views(spark, str(tmp_path)).count()
    spark.read.parquet(f"{source}/issues.parquet").write.mode("append").parquet(f"{tmp_path}/issues.parquet")
    assert spark.table("ticket_facts").count() == 2 * before
