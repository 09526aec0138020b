"""Plan shapes: the log is scanned with pruned columns and pushed filters, the
fact table aggregates the log once, and no plan evaluates Python per row."""

from __future__ import annotations

import csv

import pytest

from flowmetrics.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "sf0.001")


def test_status_filter_and_columns_reach_scan(spark, root):
    text = plan_text(jobs.cycle_time(spark, root))
    assert "PushedFilters: [IsNotNull(field), EqualTo(field,status)]" in text
    assert "description" not in text and "author_id" not in text


def test_facts_scan_the_log_once(spark, root):
    text = plan_text(jobs.ticket_facts(spark, root))
    assert text.count("changelog.parquet") == 1


@pytest.mark.parametrize("name", ["ticket_facts", "sprint_quality", "time_in_status", "squad_project_match",
                                  "throughput_by_completion_sprint", "status_bottleneck_by_squad",
                                  "cumulative_flow", "flow_efficiency"])
def test_no_python_and_no_nested_loops(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_dimension_broadcast_only_within_bound(spark):
    from flowmetrics.operators.dimensions import broadcast_dimension

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("id % 3 AS k", "id")
        dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, name string")
        small = facts.join(broadcast_dimension(dim, max_rows=3), "k", "left")
        large = facts.join(broadcast_dimension(dim, max_rows=2), "k", "left")
        assert "BroadcastHashJoin" in plan_text(small)
        assert "BroadcastHashJoin" not in plan_text(large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ticket_extract_is_written_in_order(spark, data_root):
    from pathlib import Path

    from flowmetrics.plans.folders import shared_folder

    folder = Path(shared_folder(spark).removeprefix("file:")) / "flowmetrics" / "ticket_extract"
    before = set(folder.glob("*")) if folder.exists() else set()
    expected = jobs.ticket_extract(spark, str(data_root / "sf0.001")).collect()
    (run,) = set(folder.glob("*")) - before
    lines = []
    for part in sorted((run / "ticket_extract").glob("part-*.csv")):
        with part.open(newline="") as file:
            header, *own = csv.reader(file)
        assert header == expected[0].__fields__
        lines += own
    at = [header.index(c) for c in ("squad", "sprint", "issue_key")]
    assert [[line[i] for i in at] for line in lines] == [
        [r[c] or "" for c in ("squad", "sprint", "issue_key")] for r in expected]
