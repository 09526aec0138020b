"""Reconciliation checks that tie the model back to its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.labels import key_prefix
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

CHECK_COLUMNS = ("check", "expected", "actual", "ok")


def _check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row from two one-row counts; both are scalar subqueries."""
    e = expected.select(F.col("n").cast("long")).scalar()
    a = actual.select(F.col("n").cast("long")).scalar()
    return (
        expected.sparkSession.range(1)
        .select(F.lit(name).alias("check"), e.alias("expected"), a.alias("actual"))
        .withColumn("ok", F.col("expected") == F.col("actual"))
    )


def reconcile_rows(issues: DataFrame, facts: DataFrame) -> DataFrame:
    """The fact table has exactly one row per source ticket row.

    A project key held by two projects multiplies its tickets and fails this.
    """
    return _check(
        "modeled_rows",
        issues.agg(F.count(F.lit(1)).alias("n")),
        facts.agg(F.count(F.lit(1)).alias("n")),
    )


def reconcile_completed(canonical: DataFrame, cycle: DataFrame,
                        workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cycle-time rows equal the distinct tickets with a Done move (exact count)."""
    done_keys = canonical.where(F.col("to_status_canon") == workflow.done_status).agg(
        F.count_distinct("issue_key").alias("n")
    )
    return _check("completed", done_keys, cycle.agg(F.count(F.lit(1)).alias("n")))


def unmatched_projects(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Ticket key prefixes that equal no project key, with their issues row count.

    Prefixes are counted first, so the anti join sees one row per prefix.
    """
    counts = issues.groupBy(key_prefix(F.col("issue_key")).alias("project_key")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    return counts.join(projects.select("project_key"), "project_key", "left_anti")
