"""Per-ticket milestones from the change log: first start, first done, rework.

All three come from one aggregate over the status rows, so the log is scanned
and shuffled once no matter how many of them a report needs. ``min`` and
``max`` ignore order and duplicates, so re-delivered rows change nothing, and
the map-side partial aggregate keeps a hot ticket from loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.durations import elapsed_tenths_of_hour, hour_boundaries_between
from flowmetrics.functions.rounding import tenths_to_double
from flowmetrics.operators.changelog import status_rows
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def milestone_columns(workflow: Workflow = DEFAULT_WORKFLOW) -> list:
    """Aggregate expressions over status rows: started_at, done_at, is_rework."""
    to_c, from_c = F.col("to_status_canon"), F.col("from_status_canon")
    return [
        F.min(F.when(to_c == workflow.start_status, F.col("changed_at"))).alias("started_at"),
        F.min(F.when(to_c == workflow.done_status, F.col("changed_at"))).alias("done_at"),
        F.max(
            F.when((from_c == workflow.review_status) & (to_c == workflow.start_status), 1).otherwise(0)
        ).alias("is_rework"),
    ]


def milestones_from_status_rows(rows: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """issue_key, started_at, done_at, is_rework for each key with status rows."""
    return rows.groupBy("issue_key").agg(*milestone_columns(workflow))


def milestones(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """issue_key, started_at, done_at, is_rework for each key with status history."""
    return milestones_from_status_rows(status_rows(changelog, workflow), workflow)


def cycle_tenths(ms: DataFrame) -> DataFrame:
    """Adds ``cycle_tenths``: first Staging to first Done in whole tenths of an hour."""
    return ms.withColumn("cycle_tenths", elapsed_tenths_of_hour(F.col("started_at"), F.col("done_at")))


def cycle_time_from_milestones(ms: DataFrame) -> DataFrame:
    """Keys that reached Done, with hours from first Staging to first Done.

    Negative when Done came first; NULL hours when the ticket never started.
    """
    return (
        cycle_tenths(ms.where(F.col("done_at").isNotNull()))
        .select(
            "issue_key",
            "started_at",
            "done_at",
            tenths_to_double(F.col("cycle_tenths")).alias("cycle_time_hours"),
        )
    )


def cycle_time(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per ticket that reached Done: hours from first Staging to first Done."""
    return cycle_time_from_milestones(milestones(changelog, workflow))


def cycle_time_hour_boundaries(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cycle time counted as UTC hour boundaries crossed, the warehouse dialect's
    hour difference: 10:50 to 11:10 is 1."""
    ms = milestones(changelog, workflow).where(F.col("done_at").isNotNull())
    return ms.select(
        "issue_key",
        "started_at",
        "done_at",
        hour_boundaries_between(F.col("started_at"), F.col("done_at")).alias("cycle_time_hours"),
    )


def rework_flag(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """1 if a ticket ever moved from review back to Staging, else 0.

    Only the row's own old value counts; Done to Staging (a reopen) is not rework.
    """
    return milestones(changelog, workflow).select("issue_key", F.col("is_rework").cast("int"))


def cycle_time_excluding_dismissed(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cycle time of tickets whose last status move is not a dismissal.

    The last move is taken with ``max_by`` over the status order inside the same
    aggregate as the milestones, so it needs no window and no second shuffle.
    """
    rows = status_rows(changelog, workflow)
    last_key = F.struct("changed_at", "change_id", "from_status", "to_status")
    ms = rows.groupBy("issue_key").agg(
        *milestone_columns(workflow),
        F.max_by(F.col("to_status_canon"), last_key).alias("last_status"),
    )
    kept = ms.where(
        F.col("last_status").isNull() | (F.col("last_status") != workflow.dismissed_status)
    )
    return cycle_time_from_milestones(kept)
