"""Status visits: how long each ticket stayed in every status it entered."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.durations import elapsed_tenths_of_hour, hour_boundaries_between
from flowmetrics.functions.rounding import tenths_to_double
from flowmetrics.operators.changelog import STATUS_ORDER, status_rows
from flowmetrics.operators.ordering import sequence_by_key
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def sequenced_status_rows(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW,
                          with_step: bool = False) -> DataFrame:
    """Status rows with ``next_ts`` (the ticket's next status move) and,
    optionally, ``step`` (1-based position in the ticket's status order)."""
    return sequence_by_key(
        status_rows(changelog, workflow),
        "issue_key",
        STATUS_ORDER,
        hot_key_rows=workflow.hot_key_rows,
        rows_per_split=workflow.rows_per_split,
        step_col="step" if with_step else None,
        next_col="next_ts",
    )


def visits_with_tenths(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """issue_key, status, tenths: one row per status move, NULL tenths on the last."""
    seq = sequenced_status_rows(changelog, workflow)
    return seq.select(
        "issue_key",
        F.col("to_status_canon").alias("status"),
        elapsed_tenths_of_hour(F.col("changed_at"), F.col("next_ts")).alias("tenths"),
    )


def time_in_status(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Hours until the ticket's next status move, credited to the status entered.

    One row per status row, repeats included; the last row of a ticket is NULL.
    """
    return visits_with_tenths(changelog, workflow).select(
        "issue_key", "status", tenths_to_double(F.col("tenths")).alias("hours_in_status")
    )


def time_in_status_with_entry(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """``time_in_status`` plus ``entered_at``, the time of the move that opened the visit."""
    seq = sequenced_status_rows(changelog, workflow)
    return seq.select(
        "issue_key",
        F.col("to_status_canon").alias("status"),
        tenths_to_double(elapsed_tenths_of_hour(F.col("changed_at"), F.col("next_ts"))).alias("hours_in_status"),
        F.col("changed_at").alias("entered_at"),
    )


def time_in_status_hour_boundaries(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Time in status as whole UTC hour boundaries crossed until the next move."""
    seq = sequenced_status_rows(changelog, workflow)
    return seq.select(
        "issue_key",
        F.col("to_status_canon").alias("status"),
        hour_boundaries_between(F.col("changed_at"), F.col("next_ts")).alias("hours_in_status"),
    )


def ticket_timeline(changelog: DataFrame, keys: DataFrame | Iterable[str] | None = None,
                    workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Step-by-step status trace: step, status, entered_at, left_at, hours.

    ``keys`` limits the trace to some tickets (a DataFrame with ``issue_key``
    or a list); the selection is a semi join applied before the ordering, and
    every selected ticket keeps its full history.
    """
    log = changelog
    if keys is not None:
        if not isinstance(keys, DataFrame):
            keys = changelog.sparkSession.createDataFrame([(k,) for k in keys], "issue_key string")
        log = changelog.join(keys.select("issue_key").distinct(), "issue_key", "left_semi")
    seq = sequenced_status_rows(log, workflow, with_step=True)
    return seq.select(
        "issue_key",
        "step",
        F.col("to_status_canon").alias("status"),
        F.col("changed_at").alias("entered_at"),
        F.col("next_ts").alias("left_at"),
        tenths_to_double(elapsed_tenths_of_hour(F.col("changed_at"), F.col("next_ts"))).alias(
            "hours_in_status"
        ),
    )


def closed_visits(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Visits that have ended: issue_key, status, tenths (never NULL)."""
    return visits_with_tenths(changelog, workflow).where(F.col("tenths").isNotNull())


def status_hours_per_ticket(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Closed visits and their exact summed hours per ticket and status."""
    return (
        closed_visits(changelog, workflow)
        .groupBy("issue_key", "status")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("tenths").alias("_t"))
        .select("issue_key", "status", "visits", tenths_to_double(F.col("_t")).alias("hours"))
    )
