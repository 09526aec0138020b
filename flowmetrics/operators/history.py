"""Tickets as they stood at any past time, rebuilt from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.durations import day_index, elapsed_tenths_of_hour
from flowmetrics.functions.labels import canonical_status
from flowmetrics.functions.rounding import tenths_to_double
from flowmetrics.operators.changelog import STATUS_ORDER, status_rows
from flowmetrics.operators.ordering import sequence_by_key
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

#: Column of the record -> field of the log that sets it.
TRACKED_FIELDS = {"status": "status", "assignee_id": "assignee", "priority": "priority",
                  "story_points": "Story Points", "sprint": "Sprint"}


def ticket_state_history(changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """One row per ticket and time at which a tracked field changed, with the record's
    values from then on and the time until which they held (null on the last row).

    Changes at one instant are merged first, the greatest change number winning. The
    values are then carried forward within each ticket's day, on top of what the days
    before left, so a ticket that changes all year is not ordered in one task.
    """
    fields = list(TRACKED_FIELDS)
    value = F.when(F.col("field") == TRACKED_FIELDS["status"], canonical_status(F.col("to_status"), wf)).otherwise(
        F.col("to_status"))
    # a struct, so that a change to null differs from no change
    change = F.struct("change_id", value.alias("value"))
    instants = (
        changelog.where(F.col("field").isin(*TRACKED_FIELDS.values()))
        .groupBy("issue_key", "changed_at")
        .agg(*[F.max(F.when(F.col("field") == source, change)).alias(c) for c, source in TRACKED_FIELDS.items()])
        .withColumn("_day", day_index(F.col("changed_at")))
    )
    by_day = Window.partitionBy("issue_key").orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("issue_key", "_day").agg(
        F.min("changed_at").alias("_first"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("changed_at"))).alias(c) for c in fields],
    ).select("issue_key", "_day", F.lead("_first").over(by_day).alias("_next"),
             *[F.last(c, ignorenulls=True).over(earlier).alias(f"_{c}") for c in fields])
    within = Window.partitionBy("issue_key", "_day").orderBy("changed_at")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    return instants.join(days, ["issue_key", "_day"]).select(
        "issue_key", F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(within), "_next").alias("valid_until"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), f"_{c}")["value"].alias(c) for c in fields])


def status_steps(changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Every status move with the ticket's next status and the hours until then.

    Meant for bulk-imported history, where many moves share one instant and only the
    change number orders them: all but the last of them take no time.
    """
    seq = sequence_by_key(
        status_rows(changelog, wf), "issue_key", STATUS_ORDER, hot_key_rows=wf.hot_key_rows,
        rows_per_split=wf.rows_per_split, step_col=None, next_values={"next_status": "to_status"})
    return seq.select(
        "issue_key", "change_id", F.col("to_status_canon").alias("status"),
        canonical_status(F.col("next_status"), wf).alias("next_status"),
        tenths_to_double(elapsed_tenths_of_hour(F.col("changed_at"), F.col("next_ts"))).alias("hours_in_status"))
