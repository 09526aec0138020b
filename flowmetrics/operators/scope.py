"""What happened to a sprint's scope after it began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.dimensions import broadcast_dimension
from flowmetrics.operators.history import TRACKED_FIELDS
from flowmetrics.operators.ordering import sequence_by_key
from flowmetrics.operators.tickets import dedup_latest_issues
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def sprint_scope_change(issues: DataFrame, changelog: DataFrame, sprints: DataFrame,
                        wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per sprint and squad: tickets in it at its start, added and removed since, and in
    it at its end. A ticket that left and came back is neither added nor removed.

    Each ticket's planning is a chain of stays in sprints: in the first change's old
    sprint until then, and in the stored one without any change. Stays meet sprints on
    the sprint's name, so a ticket is compared with the sprints it was planned in only.
    """
    tickets = dedup_latest_issues(issues.select("issue_key", "squad", "created", "sprint", "updated"))
    changes = changelog.where(F.col("field") == TRACKED_FIELDS["sprint"]).select(
        "issue_key", "changed_at", "change_id", "from_status", "to_status")
    stays = sequence_by_key(changes, "issue_key", ("changed_at", "change_id"), hot_key_rows=wf.hot_key_rows,
                            rows_per_split=wf.rows_per_split, step_col=None)
    later = stays.select("issue_key", F.col("to_status").alias("sprint"), F.col("changed_at").alias("since"),
                         F.col("next_ts").alias("until"))
    first = changes.groupBy("issue_key").agg(
        F.min_by(F.struct("from_status", "changed_at"), F.struct("changed_at", "change_id")).alias("first"))
    before = tickets.select("issue_key", "sprint").join(first, "issue_key", "left").select(
        "issue_key", F.when(F.col("first").isNull(), F.col("sprint")).otherwise(F.col("first.from_status")).alias("sprint"),
        F.lit(None).cast("timestamp").alias("since"), F.col("first.changed_at").alias("until"))
    calendar = broadcast_dimension(sprints.select("sprint", "start", "end"))
    inside = lambda at: F.max((F.coalesce("since", at) <= F.col(at)) & (F.col("until").isNull() | (F.col(at) < F.col("until"))))
    planned = (
        before.unionByName(later).join(calendar, "sprint").groupBy("issue_key", "sprint", "start", "end")
        .agg(inside("start").alias("_start"), inside("end").alias("_end"))
        .join(tickets.select("issue_key", "squad", "created"), "issue_key")
        .select("sprint", "squad", (F.col("_start") & (F.col("created") <= F.col("start"))).alias("first"),
                (F.col("_end") & (F.col("created") <= F.col("end"))).alias("last"))
        .where("first OR last")
    )
    return planned.groupBy("sprint", "squad").agg(
        F.count_if("first").alias("at_start"), F.count_if(~F.col("first")).alias("added"),
        F.count_if(~F.col("last")).alias("removed"), F.count_if("last").alias("at_end"))
