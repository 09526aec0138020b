"""How work is shared out: who carries the reviews, and whether priority work is faster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.durations import elapsed_tenths_of_hour
from flowmetrics.functions.labels import canonical_status
from flowmetrics.functions.rounding import mean_tenths, percent_tenths, tenths_to_double
from flowmetrics.operators.ordering import sequence_by_key
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def reviewer_load(changelog: DataFrame, people: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per person who ended reviews: how many, how many of them went back to work, the
    mean hours they had waited, and the share of all reviews.

    The reviewer is whoever made the ticket's next status move. Reviews are counted per
    person before names are joined.
    """
    moves = changelog.where(F.col("field") == wf.status_field).select(
        "issue_key", "changed_at", "change_id", "author_id", "to_status").dropDuplicates(["change_id"])
    seq = sequence_by_key(moves, "issue_key", ("changed_at", "change_id", "author_id", "to_status"),
                          hot_key_rows=wf.hot_key_rows, rows_per_split=wf.rows_per_split, step_col=None,
                          next_values={"reviewer": "author_id", "next_status": "to_status"})
    ended = seq.where((canonical_status(F.col("to_status"), wf) == wf.review_status) & F.col("next_ts").isNotNull())
    load = ended.groupBy(F.col("reviewer").alias("author_id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(canonical_status(F.col("next_status"), wf) == wf.start_status).alias("sent_back"),
        F.sum(elapsed_tenths_of_hour(F.col("changed_at"), F.col("next_ts"))).alias("_waited"))
    names = people.select(F.col("assignee_id").alias("author_id"), "display_name")
    return load.join(names, "author_id", "left").select(
        "author_id", "display_name", "reviews", "sent_back",
        tenths_to_double(mean_tenths(F.col("_waited"), F.col("reviews"))).alias("avg_wait_hours"),
        tenths_to_double(percent_tenths(F.col("reviews"), load.agg(F.sum("reviews")).scalar())).alias("share_pct"))


def priority_gap(facts: DataFrame) -> DataFrame:
    """One row: by how many hours priority tickets are finished faster than others, how
    much of that remains within the same squads, and how much only comes from faster
    squads having more of them. Squads without finished tickets of both kinds are left out.
    """
    priority = F.coalesce(F.col("is_priority") == "Yes", F.lit(False))
    hours = lambda kind: F.sum(F.when(kind, F.round(F.col("cycle_time_hours") * 10).cast("long")))
    squads = facts.where("cycle_time_hours IS NOT NULL").groupBy("squad").agg(
        F.count_if(priority).alias("first"), F.count_if(~priority).alias("rest"),
        hours(priority).alias("first_tenths"), hours(~priority).alias("rest_tenths")).where("first > 0 AND rest > 0")
    within = (F.col("rest_tenths") / F.col("rest") - F.col("first_tenths") / F.col("first")) * F.col("first")
    total = squads.agg(
        F.count(F.lit(1)).alias("squads"), F.coalesce(F.sum("first"), F.lit(0)).alias("priority_tickets"),
        F.coalesce(F.sum("rest"), F.lit(0)).alias("other_tickets"),
        ((F.sum("rest_tenths") / F.sum("rest") - F.sum("first_tenths") / F.sum("first")) / 10).alias("gap_hours"),
        (F.sum(within) / F.sum("first") / 10).alias("same_squad_gap_hours"))
    return total.withColumn("squad_mix_hours", F.col("gap_hours") - F.col("same_squad_gap_hours"))
