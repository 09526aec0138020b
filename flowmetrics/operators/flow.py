"""Flow health beyond cycle time: reopened work, waiting share, aging work in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.durations import day_index, elapsed_tenths_of_hour
from flowmetrics.functions.rounding import percent_tenths, tenths_to_double
from flowmetrics.operators.changelog import status_rows
from flowmetrics.operators.milestones import milestone_columns
from flowmetrics.operators.tickets import latest_squads, ticket_facts_with_milestones
from flowmetrics.operators.visits import sequenced_status_rows
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def reopen_rate(issues: DataFrame, changelog: DataFrame, projects: DataFrame,
                wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: completed tickets, how many moved from Done back to Staging or
    review afterwards, and that share of completed tickets.

    The reopen flag is one more column of the milestone aggregate, so the log
    is still scanned and shuffled once.
    """
    reopened = F.max(
        F.when((F.col("from_status_canon") == wf.done_status)
               & F.col("to_status_canon").isin(wf.start_status, wf.review_status), 1).otherwise(0)
    ).alias("is_reopened")
    ms = status_rows(changelog, wf).groupBy("issue_key").agg(*milestone_columns(wf), reopened)
    facts = ticket_facts_with_milestones(issues, ms, projects, extra=("is_reopened",))
    return (
        facts.where(F.col("cycle_time_hours").isNotNull())
        .groupBy("squad")
        .agg(F.count(F.lit(1)).alias("completed"), F.sum("is_reopened").cast("long").alias("reopened"))
        .select("squad", "completed", "reopened",
                tenths_to_double(percent_tenths(F.col("reopened"), F.col("completed"))).alias("reopen_pct"))
    )


def flow_efficiency(visits: DataFrame, issues: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: closed hours worked (in the start status) against closed hours
    waiting (review and blocked), and the worked share of the two.

    Visits are summed per ticket first, so a long-lived ticket meets the
    ticket table as one row.
    """
    active = F.when(F.col("status") == wf.start_status, F.col("tenths")).otherwise(0)
    waiting = F.when(F.col("status").isin(*wf.waiting_statuses), F.col("tenths")).otherwise(0)
    per_ticket = visits.groupBy("issue_key").agg(F.sum(active).alias("_a"), F.sum(waiting).alias("_w"))
    per_squad = (
        per_ticket.join(latest_squads(issues), "issue_key", "left")
        .groupBy("squad")
        .agg(F.sum("_a").cast("long").alias("_a"), F.sum("_w").cast("long").alias("_w"))
    )
    return per_squad.select(
        "squad",
        tenths_to_double(F.col("_a")).alias("active_hours"),
        tenths_to_double(F.col("_w")).alias("waiting_hours"),
        tenths_to_double(percent_tenths(F.col("_a"), F.col("_a") + F.col("_w"))).alias("flow_efficiency_pct"),
    )


def aging_wip(issues: DataFrame, changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Tickets still in progress at the end of the log, oldest first by start.

    A ticket is in progress when its last status move (in the per-ticket
    order) is neither Done nor Dismissed. ``age_hours`` runs from its first
    Staging to ``as_of``, the latest status move in the whole log; NULL when it
    never started. The last move is a ``max_by`` in the milestone aggregate, so
    no window is needed.
    """
    rows = status_rows(changelog, wf)
    order = F.struct("changed_at", "change_id", "from_status", "to_status")
    per_key = rows.groupBy("issue_key").agg(
        F.min(F.when(F.col("to_status_canon") == wf.start_status, F.col("changed_at"))).alias("started_at"),
        F.max_by("to_status_canon", order).alias("status"),
    )
    as_of = rows.agg(F.max("changed_at")).scalar()
    open_work = per_key.where(
        F.col("status").isNull() | ~F.col("status").isin(wf.done_status, wf.dismissed_status)
    )
    return open_work.join(latest_squads(issues), "issue_key", "left").select(
        "issue_key",
        "squad",
        "status",
        "started_at",
        as_of.alias("as_of"),
        tenths_to_double(elapsed_tenths_of_hour(F.col("started_at"), as_of)).alias("age_hours"),
    ).orderBy(F.asc_nulls_last("started_at"), "issue_key")


def cumulative_flow(issues: DataFrame, changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Tickets in each canonical status per squad at the end of every UTC day,
    from the day of the log's first status move to the day of its last: the
    data of a cumulative flow diagram.

    A ticket is in a status at the end of a day when its last status move
    before midnight entered that status. Each visit becomes +1 on the day it
    starts and -1 on the day it ends, summed per ticket first (a long-lived
    ticket yields a few rows per day at most), then per squad and status. A
    running sum per (squad, status) gives the count on each day with a change,
    and each count is spread over the days until the next change. Work grows
    with the visits, not with tickets times days, and each window partition
    holds at most one row per day.
    """
    seq = sequenced_status_rows(changelog, wf)
    edges = F.array(F.struct(day_index(F.col("changed_at")).alias("day"), F.lit(1).alias("delta")),
                    F.struct(day_index(F.col("next_ts")).alias("day"), F.lit(-1).alias("delta")))
    per_ticket = (
        seq.select("issue_key", F.col("to_status_canon").alias("status"), F.explode(edges).alias("_edge"))
        .where("_edge.day IS NOT NULL")
        .groupBy("issue_key", "status", F.col("_edge.day").alias("day")).agg(F.sum("_edge.delta").alias("delta"))
    )
    deltas = (
        per_ticket.join(latest_squads(issues), "issue_key", "left")
        .groupBy("squad", "status", "day")
        .agg(F.sum("delta").cast("long").alias("delta"))
    )
    days = day_index(F.col("changed_at"))
    bounds = status_rows(changelog, wf).agg(F.struct(F.min(days).alias("lo"), F.max(days).alias("hi"))).scalar()
    pair = Window.partitionBy("squad", "status").orderBy("day")
    counted = (
        deltas.withColumn("tickets", F.sum("delta").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.lead("day").over(pair))
        .withColumn("_first", F.row_number().over(pair) == 1)
    )
    # A count holds from its day until the pair's next change (or the last day);
    # the pair's first row also covers the days before it, at zero.
    start = F.when(F.col("_first"), bounds["lo"]).otherwise(F.col("day"))
    end = F.coalesce(F.col("_next") - 1, bounds["hi"])
    return counted.select(
        "squad", "status", "day", "tickets", F.explode(F.sequence(start, end)).alias("_d")
    ).select(
        F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
        "squad",
        "status",
        F.when(F.col("_d") < F.col("day"), F.lit(0)).otherwise(F.col("tickets")).cast("long").alias("tickets"),
    )
