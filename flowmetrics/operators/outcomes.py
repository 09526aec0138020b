"""What delivery led to: reviews over target, incidents after releases and surges,
the fate of a sprint's tickets, and the squads' scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.durations import MICROS_PER_DAY, day_index
from flowmetrics.functions.labels import key_prefix
from flowmetrics.functions.rounding import mean_tenths, percent_tenths, tenths_to_double
from flowmetrics.operators.changelog import STATUS_ORDER, status_rows
from flowmetrics.operators.dimensions import broadcast_dimension
from flowmetrics.operators.milestones import milestone_columns, milestones
from flowmetrics.operators.reports import squad_project_match, surges_with_previous
from flowmetrics.operators.tickets import latest_squads, ticket_facts_with_milestones
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def review_turnaround(visits: DataFrame, issues: DataFrame, target_hours: int = 24,
                      wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: finished reviews, how many took longer than the target, and that
    share; worst first. ``visits`` are closed visits; exactly the target is within it."""
    per_ticket = visits.where(F.col("status") == wf.review_status).groupBy("issue_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("tenths") > 10 * target_hours).alias("_over"))
    return (
        per_ticket.join(latest_squads(issues), "issue_key", "left")
        .groupBy("squad")
        .agg(F.sum("_n").alias("reviews"), F.sum("_over").alias("over_target"))
        .withColumn("over_target_pct", tenths_to_double(percent_tenths(F.col("over_target"), F.col("reviews"))))
        .orderBy(F.desc("over_target_pct"), F.asc("squad"))
    )


def surge_incidents(throughput: DataFrame, sprints: DataFrame, issues: DataFrame, projects: DataFrame,
                    incidents: DataFrame) -> DataFrame:
    """Each squad's surge sprint with the change in incidents, against the sprint
    before, beside the change in rework.

    Incidents are those of the projects whose name matches the squad; each counts
    once per squad. They are counted per sprint and project before any join.
    """
    counts = incidents.groupBy("sprint", "project_key").agg(F.count(F.lit(1)).alias("_n"))
    per_squad = (
        squad_project_match(issues, projects).distinct().join(counts, "project_key")
        .groupBy("squad", "sprint").agg(F.sum("_n").alias("_n"))
    )
    now = per_squad.withColumnRenamed("_n", "_now")
    before = per_squad.select("squad", F.col("sprint").alias("prev_sprint"), F.col("_n").alias("_before"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        surges_with_previous(throughput, sprints)
        .join(now, ["squad", "sprint"], "left").join(before, ["squad", "prev_sprint"], "left")
        .select("squad", "sprint", "prev_sprint", "completed_delta", "rework_pct_delta",
                count("_now").alias("incidents"), (count("_now") - count("_before")).alias("incidents_delta"))
    )


def sprint_outcomes(issues: DataFrame, changelog: DataFrame, projects: DataFrame, sprints: DataFrame,
                    wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per planned sprint and squad: tickets completed, completed before the sprint's
    end (null for an unknown sprint), dismissed, and other.

    A ticket whose last status move is a dismissal is dismissed, whether or not it was
    done before. The last move is one more column of the milestone aggregate.
    """
    last = F.max_by("to_status_canon", F.struct(*STATUS_ORDER)).alias("last_status")
    ms = status_rows(changelog, wf).groupBy("issue_key").agg(*milestone_columns(wf), last)
    facts = ticket_facts_with_milestones(issues, ms, projects, extra=("last_status",))
    ends = broadcast_dimension(sprints.groupBy("sprint").agg(F.max("end").alias("_end"), F.lit(True).alias("_known")))
    dismissed = F.coalesce(F.col("last_status") == wf.dismissed_status, F.lit(False))
    completed = F.col("cycle_time_hours").isNotNull() & ~dismissed
    return (
        facts.join(ends, "sprint", "left").groupBy("sprint", "squad")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(completed).alias("completed"),
             F.count_if(completed & (F.col("done_at") < F.col("_end"))).alias("_in_time"),
             F.count_if(dismissed).alias("dismissed"), F.max("_known").alias("_known"))
        .select("sprint", "squad", "tickets", "completed", F.when(F.col("_known"), F.col("_in_time")).alias(
            "completed_in_time"), "dismissed", (F.col("tickets") - F.col("completed") - F.col("dismissed")).alias("other"))
    )


def incident_release_context(incidents: DataFrame, changelog: DataFrame, days: int = 14,
                             wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """For each incident, the tickets that its project finished in the ``days`` before:
    how many, how many of them reworked, and when the last one was done.

    Incidents and tickets are never paired. Both ends of an incident's span read a
    running count of the project's finished tickets, and the counts' difference is
    the answer. Running counts are kept per project and day, on top of the totals of
    the days before, so a busy project is spread over many tasks.
    """
    wanted = incidents.select("incident_id", "project_key", "opened_at").dropDuplicates(["incident_id"])
    done = milestones(changelog, wf).where(F.col("done_at").isNotNull()).select(
        key_prefix(F.col("issue_key")).alias("project_key"), F.col("done_at").alias("at"),
        F.lit(1).alias("n"), F.col("is_rework").alias("reworked"), F.col("done_at").alias("last"))
    start = F.timestamp_micros(F.unix_micros("opened_at") - days * MICROS_PER_DAY)
    ends = wanted.where("project_key IS NOT NULL AND opened_at IS NOT NULL").select(
        "project_key", "incident_id", F.explode(F.array(
            F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("sign")),
            F.struct(start.alias("at"), F.lit(-1).alias("sign")))).alias("x")).select(
        "project_key", "incident_id", "x.*")
    events = done.unionByName(ends, allowMissingColumns=True).withColumn("day", day_index(F.col("at")))

    earlier = Window.partitionBy("project_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = events.groupBy("project_key", "day").agg(
        F.sum("n").alias("n"), F.sum("reworked").alias("reworked"), F.max("last").alias("last"))
    totals = totals.select("project_key", "day", F.sum("n").over(earlier).alias("n0"),
                           F.sum("reworked").over(earlier).alias("reworked0"), F.max("last").over(earlier).alias("last0"))
    # tickets done at the very instant come before the incident
    so_far = (Window.partitionBy("project_key", "day").orderBy("at", F.col("incident_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    running = events.select(
        "project_key", "day", "incident_id", "sign", F.sum("n").over(so_far).alias("n"),
        F.sum("reworked").over(so_far).alias("reworked"), F.max("last").over(so_far).alias("last"),
    ).where("incident_id IS NOT NULL").join(totals, ["project_key", "day"])
    both = lambda c: F.sum(F.col("sign") * (F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}0", F.lit(0))))
    found = running.groupBy("incident_id").agg(
        both("n").alias("released"), both("reworked").alias("reworked"),
        F.max(F.when(F.col("sign") == 1, F.greatest("last", "last0"))).alias("last"))
    return wanted.join(found, "incident_id", "left").select(
        "incident_id", "project_key", "opened_at", F.coalesce("released", F.lit(0)).cast("long").alias("released"),
        F.coalesce("reworked", F.lit(0)).cast("long").alias("reworked"),
        F.when(F.col("released") > 0, F.col("last")).alias("last_done_at"))


def squad_scorecard(facts: DataFrame, visits: DataFrame, issues: DataFrame, incidents: DataFrame, squads: DataFrame,
                    wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Speed, volume, waiting, quality and priority work of every squad in the roster,
    with its ranks, and one row with a null squad for all other tickets.

    Squad names are compared without spaces around them. Every figure is summed per
    squad first, so the joins see one row per squad.
    """
    roster = squads.select(F.trim("squad").alias("squad"), "home_project_key").where("squad IS NOT NULL")
    names = roster.select("squad").distinct()
    known = broadcast_dimension(names.select(F.col("squad").alias("_known")))

    def named(rows: DataFrame) -> DataFrame:
        """``rows`` with the roster's name of their squad, or null."""
        return rows.join(known, F.trim(rows["squad"]) == F.col("_known"), "left").drop("squad").withColumnRenamed(
            "_known", "squad")

    delivery = named(facts).groupBy("squad").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("cycle_time_hours").alias("completed"),
        F.sum(F.round(F.col("cycle_time_hours") * 10).cast("long")).alias("_cycle"), F.sum("is_rework").alias("_rework"),
        F.count_if(F.col("is_priority") == "Yes").alias("_priority"))
    stays = lambda status, name: [F.sum(F.when(F.col("status") == status, F.col("tenths"))).alias(f"_{name}"),
                                  F.count_if(F.col("status") == status).alias(f"_{name}_n")]
    per_ticket = visits.groupBy("issue_key").agg(*stays(wf.start_status, "staging"), *stays(wf.review_status, "review"))
    waits = named(per_ticket.join(latest_squads(issues), "issue_key", "left")).groupBy("squad").agg(
        *[F.sum(c).alias(c) for c in ("_staging", "_staging_n", "_review", "_review_n")])
    raised = (
        incidents.groupBy("project_key").agg(F.count(F.lit(1)).alias("_n"))
        .join(roster.distinct(), F.col("project_key") == F.col("home_project_key"))
        .groupBy("squad").agg(F.sum("_n").alias("incidents"))
    )
    rows = names.unionByName(names.sparkSession.createDataFrame([(None,)], "squad string"))
    for part in (delivery, waits, raised):
        part = part.withColumnRenamed("squad", "_squad")
        rows = rows.join(part, F.col("squad").eqNullSafe(F.col("_squad")), "left").drop("_squad")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    share = lambda c: tenths_to_double(percent_tenths(F.col(c), F.col("tickets")))
    mean = lambda c, n: tenths_to_double(mean_tenths(F.col(c), F.col(n)))
    scored = rows.select(
        "squad", count("tickets"), count("completed"), mean("_cycle", "completed").alias("avg_cycle_hours"),
        share("_rework").alias("rework_pct"), share("_priority").alias("priority_pct"),
        mean("_staging", "_staging_n").alias("staging_hours"), mean("_review", "_review_n").alias("review_hours"),
        count("incidents"))
    # one row per squad of the roster
    fast = F.col("squad").isNotNull() & F.col("avg_cycle_hours").isNotNull()
    busy = F.col("squad").isNotNull()
    rank = lambda who, by: F.when(who, F.rank().over(Window.partitionBy(who).orderBy(by)).cast("long"))
    return scored.select(
        "squad", "tickets", "completed", "avg_cycle_hours", "rework_pct",
        rank(fast, F.asc("avg_cycle_hours")).alias("speed_rank"), rank(busy, F.desc("completed")).alias("volume_rank"),
        "priority_pct", "staging_hours", "review_hours", "incidents")
