"""Dashboard reports over the fact table, the visits and the incident desk.

Every mean and percentage is computed from integer sums of tenths and rounded
once, halves away from zero, so results do not depend on partitioning or
summation order. Grouping keys are stored values: a NULL or a trailing-space
variant is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.durations import MICROS_PER_DAY, day_index, elapsed_micros
from flowmetrics.functions.rounding import (
    mean_tenths,
    percent_tenths,
    tenths_to_double,
    to_tenths,
)
from flowmetrics.operators.dimensions import broadcast_dimension

PRIORITY_BUCKET = "Priority projects"
OTHER_BUCKET = "Non-priority"


# ---------------------------------------------------------------------------
# Delivery aggregates over ticket facts

def _delivery_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("tickets"),
        F.count("cycle_time_hours").alias("completed"),
        F.sum(to_tenths(F.col("cycle_time_hours"))).alias("_cycle_sum"),
        F.sum("is_rework").cast("long").alias("_rework_sum"),
    ]


def _avg_cycle() -> Column:
    return tenths_to_double(mean_tenths(F.col("_cycle_sum"), F.col("completed"))).alias("avg_cycle_hours")


def _rework_pct() -> Column:
    return tenths_to_double(percent_tenths(F.col("_rework_sum"), F.col("tickets"))).alias("rework_pct")


def delivery_summary(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: tickets, completed, avg_cycle_hours, rework_pct (of all tickets)."""
    return facts.groupBy(*by).agg(*_delivery_aggs()).select(
        *by, "tickets", _avg_cycle(), "completed", _rework_pct()
    )


def delivery_sums(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the whole-number parts of the delivery summary: tickets,
    completed, cycle_tenths_sum and rework_sum (0 when nothing to add).

    Sums of sums give the sums of the union, so these can be kept up to date
    by adding the change of the tickets that moved.
    """
    return facts.groupBy(*by).agg(*_delivery_aggs()).select(
        *by, "tickets", "completed",
        F.coalesce(F.col("_cycle_sum"), F.lit(0)).cast("long").alias("cycle_tenths_sum"),
        F.coalesce(F.col("_rework_sum"), F.lit(0)).cast("long").alias("rework_sum"),
    )


def _slowest_first(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc_nulls_last("avg_cycle_hours"), F.asc("squad"))


def squad_summary(facts: DataFrame) -> DataFrame:
    """Per squad: tickets, mean cycle time of completed tickets, completed count
    and rework as a share of all tickets; slowest first."""
    return _slowest_first(delivery_summary(facts, ["squad"]))


def squad_summary_from_sums(sums: DataFrame) -> DataFrame:
    """The squad summary from per-squad ``delivery_sums``."""
    return _slowest_first(sums.select(
        "squad", "tickets",
        tenths_to_double(mean_tenths(F.col("cycle_tenths_sum"), F.col("completed"))).alias("avg_cycle_hours"),
        "completed",
        tenths_to_double(percent_tenths(F.col("rework_sum"), F.col("tickets"))).alias("rework_pct"),
    ))


def squad_summary_priority(facts: DataFrame) -> DataFrame:
    """The squad summary over tickets of priority projects only."""
    return squad_summary(facts.where(F.col("is_priority") == "Yes"))


def kpi_summary(facts: DataFrame, priority_only: bool = False) -> DataFrame:
    """Headline tiles: tickets, completed, avg_cycle_hours, rework_pct in one row."""
    rows = facts.where(F.col("is_priority") == "Yes") if priority_only else facts
    return rows.agg(*_delivery_aggs()).select("tickets", "completed", _avg_cycle(), _rework_pct())


def sprint_throughput(facts: DataFrame) -> DataFrame:
    """Completed tickets and rework rate per planned sprint label and squad."""
    return facts.groupBy("sprint", "squad").agg(*_delivery_aggs()).select(
        "sprint", "squad", "completed", _rework_pct()
    )


def priority_comparison(facts: DataFrame) -> DataFrame:
    """Mean cycle time of completed priority-project tickets against the rest."""
    bucket = F.when(F.col("is_priority") == "Yes", F.lit(PRIORITY_BUCKET)).otherwise(F.lit(OTHER_BUCKET))
    return (
        facts.where(F.col("cycle_time_hours").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(*_delivery_aggs())
        .select("bucket", "tickets", _avg_cycle())
        .orderBy("avg_cycle_hours", "bucket")
    )


def assignee_summary(facts: DataFrame, people: DataFrame) -> DataFrame:
    """Per assignee id with its display name: tickets, completed, mean cycle time.

    Facts are aggregated per id before the names are joined, so a busy
    service account or the NULL id never meets the people table as a skewed
    join key: the join sees one row per id.
    """
    names = people.select("assignee_id", F.col("display_name").alias("assignee_name"))
    per_id = facts.groupBy("assignee_id").agg(*_delivery_aggs())
    return per_id.join(names, "assignee_id", "left").select(
        "assignee_id", "assignee_name", "tickets", "completed", _avg_cycle()
    )


def sprint_velocity(issues: DataFrame, cycle: DataFrame) -> DataFrame:
    """Story points of completed tickets per sprint and squad.

    ``cycle`` is the cycle-time table (one row per key). Unpointed tickets are
    skipped, never counted as zero.
    """
    done = cycle.where(F.col("cycle_time_hours").isNotNull()).select("issue_key")
    return (
        issues.join(done, "issue_key", "left_semi")
        .groupBy("sprint", "squad")
        .agg(F.sum("story_points").cast("long").alias("points"),
             F.count("story_points").alias("pointed_tickets"))
        .select(
            "sprint",
            "squad",
            "points",
            "pointed_tickets",
            tenths_to_double(mean_tenths(F.col("points") * 10, F.col("pointed_tickets"))).alias("avg_points"),
        )
    )


def weekly_throughput(throughput: DataFrame, sprints: DataFrame) -> DataFrame:
    """Completed tickets per sprint and squad as a per-week rate of the sprint length."""
    lengths = sprints.select(
        "sprint",
        (elapsed_micros(F.col("start"), F.col("end")).cast("double") / F.lit(float(MICROS_PER_DAY))
         / F.lit(7.0)).alias("weeks"),
    )
    return throughput.join(lengths, "sprint", "left").select(
        "sprint",
        "squad",
        "completed",
        "weeks",
        F.when(F.col("weeks") > 0, F.col("completed").cast("double") / F.col("weeks")).alias("per_week"),
    )


# ---------------------------------------------------------------------------
# Trends over sprints

def _trend_rows(throughput: DataFrame, sprints: DataFrame) -> DataFrame:
    w = Window.partitionBy("squad").orderBy("_start", "sprint")
    t = to_tenths(F.col("rework_pct"))
    return (
        throughput.join(sprints.select("sprint", F.col("start").alias("_start")), "sprint", "inner")
        .withColumn("prev_sprint", F.lag("sprint").over(w))
        .withColumn("prev_completed", F.lag("completed").over(w))
        .withColumn("_prev_t", F.lag(t).over(w))
        .select(
            "sprint",
            "squad",
            "completed",
            "rework_pct",
            "prev_sprint",
            "prev_completed",
            tenths_to_double(F.col("_prev_t")).alias("prev_rework_pct"),
            (F.col("completed") - F.col("prev_completed")).alias("completed_delta"),
            tenths_to_double(t - F.col("_prev_t")).alias("rework_pct_delta"),
            "_start",
        )
    )


def throughput_trend(throughput: DataFrame, sprints: DataFrame) -> DataFrame:
    """Sprint-over-sprint change in completed tickets and rework rate per squad.

    Sprints are ordered by start date (labels sort wrongly as text); a sprint
    without a row for the squad is skipped, not taken as zero. Each squad has
    one row per sprint at most, so the per-squad window is small.
    """
    return _trend_rows(throughput, sprints).drop("_start")


def surges_with_previous(throughput: DataFrame, sprints: DataFrame) -> DataFrame:
    """The whole trend row of each squad's sprint with the largest rise in completed tickets."""
    w = Window.partitionBy("squad").orderBy(F.desc("completed_delta"), F.asc("_start"))
    return (
        _trend_rows(throughput, sprints)
        .where(F.col("completed_delta") > 0)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_start")
    )


def surge_sprints(throughput: DataFrame, sprints: DataFrame) -> DataFrame:
    """Per squad, the sprint with the largest rise in completed tickets."""
    return surges_with_previous(throughput, sprints).select(
        "squad", "sprint", "completed", "completed_delta", "rework_pct", "rework_pct_delta")


def throughput_by_completion_sprint(facts_with_done: DataFrame, sprints: DataFrame) -> DataFrame:
    """Completed tickets per squad, counted in the sprint in which they first reached Done.

    The range condition ``start <= done_at < end`` is answered with an
    equi-join on UTC day buckets (each sprint is expanded to the days it
    touches) followed by the exact filter, so no nested-loop join is needed.
    Many tickets finish on the same day, so the sprint days are broadcast
    (after a size check) rather than shuffled on the day.
    """
    days = sprints.select(
        F.col("sprint").alias("done_sprint"),
        "start",
        "end",
        F.explode(
            F.sequence(day_index(F.col("start")),
                       day_index(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))
        ).alias("_day"),
    ).where(F.col("end") > F.col("start"))
    days = broadcast_dimension(days)
    done = facts_with_done.where(F.col("cycle_time_hours").isNotNull()).withColumn(
        "_day", day_index(F.col("done_at"))
    )
    placed = done.join(
        days,
        (done["_day"] == days["_day"]) & (days["start"] <= done["done_at"]) & (days["end"] > done["done_at"]),
        "left",
    )
    return placed.groupBy("done_sprint", "squad").agg(F.count(F.lit(1)).alias("completed"))


# ---------------------------------------------------------------------------
# Quantiles

def cycle_time_percentiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p85 and p95 cycle time per squad (completed tickets).

    ``percentile_approx`` keeps a bounded sketch per group, so a large squad
    never has to be sorted in one task.
    """
    pct = F.percentile_approx("cycle_time_hours", [0.5, 0.85, 0.95], accuracy)
    return (
        facts.where(F.col("cycle_time_hours").isNotNull())
        .groupBy("squad")
        .agg(F.count(F.lit(1)).alias("completed"), pct.alias("_p"))
        .select("squad", "completed", F.col("_p")[0].alias("p50_hours"),
                F.col("_p")[1].alias("p85_hours"), F.col("_p")[2].alias("p95_hours"))
    )


def status_time_percentiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 length of closed visits per status."""
    hours = tenths_to_double(F.col("tenths"))
    pct = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        visits.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
        .select("status", "n", F.col("_p")[0].alias("p50_hours"), F.col("_p")[1].alias("p90_hours"))
    )


# ---------------------------------------------------------------------------
# Bottlenecks

def _visit_stats(visits: DataFrame, by: Sequence[str]) -> DataFrame:
    return visits.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum("tenths").alias("_sum"))


def status_bottleneck(visits: DataFrame) -> DataFrame:
    """Mean hours per closed visit to each status and the number of visits,
    longest first. ``visits`` has issue_key, status and non-null tenths."""
    return (
        _visit_stats(visits, ["status"])
        .select("status", tenths_to_double(mean_tenths(F.col("_sum"), F.col("n"))).alias("avg_hours_in_status"), "n")
        .orderBy(F.desc("avg_hours_in_status"), F.asc("status"))
    )


def bottleneck_share(visits: DataFrame) -> DataFrame:
    """Each status's share of delay, by mean visit length and by total hours.

    The totals over all statuses come from a window over the per-status
    aggregate, which holds one row per status label, so the visits are
    computed and shuffled once.
    """
    stats = _visit_stats(visits, ["status"]).withColumn("_avg", mean_tenths(F.col("_sum"), F.col("n")))
    every_status = Window.partitionBy()
    return stats.select(
        "status",
        tenths_to_double(F.col("_avg")).alias("avg_hours_in_status"),
        "n",
        tenths_to_double(percent_tenths(F.col("_avg"), F.sum("_avg").over(every_status))).alias("share_of_mean_pct"),
        tenths_to_double(percent_tenths(F.col("_sum"), F.sum("_sum").over(every_status))).alias("share_of_total_pct"),
    )


def status_bottleneck_by_squad(visits: DataFrame, issues: DataFrame) -> DataFrame:
    """Mean hours per closed visit per squad and status.

    Visits are first summed per ticket and status, so a ticket with a very
    long history reaches the join as a handful of rows; each ticket takes the
    squad of its latest snapshot.
    """
    per_ticket = visits.groupBy("issue_key", "status").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("tenths").alias("_t")
    )
    squads = issues.groupBy("issue_key").agg(F.max_by("squad", "updated").alias("squad"))
    return (
        per_ticket.join(squads, "issue_key", "left")
        .groupBy("squad", "status")
        .agg(F.sum("_n").alias("n"), F.sum("_t").alias("_sum"))
        .select("squad", "status",
                tenths_to_double(mean_tenths(F.col("_sum"), F.col("n"))).alias("avg_hours_in_status"), "n")
    )


# ---------------------------------------------------------------------------
# Incidents and quality

def incident_counts(incidents: DataFrame, projects: DataFrame) -> DataFrame:
    """Incidents per stored (sprint, project_key), with the project's name.

    Counted before the join; the incident's own key is kept when no project
    has it, and a key held by two projects gives one row per project.
    """
    counts = incidents.groupBy("sprint", "project_key").agg(F.count(F.lit(1)).alias("incidents"))
    names = projects.select("project_key", "project_name")
    return counts.join(names, "project_key", "left").select("sprint", "project_name", "project_key", "incidents")


def squad_project_match(issues: DataFrame, projects: DataFrame, prefix_len: int = 4) -> DataFrame:
    """Link each squad to every project whose name contains the squad's first
    ``prefix_len`` characters, ignoring case; wildcards are literal.

    "Name contains pattern" is turned into an equi-join: each project name is
    expanded to its distinct substrings of length 0 to ``prefix_len``, the start of
    the lower-cased squad prefix must equal one of them, and the name must contain
    all of it (lower-casing can lengthen a prefix). That is exact, and scales as a
    hash join instead of a nested loop over squads and projects.
    """
    squads = issues.select("squad").where(F.col("squad").isNotNull()).distinct()
    pattern = F.lower(F.substring(F.col("squad"), 1, prefix_len))
    grams = F.expr(
        "array_distinct(flatten(transform(sequence(0, {n}), k -> CASE "
        "WHEN k = 0 THEN array('') "
        "WHEN char_length(_name) >= k THEN "
        "transform(sequence(1, char_length(_name) - k + 1), i -> substring(_name, i, k)) "
        "ELSE cast(array() AS array<string>) END)))".format(n=prefix_len)
    )
    project_grams = (
        projects.select("project_id", "project_key", F.lower(F.col("project_name")).alias("_name"))
        .select("project_key", "_name", F.explode(grams).alias("_gram"))
    )
    squads = squads.withColumn("_pattern", pattern).withColumn("_start", F.substring("_pattern", 1, prefix_len))
    contains = (F.col("_start") == F.col("_gram")) & F.col("_name").contains(F.col("_pattern"))
    return squads.join(project_grams, contains, "left").select("squad", "project_key")


def _with_incidents(rows: DataFrame, incidents: DataFrame, key_col: str) -> DataFrame:
    counts = incidents.groupBy("sprint", "project_key").agg(F.count(F.lit(1)).alias("_inc"))
    joined = rows.join(
        counts,
        (rows["sprint"] == counts["sprint"]) & (rows[key_col] == counts["project_key"]),
        "left",
    )
    return joined.select(
        rows["sprint"], rows["squad"], rows["completed"], rows["rework_pct"],
        F.coalesce(F.col("_inc"), F.lit(0)).alias("post_release_incidents"),
    )


def sprint_quality(throughput: DataFrame, matches: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per sprint and squad: completed, rework rate and incidents raised against
    the squad's matched projects in that sprint; one row per matched project.

    Incidents are counted per (sprint, project) before joining, so the join
    sees aggregates, never raw incident rows.
    """
    linked = throughput.join(matches, "squad", "left")
    return _with_incidents(linked, incidents, "project_key").orderBy("sprint", "squad")


def sprint_quality_by_home_project(throughput: DataFrame, squads: DataFrame, incidents: DataFrame) -> DataFrame:
    """Sprint quality with each squad tied to its home project from the roster."""
    linked = throughput.join(squads.select("squad", "home_project_key"), "squad", "left")
    return _with_incidents(linked, incidents, "home_project_key").orderBy("sprint", "squad")
