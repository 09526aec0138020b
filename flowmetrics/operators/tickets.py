"""Ticket-level model: latest snapshots, project priority, the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.durations import elapsed_tenths_of_hour
from flowmetrics.functions.labels import key_prefix
from flowmetrics.operators.dimensions import broadcast_dimension
from flowmetrics.functions.rounding import tenths_to_double
from flowmetrics.operators.milestones import cycle_tenths, milestones
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

FACT_COLUMNS = (
    "issue_key",
    "squad",
    "sprint",
    "issue_type",
    "assignee_id",
    "cycle_time_hours",
    "is_rework",
    "is_priority",
)


def dedup_latest_issues(issues: DataFrame) -> DataFrame:
    """One issues row per key: the snapshot updated last.

    ``max_by`` in a grouped aggregate keeps one candidate per key per input
    partition before the shuffle; rows tied on key and ``updated`` are copies.
    """
    cols = issues.columns
    return (
        issues.groupBy("issue_key")
        .agg(F.max_by(F.struct(*cols), F.col("updated")).alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def latest_squads(issues: DataFrame) -> DataFrame:
    """issue_key and squad of every ticket's latest snapshot."""
    return issues.groupBy("issue_key").agg(F.max_by("squad", "updated").alias("squad"))


def with_project_key(issues: DataFrame) -> DataFrame:
    """Adds ``project_key``: the ticket key's prefix."""
    return issues.withColumn("project_key", key_prefix(F.col("issue_key")))


def project_flags(projects: DataFrame) -> DataFrame:
    """project_key and is_priority of every project row (a key may repeat),
    broadcast when the table is small (checked)."""
    return broadcast_dimension(projects.select("project_key", "is_priority"))


def issue_priority(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Each issues row's project key and the matching projects' priority flag.

    Case-sensitive match; no match keeps the row with NULL, a key held by two
    projects gives two rows. The project side is broadcast after a size check,
    since a few project keys carry most tickets.
    """
    return (
        with_project_key(issues.select("issue_key"))
        .join(project_flags(projects), "project_key", "left")
        .select("issue_key", "project_key", "is_priority")
    )


def ticket_facts_with_milestones(issues: DataFrame, ms: DataFrame, projects: DataFrame,
                                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows plus ``done_at`` and ``cycle_tenths`` for reports that need them,
    and any ``extra`` milestone columns.

    ``ms`` is the milestone aggregate (one row per key with status history). It
    comes out of its aggregate hash-partitioned by issue_key, so the join to
    issues shuffles only the issues side.
    """
    ms = cycle_tenths(ms).select(
        "issue_key", "done_at", F.when(F.col("done_at").isNotNull(), F.col("cycle_tenths")).alias("cycle_tenths"),
        "is_rework", *extra,
    )
    base = with_project_key(issues.select("issue_key", "squad", "sprint", "issue_type", "assignee_id"))
    return (
        base.join(project_flags(projects), "project_key", "left")
        .join(ms, "issue_key", "left")
        .select(
            "issue_key",
            "squad",
            "sprint",
            "issue_type",
            "assignee_id",
            tenths_to_double(F.col("cycle_tenths")).alias("cycle_time_hours"),
            F.coalesce(F.col("is_rework"), F.lit(0)).cast("int").alias("is_rework"),
            "is_priority",
            "done_at",
            "cycle_tenths",
            *extra,
        )
    )


def ticket_facts(issues: DataFrame, changelog: DataFrame, projects: DataFrame,
                 workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """One row per issues row (and per matching project): squad, sprint, type,
    assignee, cycle time, rework flag and the project's priority flag.

    Cycle time and rework come from one fused aggregate over the log. Keys of
    the log that are missing from issues give no row.
    """
    facts = ticket_facts_with_milestones(issues, milestones(changelog, workflow), projects)
    return facts.select(*FACT_COLUMNS)


def resolve_assignees(facts: DataFrame, people: DataFrame) -> DataFrame:
    """Fact rows with ``assignee_name``; unknown or NULL ids keep their row.

    ``people`` has one row per id, so the left join never repeats a fact. It
    is broadcast when its size check allows; otherwise the join is a
    sort-merge join whose hot keys (a service account, the NULL id) adaptive
    execution splits.
    """
    names = broadcast_dimension(people.select("assignee_id", F.col("display_name").alias("assignee_name")))
    return facts.join(names, "assignee_id", "left").select(*facts.columns, "assignee_name")


def lead_time(issues: DataFrame, changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Created-to-resolved lead time beside cycle time, and the queue time between.

    All three are exact one-decimal values computed in tenths of an hour.
    """
    ms = cycle_tenths(milestones(changelog, workflow).where(F.col("done_at").isNotNull()))
    lead = elapsed_tenths_of_hour(F.col("created"), F.col("resolved"))
    return (
        issues.select("issue_key", "created", "resolved")
        .join(ms.select("issue_key", "cycle_tenths"), "issue_key", "left")
        .select(
            "issue_key",
            "created",
            "resolved",
            tenths_to_double(lead).alias("lead_time_hours"),
            tenths_to_double(F.col("cycle_tenths")).alias("cycle_time_hours"),
            tenths_to_double(lead - F.col("cycle_tenths")).alias("queue_hours"),
        )
    )
