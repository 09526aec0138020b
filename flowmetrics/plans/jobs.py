"""One job per report or model table, reading the landed tables under ``root``.

Each function takes ``(spark, root)`` where ``root`` is a folder holding
``<table>.parquet`` for the workflow tables, and returns a lazy DataFrame.
Jobs that write (extracts, incremental stores, streams) live in the sibling
modules and take an output folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators import changelog as cl
from flowmetrics.operators import (
    balance, checks, expectations, flow, forecast, history, linkage, milestones, outcomes, pace, reports, routes, scope,
    sessions, tickets, visits,
)
from flowmetrics.plans.folders import run_folder
from flowmetrics.sources.csv import read_csv, write_csv
from flowmetrics.sources.tables import Tables
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def _facts(t: Tables, wf: Workflow, issues: DataFrame | None = None) -> DataFrame:
    return tickets.ticket_facts(t.issues if issues is None else issues, t.changelog, t.projects, wf)


def _throughput(t: Tables, wf: Workflow) -> DataFrame:
    return reports.sprint_throughput(_facts(t, wf))


# Model tables -----------------------------------------------------------------

def canonical_changelog(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Status moves of the log with board labels mapped to canonical labels."""
    return cl.canonical_changelog(Tables(spark, root).changelog, wf)


def changelog_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The change log with re-delivered copies removed, one row per change number."""
    return cl.changelog_dedup(Tables(spark, root).changelog)


def status_label_profile(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Raw status labels with their canonical label and new/old value counts."""
    return cl.status_label_profile(Tables(spark, root).changelog, wf)


def cycle_time(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """First Staging to first Done, in hours, for every ticket that reached Done."""
    return milestones.cycle_time(Tables(spark, root).changelog, wf)


def cycle_time_hour_boundaries(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cycle time as whole UTC hour boundaries crossed."""
    return milestones.cycle_time_hour_boundaries(Tables(spark, root).changelog, wf)


def cycle_time_excluding_dismissed(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cycle time of tickets whose last status move is not a dismissal."""
    return milestones.cycle_time_excluding_dismissed(Tables(spark, root).changelog, wf)


def rework_flag(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """1 for tickets that went from review back to Staging, else 0."""
    return milestones.rework_flag(Tables(spark, root).changelog, wf)


def time_in_status(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Hours of each visit, credited to the status entered; open visits NULL."""
    return visits.time_in_status(Tables(spark, root).changelog, wf)


def time_in_status_hour_boundaries(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Visit lengths as whole UTC hour boundaries crossed."""
    return visits.time_in_status_hour_boundaries(Tables(spark, root).changelog, wf)


def ticket_timeline(spark: SparkSession, root: str, keys=None, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Step-by-step status trace of every ticket (or of ``keys``)."""
    return visits.ticket_timeline(Tables(spark, root).changelog, keys, wf)


def status_hours_per_ticket(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Closed visits and their summed hours per ticket and status."""
    return visits.status_hours_per_ticket(Tables(spark, root).changelog, wf)


def dedup_latest_issues(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot of every ticket."""
    return tickets.dedup_latest_issues(Tables(spark, root).issues)


def issue_priority(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket row's project key and the matching projects' priority flag."""
    t = Tables(spark, root)
    return tickets.issue_priority(t.issues, t.projects)


def ticket_facts(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """One row per ticket row and matching project with cycle time, rework and priority."""
    return _facts(Tables(spark, root), wf)


def ticket_facts_deduplicated(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Facts from the latest snapshot of each ticket.

    Re-delivered change-log copies cannot change first-start, first-done or
    the rework flag (``min``/``max`` are idempotent), so the log's de-duplication
    is implied by the milestone aggregate and costs no extra shuffle.
    """
    t = Tables(spark, root)
    return tickets.ticket_facts(tickets.dedup_latest_issues(t.issues), t.changelog, t.projects, wf)


def resolve_assignees(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Ticket facts with the assignee's display name."""
    t = Tables(spark, root)
    return tickets.resolve_assignees(_facts(t, wf), t.people)


def lead_time(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Created-to-resolved lead time beside cycle time and the queue time between."""
    t = Tables(spark, root)
    return tickets.lead_time(t.issues, t.changelog, wf)


# Reports ------------------------------------------------------------------------

def squad_summary(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: tickets, mean cycle time, completed, rework share; slowest first."""
    return reports.squad_summary(_facts(Tables(spark, root), wf))


def squad_summary_priority(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """The squad summary over priority-project tickets."""
    return reports.squad_summary_priority(_facts(Tables(spark, root), wf))


def kpi_summary(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Headline tiles over all tickets."""
    return reports.kpi_summary(_facts(Tables(spark, root), wf))


def kpi_summary_priority(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Headline tiles over priority-project tickets."""
    return reports.kpi_summary(_facts(Tables(spark, root), wf), priority_only=True)


def ticket_extract(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """The dashboard's ticket extract: all facts sorted by squad, sprint and key, written
    as CSV part files in that order to a new run folder, and read back."""
    facts = _facts(Tables(spark, root), wf).orderBy("squad", "sprint", "issue_key")
    path = f"{run_folder(spark, 'ticket_extract')}/ticket_extract"
    write_csv(facts, path, single_file=False)
    return read_csv(spark, path, facts.schema).orderBy("squad", "sprint", "issue_key")


def status_bottleneck(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Mean hours per closed visit to each status, longest first."""
    return reports.status_bottleneck(visits.closed_visits(Tables(spark, root).changelog, wf))


def bottleneck_share(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Each status's share of delay by mean visit length and by total hours."""
    return reports.bottleneck_share(visits.closed_visits(Tables(spark, root).changelog, wf))


def status_bottleneck_by_squad(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Mean hours per closed visit per squad and status."""
    t = Tables(spark, root)
    return reports.status_bottleneck_by_squad(visits.closed_visits(t.changelog, wf), t.issues)


def status_time_percentiles(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Approximate median and 90th percentile visit length per status."""
    return reports.status_time_percentiles(visits.closed_visits(Tables(spark, root).changelog, wf))


def sprint_throughput(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Completed tickets and rework rate per planned sprint and squad."""
    return _throughput(Tables(spark, root), wf)


def incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per sprint and project key, with the project's name."""
    t = Tables(spark, root)
    return reports.incident_counts(t.incidents, t.projects)


def squad_project_match(spark: SparkSession, root: str) -> DataFrame:
    """Each squad linked to projects whose name contains its first four characters."""
    t = Tables(spark, root)
    return reports.squad_project_match(t.issues, t.projects)


def sprint_quality(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Sprint throughput with incidents against each squad's matched projects."""
    t = Tables(spark, root)
    matches = reports.squad_project_match(t.issues, t.projects)
    return reports.sprint_quality(_throughput(t, wf), matches, t.incidents)


def sprint_quality_by_home_project(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Sprint throughput with incidents against each squad's home project."""
    t = Tables(spark, root)
    return reports.sprint_quality_by_home_project(_throughput(t, wf), t.squads, t.incidents)


def priority_comparison(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Mean cycle time of completed priority-project tickets against the rest."""
    return reports.priority_comparison(_facts(Tables(spark, root), wf))


def sprint_velocity(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Story points delivered by completed tickets per sprint and squad."""
    t = Tables(spark, root)
    return reports.sprint_velocity(t.issues, milestones.cycle_time(t.changelog, wf))


def weekly_throughput(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Completed tickets per sprint and squad as a weekly rate."""
    t = Tables(spark, root)
    return reports.weekly_throughput(_throughput(t, wf), t.sprints)


def throughput_trend(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Sprint-over-sprint change in completed tickets and rework per squad."""
    t = Tables(spark, root)
    return reports.throughput_trend(_throughput(t, wf), t.sprints)


def surge_sprints(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad, the sprint with the largest rise in completed tickets."""
    t = Tables(spark, root)
    return reports.surge_sprints(_throughput(t, wf), t.sprints)


def throughput_by_completion_sprint(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Completed tickets per squad in the sprint they first reached Done."""
    t = Tables(spark, root)
    facts = tickets.ticket_facts_with_milestones(t.issues, milestones.milestones(t.changelog, wf), t.projects)
    return reports.throughput_by_completion_sprint(facts, t.sprints)


def cycle_time_percentiles(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Approximate p50, p85 and p95 cycle time per squad."""
    return reports.cycle_time_percentiles(_facts(Tables(spark, root), wf))


def assignee_summary(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per assignee with display name: tickets, completed, mean cycle time."""
    t = Tables(spark, root)
    return reports.assignee_summary(_facts(t, wf), t.people)


def reopen_rate(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: completed tickets that went back to work after Done."""
    t = Tables(spark, root)
    return flow.reopen_rate(t.issues, t.changelog, t.projects, wf)


def flow_efficiency(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: hours worked against hours waiting in review or blocked."""
    t = Tables(spark, root)
    return flow.flow_efficiency(visits.closed_visits(t.changelog, wf), t.issues, wf)


def aging_wip(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Tickets still in progress at the end of the log, with their age."""
    t = Tables(spark, root)
    return flow.aging_wip(t.issues, t.changelog, wf)


def cumulative_flow(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Tickets per squad and status at the end of every UTC day."""
    t = Tables(spark, root)
    return flow.cumulative_flow(t.issues, t.changelog, wf)


def review_turnaround(spark: SparkSession, root: str, target_hours: int = 24,
                      wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: reviews that took longer than the target."""
    t = Tables(spark, root)
    return outcomes.review_turnaround(visits.closed_visits(t.changelog, wf), t.issues, target_hours, wf)


def surge_incidents(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Each squad's surge sprint with the change in incidents and in rework."""
    t = Tables(spark, root)
    return outcomes.surge_incidents(_throughput(t, wf), t.sprints, t.issues, t.projects, t.incidents)


def sprint_outcomes(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """What became of each sprint's tickets per squad."""
    t = Tables(spark, root)
    return outcomes.sprint_outcomes(t.issues, t.changelog, t.projects, t.sprints, wf)


def incident_release_context(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """For each incident, what its project had finished in the two weeks before."""
    t = Tables(spark, root)
    return outcomes.incident_release_context(t.incidents, t.changelog, wf=wf)


def squad_scorecard(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Which squads are fast or just busy, where work waits, and whether quality holds."""
    t = Tables(spark, root)
    return outcomes.squad_scorecard(_facts(t, wf), visits.closed_visits(t.changelog, wf), t.issues, t.incidents,
                                    t.squads, wf)


def ticket_state_history(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Each ticket's record as it stood at any past time."""
    return history.ticket_state_history(Tables(spark, root).changelog, wf)


def imported_time_in_status(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Time in status over bulk-imported history, ordered by change number within an instant."""
    return history.status_steps(Tables(spark, root).imported_changes, wf)


def time_to_done(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: how long started work takes until done, unfinished tickets included."""
    t = Tables(spark, root)
    return expectations.time_to_done(t.issues, t.changelog, wf)


def hours_left_by_status(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Expected hours until a ticket is finished, by squad and the status it is in."""
    t = Tables(spark, root)
    return expectations.hours_left_by_status(t.issues, t.changelog, wf)


def sprint_scope_change(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """How much each sprint's scope moved after it began."""
    t = Tables(spark, root)
    return scope.sprint_scope_change(t.issues, t.changelog, t.sprints, wf)


def squad_project_link(spark: SparkSession, root: str) -> DataFrame:
    """Every squad with the one project whose name is most like its own."""
    t = Tables(spark, root)
    return linkage.squad_project_link(t.squads, t.projects)


def common_routes(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """The routes tickets commonly take through the workflow."""
    return routes.common_routes(Tables(spark, root).changelog, wf=wf)


def pace_changes(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Each squad's days divided into stretches of steady output."""
    t = Tables(spark, root)
    return pace.pace_changes(t.issues, t.changelog, wf)


def work_sessions(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Bursts of work on each ticket."""
    return sessions.work_sessions(Tables(spark, root).changelog, wf=wf)


def reviewer_load(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Who carries the reviews, and how long they wait."""
    t = Tables(spark, root)
    return balance.reviewer_load(t.changelog, t.people, wf)


def priority_gap(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """By how much priority work is faster, overall and within the same squads."""
    return balance.priority_gap(_facts(Tables(spark, root), wf))


def delivery_forecast(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Days each squad needs for its open tickets, judged by its recent output."""
    t = Tables(spark, root)
    return forecast.delivery_forecast(t.issues, t.changelog, wf)


# Checks -------------------------------------------------------------------------

def reconcile_rows(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Check: the fact table has one row per source ticket row."""
    t = Tables(spark, root)
    return checks.reconcile_rows(t.issues, _facts(t, wf))


def reconcile_completed(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Check: cycle-time rows equal distinct tickets with a Done move."""
    t = Tables(spark, root)
    return checks.reconcile_completed(cl.canonical_changelog(t.changelog, wf),
                                      milestones.cycle_time(t.changelog, wf), wf)


def unmatched_projects(spark: SparkSession, root: str) -> DataFrame:
    """Ticket key prefixes that match no project, with their row counts."""
    t = Tables(spark, root)
    return checks.unmatched_projects(t.issues, t.projects)
