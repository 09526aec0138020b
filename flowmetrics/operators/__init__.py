"""DataFrame -> DataFrame operators of the workflow model, its reports and checks."""

from flowmetrics.operators.changelog import (
    canonical_changelog,
    changelog_dedup,
    status_label_profile,
    status_rows,
)
from flowmetrics.operators.checks import reconcile_completed, reconcile_rows, unmatched_projects
from flowmetrics.operators.flow import aging_wip, cumulative_flow, flow_efficiency, reopen_rate
from flowmetrics.operators.milestones import (
    cycle_time,
    cycle_time_excluding_dismissed,
    cycle_time_hour_boundaries,
    rework_flag,
)
from flowmetrics.operators.ordering import sequence_by_key
from flowmetrics.operators.reports import (
    assignee_summary,
    bottleneck_share,
    cycle_time_percentiles,
    delivery_summary,
    incident_counts,
    kpi_summary,
    priority_comparison,
    sprint_quality,
    sprint_quality_by_home_project,
    sprint_throughput,
    sprint_velocity,
    squad_project_match,
    squad_summary,
    squad_summary_priority,
    status_bottleneck,
    status_bottleneck_by_squad,
    status_time_percentiles,
    surge_sprints,
    throughput_by_completion_sprint,
    throughput_trend,
    weekly_throughput,
)
from flowmetrics.operators.tickets import (
    dedup_latest_issues,
    issue_priority,
    lead_time,
    resolve_assignees,
    ticket_facts,
)
from flowmetrics.operators.visits import (
    closed_visits,
    status_hours_per_ticket,
    ticket_timeline,
    time_in_status,
    time_in_status_hour_boundaries,
)

__all__ = [name for name in dir() if not name.startswith("_")]
