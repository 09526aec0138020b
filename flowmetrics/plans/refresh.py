"""The end-to-end delivery refresh.

Reads the five sources under fixed schemas, models the tickets once, runs both
reconciliations and publishes the five dashboard extracts only if both pass.
The per-ticket milestones and the fact table are written once to the run's
folder and read back, which cuts the lineage: the reports and both checks
reuse them, and a lost executor recomputes from those tables rather than from
the raw log.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators import changelog as cl
from flowmetrics.operators import checks, milestones, reports, tickets, visits
from flowmetrics.plans.folders import run_folder
from flowmetrics.sources.csv import write_csv
from flowmetrics.sources.outputs import check_replaceable, publish_together
from flowmetrics.sources.tables import Tables
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

log = logging.getLogger(__name__)

EXTRACTS = ("ticket_extract", "squad_summary", "status_bottleneck", "sprint_quality", "priority_comparison")


class RefreshFailed(RuntimeError):
    """A reconciliation check failed, so nothing was published."""


@dataclass
class RefreshResult:
    """The two check rows, whether the extracts were published, and where."""

    checks: DataFrame
    published: bool
    extracts: dict[str, str] = field(default_factory=dict)

    def raise_for_failure(self) -> None:
        if not self.published:
            rows = [r.asDict() for r in self.checks.collect()]
            raise RefreshFailed(f"reconciliation failed, no extract published: {rows}")


def delivery_refresh(spark: SparkSession, root: str, out_dir: str,
                     wf: Workflow = DEFAULT_WORKFLOW) -> RefreshResult:
    """Model, reconcile and (only on success) publish the five CSV extracts
    to ``<out_dir>/<extract>``. Re-running on the same inputs rewrites the
    extracts with identical content.

    All five are written before the first is moved to its place, so readers never
    see extracts of two runs for longer than the moves take, and a failure leaves
    the earlier ones as they were. Those that a run replaced stay under
    ``<out_dir>/_runs/<run>/replaced``."""
    t = Tables(spark, root)
    for source in (t.issues, t.changelog, t.incidents, t.projects, t.sprints):
        source.limit(1).collect()  # a missing or unreadable source fails the run before any work
    model = f"{out_dir.rstrip('/')}/_model"
    for table in ("milestones", "ticket_facts"):
        check_replaceable(spark, f"{model}/{table}")
    milestones.milestones(t.changelog, wf).write.mode("overwrite").parquet(f"{model}/milestones")
    ms = spark.read.parquet(f"{model}/milestones")
    tickets.ticket_facts_with_milestones(t.issues, ms, t.projects).select(
        *tickets.FACT_COLUMNS
    ).write.mode("overwrite").parquet(f"{model}/ticket_facts")
    facts = spark.read.parquet(f"{model}/ticket_facts")

    canonical = cl.canonical_changelog(t.changelog, wf)
    result_rows = (
        checks.reconcile_rows(t.issues, facts)
        .unionByName(checks.reconcile_completed(canonical, milestones.cycle_time_from_milestones(ms), wf))
        .collect()
    )
    checks_df = spark.createDataFrame(result_rows, "check string, expected bigint, actual bigint, ok boolean")
    if not all(r["ok"] for r in result_rows):
        log.error("delivery refresh: reconciliation failed, nothing published: %s", result_rows)
        return RefreshResult(checks_df, published=False)

    matches = reports.squad_project_match(t.issues, t.projects)
    throughput = reports.sprint_throughput(facts)
    outputs = {
        "ticket_extract": (facts.orderBy("squad", "sprint", "issue_key"), False),
        "squad_summary": (reports.squad_summary(facts), True),
        "status_bottleneck": (reports.status_bottleneck(visits.closed_visits(t.changelog, wf)), True),
        "sprint_quality": (reports.sprint_quality(throughput, matches, t.incidents), True),
        "priority_comparison": (reports.priority_comparison(facts), True),
    }
    out = out_dir.rstrip("/")
    paths, run = {name: f"{out}/{name}" for name in outputs}, f"{out}/_runs/{uuid.uuid4().hex}"
    for name, (df, single) in outputs.items():
        write_csv(df, f"{run}/{name}", single_file=single)
    publish_together(spark, {f"{run}/{name}": path for name, path in paths.items()}, f"{run}/replaced")
    return RefreshResult(checks_df, published=True, extracts=paths)


def delivery_refresh_checks(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Run the refresh into a new folder under the shared checkpoint directory
    and return its two check rows (published or not)."""
    return delivery_refresh(spark, root, run_folder(spark, "delivery_refresh"), wf).checks
