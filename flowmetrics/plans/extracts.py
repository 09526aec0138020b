"""CSV extracts of reports, read back under the report's own schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators import reports, tickets
from flowmetrics.plans.folders import run_folder
from flowmetrics.sources.csv import read_csv, write_csv
from flowmetrics.sources.tables import Tables
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def roundtrip(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as one CSV extract at ``path`` (replacing an earlier
    one) and read it back with the report's schema."""
    write_csv(report, path, single_file=True)
    return read_csv(spark, path, report.schema)


def squad_summary_roundtrip(spark: SparkSession, root: str, out_dir: str,
                            wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """The squad summary written to ``<out_dir>/squad_summary`` and read back."""
    t = Tables(spark, root)
    report = reports.squad_summary(tickets.ticket_facts(t.issues, t.changelog, t.projects, wf))
    return roundtrip(spark, report, f"{out_dir.rstrip('/')}/squad_summary")


def csv_roundtrip(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """The squad summary written as a CSV extract and read back, in place of the empty
    extract that the run begins with, so that readers find a header from the start."""
    out_dir, t = run_folder(spark, "csv_roundtrip"), Tables(spark, root)
    no_facts = tickets.ticket_facts(t.issues, t.changelog, t.projects, wf).where("false")
    write_csv(reports.squad_summary(no_facts), f"{out_dir}/squad_summary")
    return squad_summary_roundtrip(spark, root, out_dir, wf)
