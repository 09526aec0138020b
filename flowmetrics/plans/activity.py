"""Reports for any period out of stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.operators import activity
from flowmetrics.plans.folders import run_folder
from flowmetrics.sources.tables import Tables
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def store_daily_activity(spark: SparkSession, root: str, path: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Write a summary per day and squad to the new folder ``path`` and read it back."""
    t = Tables(spark, root)
    daily = activity.daily_activity(t.issues, t.changelog, wf)
    daily.write.parquet(path)
    return spark.read.schema(daily.schema).parquet(path)


def period_activity(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Activity and review times of every month and year, per squad and over all."""
    return activity.period_activity(store_daily_activity(spark, root, run_folder(spark, "daily_activity"), wf))
