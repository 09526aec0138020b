"""The delivery refresh on dirty sources.

Rows that would be counted twice or matched to two projects are set aside with a
reason; what remains is modeled, checked and published. No row is lost: every source
row is either in a clean table or in quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.plans.folders import run_folder
from flowmetrics.plans.refresh import RefreshResult, delivery_refresh
from flowmetrics.sources.outputs import check_replaceable
from flowmetrics.sources.schemas import SOURCE_TABLES
from flowmetrics.sources.tables import read_table
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


@dataclass
class CleanRefreshResult:
    """Rows per table and outcome, and what the refresh made of the clean tables."""

    outcomes: DataFrame
    refresh: RefreshResult


#: What identifies a source's rows; rows that are equal in it are copies or older snapshots.
_KEYS = {"issues": "issue_key", "changelog": "change_id", "incidents": "incident_id"}


def _judged(name: str, source: DataFrame) -> DataFrame:
    """Every source row with its ``outcome``, from one pass over the rows of its key: the
    first of the latest rows is accepted; sprints are taken as they are, and projects
    whose key another row holds are ambiguous."""
    if name == "sprints":
        return source.withColumn("outcome", F.lit("accepted"))
    if name == "projects":
        rivals = F.count(F.lit(1)).over(Window.partitionBy("project_key"))
        return source.withColumn("outcome", F.when(rivals > 1, "ambiguous").otherwise("accepted"))
    same = Window.partitionBy(_KEYS[name])
    age = "updated" if name == "issues" else _KEYS[name]
    latest_first = F.row_number().over(same.orderBy(F.desc(age)))
    return source.withColumn("_latest", F.max(age).over(same)).withColumn(
        "outcome", F.when(latest_first == 1, "accepted").when(F.col(age) < F.col("_latest"), "outdated").otherwise("repeated")
    ).drop("_latest")


def _replace(df: DataFrame, path: str) -> DataFrame:
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_refresh(spark: SparkSession, root: str, out_dir: str, wf: Workflow = DEFAULT_WORKFLOW) -> CleanRefreshResult:
    """Split the five sources into ``<out_dir>/clean/<table>.parquet`` and
    ``<out_dir>/quarantine/<table>`` (with an ``outcome`` column), then run the delivery
    refresh on the clean tables into ``<out_dir>``.

    Raises ``RefreshFailed`` when a reconciliation fails; nothing is published then.
    A rerun replaces everything written with equal content.
    """
    out = out_dir.rstrip("/")
    counts = []
    for name in SOURCE_TABLES:
        # kept on disk for both writes, so that rows are shuffled once
        judged = _judged(name, read_table(spark, root, name)).persist(StorageLevel.DISK_ONLY)
        accepted = F.col("outcome") == "accepted"
        outcomes = _replace(judged.where(accepted).drop("outcome"), f"{out}/clean/{name}.parquet").select(
            F.lit("accepted").alias("outcome"))
        if name != "sprints":
            outcomes = outcomes.unionAll(_replace(judged.where(~accepted), f"{out}/quarantine/{name}").select("outcome"))
        judged.unpersist()
        counts.append(outcomes.groupBy("outcome").agg(F.count("*").alias("rows"))
                      .select(F.lit(name).alias("table"), "outcome", "rows"))
    refresh = delivery_refresh(spark, f"{out}/clean", out, wf)
    refresh.raise_for_failure()
    return CleanRefreshResult(reduce(DataFrame.unionByName, counts), refresh)


def clean_refresh_outcomes(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Run the clean refresh into a new folder under the shared checkpoint directory and
    return the number of rows per table and outcome."""
    return clean_refresh(spark, root, run_folder(spark, "clean_refresh"), wf).outcomes
