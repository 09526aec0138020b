"""Change-log operators: status moves under canonical labels, de-duplication
of re-delivered rows, and a profile of raw labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.labels import canonical_status
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

# Per-ticket order of status rows; the trailing columns break timestamp ties.
STATUS_ORDER = ("changed_at", "change_id", "from_status", "to_status")


def status_rows(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Status moves with canonical labels, keeping the raw labels for ordering.

    Columns: issue_key, from_status, to_status, from_status_canon,
    to_status_canon, changed_at, change_id. The ``field`` filter and the column
    list reach the Parquet scan, so description payloads are never read.
    """
    return changelog.where(F.col("field") == workflow.status_field).select(
        "issue_key",
        "from_status",
        "to_status",
        canonical_status(F.col("from_status"), workflow).alias("from_status_canon"),
        canonical_status(F.col("to_status"), workflow).alias("to_status_canon"),
        "changed_at",
        "change_id",
    )


def canonical_changelog(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Status moves with board labels mapped to canonical labels; repeats kept."""
    return status_rows(changelog, workflow).select(
        "issue_key", "to_status_canon", "from_status_canon", "changed_at", "change_id"
    )


def changelog_dedup(changelog: DataFrame) -> DataFrame:
    """One row per source change number; re-delivered copies are identical."""
    return changelog.dropDuplicates(["change_id"]).select(*changelog.columns)


def status_label_profile(changelog: DataFrame, workflow: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Each raw status label (NULL included) with its canonical label and how
    often it appears as the new and as the old value.

    Every status row is unpivoted into its two labels and counted in one
    aggregate, so the log is scanned and shuffled once.
    """
    rows = changelog.where(F.col("field") == workflow.status_field)
    labels = rows.select(
        F.explode(
            F.array(
                F.struct(F.col("to_status").alias("label"), F.lit(1).alias("t"), F.lit(0).alias("f")),
                F.struct(F.col("from_status").alias("label"), F.lit(0).alias("t"), F.lit(1).alias("f")),
            )
        ).alias("x")
    ).select("x.*")
    return (
        labels.groupBy("label")
        .agg(F.sum("t").cast("long").alias("to_rows"), F.sum("f").cast("long").alias("from_rows"))
        .select(
            "label",
            canonical_status(F.col("label"), workflow).alias("canonical_label"),
            "to_rows",
            "from_rows",
        )
    )
