"""Incidents and releases joined as both arrive: where to look first for a cause.

One query reads both streams. Each batch adds its rows to those kept from before, looks
up the suspects of every incident that is still kept, and drops what can no longer match.
An incident is kept while releases finished before it may still land, a release while an
incident within its reach may still come. Each side's age is measured by the other's
progress, so either stream can run ahead, and what is kept spans a few weeks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.functions.durations import MICROS_PER_DAY
from flowmetrics.operators.suspects import SUSPECT_DAYS, incident_suspects, releases
from flowmetrics.streaming.upserts import BatchSnapshots, latest_rows, log_path, upsert_batch
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

#: A release that lands later than this after it happened is left out and counted apart.
LATE_DAYS = 7
#: How far rows of one stream may land out of order.
_SLACK_DAYS = 1
_KEPT = "project_key string, incident_id string, issue_key string, change_id bigint, at timestamp, landed timestamp"
_FOUND = "incident_id string, opened_at timestamp, suspects array<struct<rank: int, issue_key: string, done_at: timestamp>>"
_LATE = "project_key string, change_id bigint"


def _update(work_dir: str, kept: BatchSnapshots, compact_every: int):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        late = F.col("incident_id").isNull() & (
            F.unix_micros("landed") - F.unix_micros("at") > LATE_DAYS * MICROS_PER_DAY)
        batch.where(late).select("project_key", "change_id").write.mode("overwrite").parquet(
            f"{log_path(f'{work_dir}/late')}/batch_id={batch_id:012d}")
        rows = kept.before(spark, batch_id).unionByName(batch.where(~late)).distinct()
        incident = F.col("incident_id").isNotNull()
        found = incident_suspects(rows.where(incident).withColumnRenamed("at", "opened_at"),
                                  rows.where(~incident).withColumnRenamed("at", "done_at")).groupBy("incident_id", "opened_at").agg(
            F.sort_array(F.collect_list(F.struct("rank", "issue_key", "done_at"))).alias("suspects"))
        upsert_batch(f"{work_dir}/suspects", ["incident_id"], ["opened_at", "suspects"], _FOUND, compact_every,
                     found, batch_id)

        at = F.unix_micros("at")
        newest_release, newest_incident = rows.agg(
            F.max(F.when(~incident, F.unix_micros("landed"))), F.max(F.when(incident, at))).first()
        # as long as one side is empty, all of the other is kept
        awaited = at > (newest_release or 0) - (LATE_DAYS + _SLACK_DAYS) * MICROS_PER_DAY
        oldest = rows.where(incident & awaited).agg(F.min(at)).first()[0]
        to_come = (newest_incident or 0) - _SLACK_DAYS * MICROS_PER_DAY
        reach = at > min(to_come, to_come if oldest is None else oldest) - SUSPECT_DAYS * MICROS_PER_DAY
        kept.write(rows.where(F.when(incident, awaited).otherwise(reach)), batch_id)

    return update


def start_incident_suspects(incident_stream: DataFrame, changelog_stream: DataFrame, work_dir: str, checkpoint: str,
                            wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True, compact_every: int = 10,
                            interval: str = "1 minute") -> StreamingQuery:
    """Keep every incident's suspects current under ``work_dir``, from incidents that
    arrive in the order of ``opened_at`` and a change log in the order of ``ingested_at``."""
    work_dir = work_dir.rstrip("/")
    done = releases(changelog_stream, wf, extra=("ingested_at",)).select(
        "project_key", F.lit(None).cast("string").alias("incident_id"), "issue_key", "change_id",
        F.col("done_at").alias("at"), F.col("ingested_at").alias("landed"))
    raised = incident_stream.select(
        "project_key", "incident_id", F.lit(None).cast("string").alias("issue_key"),
        F.lit(None).cast("bigint").alias("change_id"), F.col("opened_at").alias("at"), F.col("opened_at").alias("landed"))
    writer = raised.unionByName(done).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _update(work_dir, BatchSnapshots(f"{work_dir}/kept", _KEPT), compact_every))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_incident_suspects(spark: SparkSession, work_dir: str) -> DataFrame:
    """The suspects of every incident that has any, ranked from the latest."""
    found = latest_rows(spark, f"{work_dir.rstrip('/')}/suspects", ["incident_id"], ["opened_at", "suspects"], _FOUND)
    return found.select("incident_id", "opened_at", F.explode("suspects").alias("s")).select(
        "incident_id", "s.rank", "s.issue_key", "opened_at", "s.done_at")


def read_late_releases(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per project, the releases that landed too late to be considered."""
    rows = spark.read.schema(_LATE).parquet(log_path(f"{work_dir.rstrip('/')}/late"))
    return rows.groupBy("project_key").agg(F.countDistinct("change_id").alias("releases"))
