"""Streaming jobs over arriving change-log and incident rows.

Each job is a stateful streaming aggregate in update mode: after every
micro-batch, Spark emits the keys whose aggregate changed, with their full
current value. ``foreachBatch`` appends those rows to an upsert log
(``<table>/log/batch_id=N``); a replayed batch overwrites its own folder, so a
restart after a failure neither loses nor double-counts a batch. Every few
batches a compacted snapshot (``<table>/compacted/upto=N``) holds the latest
row per key; reading the table takes that snapshot overridden by the batches
written after it (merge on read), so reads stay proportional to the keys.

``min``, ``max`` and ``count`` of re-delivered or out-of-order rows need no
event-time ordering, so the jobs are correct without a watermark; the price is
one state row per key, held in the state store. At cluster scale use the
RocksDB state store provider so that state lives on local disk, not the heap.
Progress (source offsets and state) lives in the checkpoint folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.operators import reports, tickets
from flowmetrics.operators.changelog import status_rows
from flowmetrics.operators.milestones import milestone_columns
from flowmetrics.sources.outputs import committed_children, remove_own_output
from flowmetrics.sources.schemas import CHANGELOG, INCIDENTS
from flowmetrics.streaming.upserts import latest_rows, log_path, upsert_batch
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder of arriving files as a stream under the table's schema."""
    schema = {"changelog": CHANGELOG, "incidents": INCIDENTS}[table]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    """Process what has arrived and stop, or run continuously every ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# Milestones ----------------------------------------------------------------------

MILESTONE_SCHEMA = "issue_key string, started_at timestamp, done_at timestamp, is_rework int"


def milestone_updates(changelog_stream: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Streaming first start, first done and rework flag per ticket."""
    return status_rows(changelog_stream, wf).groupBy("issue_key").agg(*milestone_columns(wf))


_MILESTONE_COLS = ["started_at", "done_at", "is_rework"]


def start_incremental_milestones(changelog_stream: DataFrame, table_path: str, checkpoint: str,
                                 wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True,
                                 on_batch=None, compact_every: int = 10,
                                 interval: str = "1 minute") -> StreamingQuery:
    """Keep a milestone table at ``table_path`` current from the change-log stream."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table_path, ["issue_key"], _MILESTONE_COLS, MILESTONE_SCHEMA, compact_every,
                      batch, batch_id)
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    writer = (
        milestone_updates(changelog_stream, wf).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return _trigger(writer, available_now, interval).start()


def read_milestones(spark: SparkSession, table_path: str) -> DataFrame:
    """Current milestones per ticket: the latest upserted row of each key."""
    return latest_rows(spark, table_path, ["issue_key"], _MILESTONE_COLS, MILESTONE_SCHEMA)


# Squad summary over the stream ---------------------------------------------------------

SQUAD_SUMS_SCHEMA = "squad string, tickets bigint, completed bigint, cycle_tenths_sum bigint, rework_sum bigint"
_SUMS = ["tickets", "completed", "cycle_tenths_sum", "rework_sum"]


def squad_summary_from_milestones(spark: SparkSession, table_path: str, issues: DataFrame,
                                  projects: DataFrame) -> DataFrame:
    """The squad summary recomputed from the streamed milestones and the ticket table."""
    facts = tickets.ticket_facts_with_milestones(issues, read_milestones(spark, table_path), projects)
    return reports.squad_summary(facts)


def _squad_sums(issues: DataFrame, ms: DataFrame, projects: DataFrame) -> DataFrame:
    return reports.delivery_sums(tickets.ticket_facts_with_milestones(issues, ms, projects), ["squad"])


def _sums_folder(sums_path: str, batch_id: int) -> str:
    return f"{sums_path.rstrip('/')}/batch_id={batch_id:012d}"


def squad_sums_after_batch(spark: SparkSession, table_path: str, sums_path: str, batch_id: int,
                           issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Per-squad delivery sums once batch ``batch_id`` of milestones is in.

    The sums after the batch before, plus, for the tickets this batch touched,
    their contribution with the new milestones minus the one with the old:
    both milestone rows go through one fact join, signed +1 and -1. The sums
    are whole numbers, so the result equals a full recompute; only the touched
    tickets' rows are joined and moved. Without the sums of the batch before
    (first batch, or a new sums folder) it recomputes them once from the
    milestone table.
    """
    new = spark.read.schema(MILESTONE_SCHEMA).parquet(f"{log_path(table_path)}/batch_id={batch_id:012d}")
    old = latest_rows(spark, table_path, ["issue_key"], _MILESTONE_COLS, MILESTONE_SCHEMA,
                  upto_batch=batch_id - 1, only=new.select("issue_key"))
    signed = new.withColumn("_sign", F.lit(1).cast("long")).unionByName(
        old.withColumn("_sign", F.lit(-1).cast("long")))
    # Tickets without history get no signed row (NULL sign) and no change.
    facts = tickets.ticket_facts_with_milestones(issues, signed, projects, extra=("_sign",)).where(
        F.col("_sign").isNotNull())
    sign = F.col("_sign")
    change = facts.groupBy("squad").agg(
        F.lit(0).cast("long").alias("tickets"),
        F.sum(F.when(F.col("cycle_tenths").isNotNull(), sign).otherwise(0)).alias("completed"),
        F.sum(sign * F.coalesce(F.col("cycle_tenths"), F.lit(0))).alias("cycle_tenths_sum"),
        F.sum(sign * F.col("is_rework")).alias("rework_sum"),
    )
    before = f"batch_id={batch_id - 1:012d}"
    if batch_id > 0 and before in committed_children(spark, sums_path, "batch_id="):
        prev = spark.read.schema(SQUAD_SUMS_SCHEMA).parquet(_sums_folder(sums_path, batch_id - 1))
    else:
        earlier = latest_rows(spark, table_path, ["issue_key"], _MILESTONE_COLS, MILESTONE_SCHEMA,
                          upto_batch=batch_id - 1)
        prev = _squad_sums(issues, earlier, projects)
    return prev.unionByName(change).groupBy("squad").agg(*[F.sum(c).cast("long").alias(c) for c in _SUMS])


def read_squad_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The squad summary from the newest committed per-squad sums of the stream."""
    sums_path = f"{work_dir.rstrip('/')}/squad_sums"
    done = committed_children(spark, sums_path, "batch_id=")
    if done:
        sums = spark.read.schema(SQUAD_SUMS_SCHEMA).parquet(f"{sums_path}/{done[-1]}")
    else:
        sums = spark.createDataFrame([], SQUAD_SUMS_SCHEMA)
    return reports.squad_summary_from_sums(sums)


def start_squad_summary_stream(changelog_stream: DataFrame, issues: DataFrame, projects: DataFrame,
                               work_dir: str, checkpoint: str, wf: Workflow = DEFAULT_WORKFLOW,
                               available_now: bool = True, compact_every: int = 10,
                               interval: str = "1 minute") -> StreamingQuery:
    """Stream milestones into ``<work_dir>/milestones`` and, after each batch,
    write the per-squad sums to ``<work_dir>/squad_sums/batch_id=N``.

    Each batch's sums derive from the batch before and the batch's own tickets
    (``squad_sums_after_batch``), so a replayed batch writes the same folder
    again. Folders this run wrote are removed once two newer ones exist, so a
    reader or a replay always finds the batch before. ``issues`` and
    ``projects`` are the fixed side of the job: when they change, start over
    with a new ``work_dir``. ``read_squad_summary`` gives the report.
    """
    table = f"{work_dir.rstrip('/')}/milestones"
    sums_path = f"{work_dir.rstrip('/')}/squad_sums"
    written: list[int] = []

    def refresh(spark: SparkSession, batch_id: int) -> None:
        squad_sums_after_batch(spark, table, sums_path, batch_id, issues, projects).write.mode(
            "overwrite").parquet(_sums_folder(sums_path, batch_id))
        written.append(batch_id)
        for done in [b for b in written if b < batch_id - 1]:
            remove_own_output(spark, _sums_folder(sums_path, done))
            written.remove(done)

    return start_incremental_milestones(changelog_stream, table, checkpoint, wf, available_now,
                                        on_batch=refresh, compact_every=compact_every, interval=interval)


# Incident counts over the stream -----------------------------------------------------

INCIDENT_SCHEMA = "sprint string, project_key string, incidents bigint"


def start_incident_counts_stream(incident_stream: DataFrame, table_path: str, checkpoint: str,
                                 available_now: bool = True, compact_every: int = 10,
                                 interval: str = "1 minute") -> StreamingQuery:
    """Keep incidents per (sprint, project_key) current; repeated rows count again."""
    counts = incident_stream.groupBy("sprint", "project_key").agg(F.count(F.lit(1)).alias("incidents"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(partial(upsert_batch, table_path, ["sprint", "project_key"], ["incidents"],
                              INCIDENT_SCHEMA, compact_every))
    )
    return _trigger(writer, available_now, interval).start()


def read_incident_counts(spark: SparkSession, table_path: str, projects: DataFrame) -> DataFrame:
    """Current incident counts with each project's name, as the batch report."""
    counts = latest_rows(spark, table_path, ["sprint", "project_key"], ["incidents"], INCIDENT_SCHEMA)
    names = projects.select("project_key", "project_name")
    return counts.join(names, "project_key", "left").select("sprint", "project_name", "project_key", "incidents")
