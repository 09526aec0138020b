"""Alerts for reviews that run over their target, raised while the ticket still waits.

Spark's state holds the moves of every ticket and day, so that a late row corrects its day
whenever it lands, and a ticket that moves all year is spread over many keys. Each batch
then settles the tickets it touched: a day's last move ends with the first of the ticket's
next day. Tickets that wait in review are listed apart, and the list is looked through as
time goes on, so a review is reported without any further row of its ticket. The time is
that of the newest status move seen.

Reports are written once. A later batch writes a review again only when its end changed,
or when a late row withdrew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.functions.durations import MICROS_PER_HOUR, day_index
from flowmetrics.functions.labels import canonical_status
from flowmetrics.streaming.upserts import BatchSnapshots, latest_rows, upsert_batch
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

_REVIEW = "change_id: bigint, entered: bigint, left: bigint"
_DAYS = f"issue_key string, day bigint, first bigint, last bigint, reviews array<struct<{_REVIEW}>>"
_DAY_KEYS, _DAY_COLS = ["issue_key", "day"], ["first", "last", "reviews"]
_REPORTS = "issue_key string, change_id bigint, entered bigint, left bigint, withdrawn boolean"
_REPORT_KEYS, _REPORT_COLS = ["issue_key", "change_id"], ["entered", "left", "withdrawn"]
_WAITING = "issue_key string, change_id bigint, entered bigint"


def reviews_by_day(changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per ticket and UTC day with status moves: the times of the first and the last,
    and the day's reviews with their ends as far as the day tells. Works on streams as well; repeated
    rows change nothing. Times are in microseconds."""
    moves = changelog.where(F.col("field") == wf.status_field).select(
        "issue_key", day_index(F.col("changed_at")).alias("day"), F.struct(
            F.unix_micros("changed_at").alias("at"), "change_id",
            F.coalesce(canonical_status(F.col("to_status"), wf) == wf.review_status, F.lit(False)).alias("review")).alias("move"))
    # one list per ticket and day
    days = moves.groupBy("issue_key", "day").agg(F.array_sort(F.collect_set("move")).alias("moves"))
    # each move beside the next, so that a busy day costs one pass and no lookups by position
    ends = F.zip_with("moves", F.slice("moves", 2, F.size("moves")), lambda move, following: F.struct(
        move["change_id"].alias("change_id"), move["at"].alias("entered"), following["at"].alias("left"),
        move["review"].alias("review")))
    kept = F.transform(F.filter(ends, lambda r: r["review"]), lambda r: F.struct(
        r["change_id"].alias("change_id"), r["entered"].alias("entered"), r["left"].alias("left")))
    return days.select("issue_key", "day", F.get("moves.at", F.lit(0)).alias("first"),
                       F.element_at("moves.at", -1).alias("last"), kept.alias("reviews"))


def _reviews(days: DataFrame) -> DataFrame:
    """Every review with its end; a day's last move ends with the first of the next."""
    following = F.lead("first").over(Window.partitionBy("issue_key").orderBy("day"))
    return days.withColumn("_next", following).select("issue_key", "_next", F.explode("reviews").alias("r")).select(
        "issue_key", "r.change_id", "r.entered", F.coalesce("r.left", "_next").alias("left"))


def _update(work_dir: str, target: int, compact_every: int):
    waiting_list, clock = BatchSnapshots(f"{work_dir}/waiting", _WAITING), BatchSnapshots(f"{work_dir}/clock", "now bigint")

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days, reports = f"{work_dir}/days", f"{work_dir}/reports"
        upsert_batch(days, _DAY_KEYS, _DAY_COLS, _DAYS, compact_every, batch, batch_id)
        written = spark.read.schema(_DAYS).parquet(f"{days}/log/batch_id={batch_id:012d}")
        touched = written.select("issue_key").distinct()

        earlier = clock.before(spark, batch_id)
        now = clock.write(earlier.union(written.select("last")).agg(F.max("now").alias("now")), batch_id).first()[0]
        if now is None:
            return
        before = waiting_list.before(spark, batch_id)
        latest = earlier.first()
        run_out = (now - F.col("entered") > target) & ((latest[0] if latest else now) - F.col("entered") <= target)

        # only tickets with new rows, or whose time has run out since, can change reports
        settled = touched.union(before.where(run_out).select("issue_key")).distinct()
        current = _reviews(latest_rows(spark, days, _DAY_KEYS, _DAY_COLS, _DAYS, upto_batch=batch_id, only=settled))
        due = current.where(F.coalesce("left", F.lit(now)) - F.col("entered") > target).withColumn("withdrawn", F.lit(False))
        known = latest_rows(spark, reports, _REPORT_KEYS, _REPORT_COLS, _REPORTS, upto_batch=batch_id - 1, only=settled)
        known = known.where("NOT withdrawn").select(*_REPORT_KEYS, *[F.col(c).alias(f"_{c}") for c in _REPORT_COLS])
        merged = due.join(known, _REPORT_KEYS, "full")
        news = merged.where(F.col("withdrawn").isNull() | F.col("_withdrawn").isNull()
                            | ~F.col("left").eqNullSafe(F.col("_left")))
        upsert_batch(reports, _REPORT_KEYS, _REPORT_COLS, _REPORTS, compact_every, news.select(
            *_REPORT_KEYS, F.coalesce("entered", "_entered").alias("entered"), "left",
            F.coalesce("withdrawn", F.lit(True)).alias("withdrawn")), batch_id)
        waiting = before.join(settled, "issue_key", "left_anti").unionByName(current.where("left IS NULL").drop("left"))
        waiting_list.write(waiting, batch_id)

    return update


def start_overdue_reviews(changelog_stream: DataFrame, work_dir: str, checkpoint: str, target_hours: int = 24,
                          wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True, compact_every: int = 10,
                          interval: str = "1 minute") -> StreamingQuery:
    """Report reviews that last longer than ``target_hours`` under ``work_dir``. Each
    batch's news lie in ``reports/log/batch_id=N``; ``read_overdue_reviews`` gives all."""
    writer = reviews_by_day(changelog_stream, wf).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(
        _update(work_dir.rstrip("/"), target_hours * MICROS_PER_HOUR, compact_every))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_overdue_reviews(spark: SparkSession, work_dir: str, target_hours: int = 24) -> DataFrame:
    """All reported reviews as they stand; ``left_at`` is null while the ticket waits."""
    rows = latest_rows(spark, f"{work_dir.rstrip('/')}/reports", _REPORT_KEYS, _REPORT_COLS, _REPORTS)
    return rows.where("NOT withdrawn").select(
        "issue_key", "change_id", F.timestamp_micros("entered").alias("entered_at"),
        F.timestamp_micros(F.col("entered") + target_hours * MICROS_PER_HOUR).alias("due_at"),
        F.timestamp_micros("left").alias("left_at"))
