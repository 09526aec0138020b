"""Bursts of work on a ticket: changes that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.durations import MICROS_PER_HOUR, day_index
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

GAP_HOURS = 8


def sessions_by_day(changelog: DataFrame, gap_hours: int = GAP_HOURS, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per ticket and UTC day, its sessions as far as the day tells. Works on streams as
    well; repeated rows change nothing. Times are in microseconds."""
    change = F.struct(F.unix_micros("changed_at").alias("at"), "change_id",
                      (F.col("field") == wf.status_field).alias("move"), F.col("author_id").alias("author"))
    days = changelog.groupBy("issue_key", day_index(F.col("changed_at")).alias("day")).agg(
        F.array_sort(F.collect_set(change)).alias("changes"))
    # each change beside the one before it, so that a busy day costs one pass and no lookups by position
    after_gap = F.zip_with(F.slice("changes", 2, F.size("changes")), "changes",
                           lambda change, before: change["at"] - before["at"] >= gap_hours * MICROS_PER_HOUR)
    begins = F.concat(F.array(F.lit(0)), F.array_compact(F.transform(after_gap, lambda new, i: F.when(new, i + 1))))
    parts = F.transform("begins", lambda begin, k: F.slice(
        F.col("changes"), begin + 1, F.coalesce(F.get(F.col("begins"), k + 1), F.size("changes")) - begin))
    sessions = F.transform("parts", lambda part: F.struct(
        F.get(part, F.lit(0))["at"].alias("begun"), F.element_at(part, -1)["at"].alias("ended"),
        F.size(part).cast("long").alias("changes"), F.size(F.filter(part, lambda c: c["move"])).cast("long").alias("moves"),
        F.array_distinct(F.array_compact(F.transform(part, lambda c: c["author"]))).alias("people")))
    return days.withColumn("begins", begins).withColumn("parts", parts).select("issue_key", "day", sessions.alias("sessions"))


def joined_sessions(days: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Sessions of whole tickets: those of neighbouring days are joined where no gap lies
    between them. A ticket has a few rows a day here, however busy it is."""
    by_ticket = Window.partitionBy("issue_key").orderBy("begun")
    parts = days.select("issue_key", F.explode("sessions").alias("s")).select("issue_key", "s.*")
    new = F.coalesce(F.col("begun") - F.lag("ended").over(by_ticket) >= gap_hours * MICROS_PER_HOUR, F.lit(True))
    numbered = parts.withColumn("_new", new.cast("int")).withColumn(
        "_session", F.sum("_new").over(by_ticket.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("issue_key", "_session").agg(
        F.timestamp_micros(F.min("begun")).alias("started_at"), F.timestamp_micros(F.max("ended")).alias("ended_at"),
        F.sum("changes").alias("changes"), F.sum("moves").alias("status_moves"),
        F.size(F.array_distinct(F.flatten(F.collect_set("people")))).cast("long").alias("people")).drop("_session")


def work_sessions(changelog: DataFrame, gap_hours: int = GAP_HOURS, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Every burst of work on a ticket: when it began and ended, its changes and status
    moves, and how many people took part. After a gap of ``gap_hours`` a new one begins."""
    return joined_sessions(sessions_by_day(changelog, gap_hours, wf), gap_hours)
