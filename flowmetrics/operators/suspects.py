"""The tickets that a project finished last before each of its incidents."""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.durations import MICROS_PER_DAY
from flowmetrics.functions.labels import canonical_status, key_prefix
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

SUSPECT_DAYS = 14
SUSPECTS = 5
_FOUND = "incident_id string, opened bigint, issue_key string, change_id bigint, done bigint"


def releases(changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every move to done: project_key, issue_key, change_id and done_at, and any
    ``extra`` columns of the log."""
    done = (F.col("field") == wf.status_field) & (canonical_status(F.col("to_status"), wf) == wf.done_status)
    return changelog.where(done).select(
        key_prefix(F.col("issue_key")).alias("project_key"), "issue_key", "change_id", F.col("changed_at").alias("done_at"),
        *extra)


def _last_tickets(days: int, limit: int):
    """Goes through sorted releases and incidents, a day of a project after the other, and
    tells for each incident the tickets released last. Holds a few tickets at a time."""
    def look_back(batches):
        current, last = None, {}
        for batch in batches:
            found = []
            for project, day, at, incident, change, name in zip(*(c.to_pylist() for c in batch.columns)):
                if (project, day) != current:
                    current, last = (project, day), {}
                if not incident:
                    last.pop(name, None)
                    last[name] = (change, at)
                    if len(last) > 100 * limit:
                        last = dict(list(last.items())[-limit:])
                    continue
                for ticket in islice(reversed(last), limit):
                    if last[ticket][1] > at - days * MICROS_PER_DAY:
                        found.append((name, at, ticket, *last[ticket]))
            columns = zip(*found) if found else [()] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["incident_id", "opened", "issue_key", "change_id", "done"])

    return look_back


def incident_suspects(incidents: DataFrame, done: DataFrame, days: int = SUSPECT_DAYS,
                      limit: int = SUSPECTS) -> DataFrame:
    """For each incident the ``limit`` tickets that its project finished last in the
    ``days`` before: incident_id, opened_at, rank, issue_key, change_id, done_at.

    Incidents do not meet all releases of their project. Of every day only the tickets
    finished last can matter later, so these few are handed on to the days that follow.
    Each day is then gone through once, in order of time, with its incidents.
    """
    day = lambda at: F.floor(at / F.lit(MICROS_PER_DAY)).alias("day")
    event = lambda at, incident, change, name: [
        "project_key", "day", at.alias("at"), F.lit(incident).alias("incident"), change.alias("change_id"), F.col(name).alias("name")]
    dated = done.where("project_key IS NOT NULL AND done_at IS NOT NULL").select(
        "project_key", "issue_key", "change_id", F.unix_micros("done_at").alias("done")).withColumn("day", day(F.col("done")))
    tickets = dated.groupBy("project_key", "day", "issue_key").agg(F.max(F.struct("done", "change_id")).alias("last"))
    latest = Window.partitionBy("project_key", "day").orderBy(F.desc("last"))
    handed_on = tickets.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= limit).withColumn(
        "day", F.explode(F.sequence(F.col("day") + 1, F.col("day") + days)))
    asked = incidents.where("project_key IS NOT NULL AND opened_at IS NOT NULL").select(
        "incident_id", "project_key", F.unix_micros("opened_at").alias("opened")).distinct().withColumn("day", day(F.col("opened")))
    events = (dated.select(*event(F.col("done"), False, F.col("change_id"), "issue_key"))
              .unionByName(handed_on.select(*event(F.col("last.done"), False, F.col("last.change_id"), "issue_key")))
              .unionByName(asked.select(*event(F.col("opened"), True, F.lit(None).cast("bigint"), "incident_id"))))
    found = (events.repartition("project_key", "day").sortWithinPartitions("project_key", "day", "at", "incident", "change_id")
             .mapInArrow(_last_tickets(days, limit), _FOUND))
    rank = F.row_number().over(Window.partitionBy("incident_id", "opened").orderBy(F.desc("done"), F.desc("change_id")))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= limit).select(
        "incident_id", F.timestamp_micros("opened").alias("opened_at"), "rank", "issue_key", "change_id",
        F.timestamp_micros("done").alias("done_at"))
