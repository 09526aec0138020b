"""Work sessions kept current as change-log rows arrive.

Spark's state holds the changes of every ticket and day. A late row changes the sessions
of its day, and reading joins the days, so it can extend a session or join two into one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.operators.sessions import GAP_HOURS, joined_sessions, sessions_by_day
from flowmetrics.streaming.upserts import latest_rows, upsert_batch
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

_KEYS, _COLS = ["issue_key", "day"], ["sessions"]
_SCHEMA = ("issue_key string, day bigint, sessions array<struct<begun: bigint, ended: bigint, changes: bigint, "
           "moves: bigint, people: array<string>>>")


def start_work_sessions(changelog_stream: DataFrame, table_path: str, checkpoint: str, gap_hours: int = GAP_HOURS,
                        wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True, compact_every: int = 10,
                        interval: str = "1 minute") -> StreamingQuery:
    """Keep the sessions of every ticket and day at ``table_path``."""
    writer = sessions_by_day(changelog_stream, gap_hours, wf).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(partial(upsert_batch, table_path, _KEYS, _COLS, _SCHEMA, compact_every))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_work_sessions(spark: SparkSession, table_path: str, gap_hours: int = GAP_HOURS) -> DataFrame:
    """All sessions so far; ``gap_hours`` must be that of the stream."""
    return joined_sessions(latest_rows(spark, table_path, _KEYS, _COLS, _SCHEMA), gap_hours)
