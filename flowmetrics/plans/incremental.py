"""Keyed snapshot tables kept current from arriving rows.

Each run covers the rows that arrived up to a high-water mark ``upto``
(change-log rows by ``ingested_at``, ticket snapshots by ``updated``), starting
from the previous committed snapshot. The result is written as a new snapshot
folder ``mark=<upto>`` and becomes visible only when Spark's commit marker
lands, so a crashed run leaves the previous snapshot in force, and re-running
a mark rebuilds the same content from the same previous snapshot.

Work per run follows what arrived, not the whole history of the tickets it
touches, which matters when one automation ticket is touched by every batch:

* Facts keep per-ticket milestones (first start, first done, rework) as state.
  They are ``min``/``max`` aggregates, so the stored state merged with an
  aggregate of the newly arrived rows equals the aggregate over all rows.
* A late change-log row can only alter visits from the last stored visit that
  began before it. Visits keep their start time, and only that tail of each
  touched ticket is recomputed from the log and replaced.

Carrying untouched keys over is a scan of the previous snapshot; a table
format with MERGE (Delta Lake, Iceberg) would rewrite only touched files.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.operators import tickets, visits
from flowmetrics.operators.milestones import milestones
from flowmetrics.sources.outputs import committed_children
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

FACTS_SCHEMA = ("issue_key string, squad string, sprint string, issue_type string, assignee_id string, "
                "cycle_time_hours double, is_rework int, is_priority string")
VISITS_SCHEMA = "issue_key string, status string, hours_in_status double"
_VISITS_STORED = VISITS_SCHEMA + ", entered_at timestamp"
_MILESTONES = "issue_key string, started_at timestamp, done_at timestamp, is_rework int"


def _mark_name(upto_micros: int) -> str:
    return f"mark={upto_micros:020d}"


def _columns(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


class SnapshotStore:
    """Snapshots of one keyed table under ``path``, one folder per mark.

    ``schema`` is what readers see; ``stored`` may add bookkeeping columns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "issue_key",
                 stored: str | None = None):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema, self.stored = schema, stored or schema

    def marks(self) -> list[int]:
        return [int(n.split("=", 1)[1]) for n in committed_children(self.spark, self.path, "mark=")]

    def last_mark(self) -> int | None:
        marks = self.marks()
        return marks[-1] if marks else None

    def previous_mark(self, upto_micros: int) -> int | None:
        return max([m for m in self.marks() if m < upto_micros], default=None)

    def _read_stored(self, mark: int | None) -> DataFrame:
        if mark is None:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(f"{self.path}/{_mark_name(mark)}")

    def previous(self, upto_micros: int) -> DataFrame:
        """The stored snapshot a run for ``upto`` starts from (empty at first)."""
        return self._read_stored(self.previous_mark(upto_micros))

    def read(self, mark: int | None = None) -> DataFrame:
        """The snapshot at ``mark`` (default: the latest); empty before the first run."""
        mark = self.last_mark() if mark is None else mark
        return self._read_stored(mark).select(*_columns(self.schema))

    def write(self, upto_micros: int, kept: DataFrame, fresh: DataFrame) -> int:
        cols = _columns(self.stored)
        kept.select(*cols).unionByName(fresh.select(*cols)).write.mode("overwrite").parquet(
            f"{self.path}/{_mark_name(upto_micros)}"
        )
        return upto_micros

    def merge(self, upto_micros: int, touched: DataFrame, fresh: DataFrame) -> int:
        """The previous snapshot without the touched keys, plus ``fresh``."""
        kept = self.previous(upto_micros).join(touched, self.key, "left_anti")
        return self.write(upto_micros, kept, fresh)


def _instant(micros: int):
    """A timestamp literal, so that a bound on a column reaches the scan."""
    return F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros))


def _arrived(df: DataFrame, col: str, since: int | None, upto: int) -> DataFrame:
    cond = F.col(col) <= _instant(upto)
    if since is not None:
        cond = cond & (F.col(col) > _instant(since))
    return df.where(cond)


def _so_far(df: DataFrame, col: str, upto: int) -> DataFrame:
    return df.where(F.col(col) <= _instant(upto))


def facts_store(spark: SparkSession, path: str) -> SnapshotStore:
    """The stored ticket facts table at ``path``."""
    return SnapshotStore(spark, path, FACTS_SCHEMA)


def visits_store(spark: SparkSession, path: str) -> SnapshotStore:
    """The stored time-in-status visits at ``path`` (kept with each visit's start)."""
    return SnapshotStore(spark, path, VISITS_SCHEMA, stored=_VISITS_STORED)


def upsert_ticket_facts(store: SnapshotStore, issues: DataFrame, changelog: DataFrame,
                        projects: DataFrame, upto_micros: int,
                        wf: Workflow = DEFAULT_WORKFLOW) -> int:
    """Bring the stored ticket facts up to ``upto`` (microseconds since epoch).

    Every key with new change-log rows or new snapshots gets all its fact rows
    rebuilt from its snapshots so far and its merged milestones.
    """
    state = SnapshotStore(store.spark, f"{store.path}/_milestones", _MILESTONES)
    since = store.previous_mark(upto_micros)
    new_log = _arrived(changelog, "ingested_at", since, upto_micros)
    touched = (
        new_log.select("issue_key")
        .unionByName(_arrived(issues, "updated", since, upto_micros).select("issue_key"))
        .distinct()
    )
    merged = (
        state.previous(upto_micros).join(touched, "issue_key", "left_semi")
        .unionByName(milestones(new_log, wf))
        .groupBy("issue_key")
        .agg(F.min("started_at").alias("started_at"), F.min("done_at").alias("done_at"),
             F.max("is_rework").alias("is_rework"))
    )
    state.merge(upto_micros, touched, merged)
    merged = state.read(upto_micros).join(touched, "issue_key", "left_semi")
    snaps = _so_far(issues, "updated", upto_micros).join(touched, "issue_key", "left_semi")
    fresh = tickets.ticket_facts_with_milestones(snaps, merged, projects).select(*tickets.FACT_COLUMNS)
    return store.merge(upto_micros, touched, fresh)


def upsert_status_visits(store: SnapshotStore, changelog: DataFrame, upto_micros: int,
                         wf: Workflow = DEFAULT_WORKFLOW) -> int:
    """Bring the stored time-in-status visits up to ``upto``.

    For each ticket with new status rows, the anchor is the start of its last
    stored visit that began before the earliest new row. Visits before the
    anchor cannot change; visits from the anchor on are recomputed from the
    log and replaced. A ticket with no such visit is recomputed whole.
    """
    prev = store.previous(upto_micros)
    since = store.previous_mark(upto_micros)
    arrived = _arrived(changelog, "ingested_at", since, upto_micros).where(F.col("field") == wf.status_field)
    first_new = arrived.groupBy("issue_key").agg(F.min("changed_at").alias("_first_new"))
    anchors = (
        first_new.join(prev.select("issue_key", "entered_at"), "issue_key", "left")
        .groupBy("issue_key")
        .agg(F.max(F.when(F.col("entered_at") < F.col("_first_new"), F.col("entered_at"))).alias("_anchor"))
        .withColumn("_touched", F.lit(True))
    )
    log = (
        _so_far(changelog, "ingested_at", upto_micros)
        .join(anchors, "issue_key", "inner")
        .where(F.col("_anchor").isNull() | (F.col("changed_at") >= F.col("_anchor")))
        .drop("_anchor", "_touched")
    )
    kept = (
        prev.join(anchors, "issue_key", "left")
        .where(F.col("_touched").isNull()
               | (F.col("_anchor").isNotNull() & (F.col("entered_at") < F.col("_anchor"))))
    )
    return store.write(upto_micros, kept, visits.time_in_status_with_entry(log, wf))


def pending_marks(store: SnapshotStore, marks: list[int]) -> list[int]:
    """The marks still to run after a stop: those past the last committed one."""
    last = store.last_mark()
    return sorted(m for m in marks if last is None or m > last)
