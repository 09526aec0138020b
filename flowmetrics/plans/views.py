"""The layered model as named SQL views, for users who query with SQL.

Six views, each defined in SQL on the ones before it: canonical_changelog,
cycle_time, time_in_status, rework_flag, issue_priority and ticket_facts. They
are views, not copies: every query re-reads the base tables ``changelog``,
``issues`` and ``projects`` by name, so later contents show through.

``ticket_facts`` takes its priority flag by joining issues to projects on the
key prefix itself (the rule ``issue_priority`` states) instead of joining
issues to the ``issue_priority`` view on the ticket key: that self-join would
square the rows of a repeated ticket key.

``time_in_status`` splits the largest tickets into slices, as the
DataFrame operator does, so one very busy ticket never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.sources.schemas import SCHEMAS
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def _canon(col: str, wf: Workflow) -> str:
    parts = []
    for canon, raws in wf.canonical_groups().items():
        labels = ", ".join("'" + r.replace("'", "''") + "'" for r in raws)
        parts.append(f"WHEN {col} IN ({labels}) THEN '{canon}'")
    return "CASE " + " ".join(parts) + f" ELSE {col} END"


def _tenths(micros: str) -> str:
    q = f"((2 * abs({micros}) + 360000000) div 720000000)"
    return f"(CASE WHEN {micros} < 0 THEN -{q} ELSE {q} END)"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _time_in_status_sql(wf: Workflow, visit: str) -> str:
    """Visits with hot tickets cut into slices, as the DataFrame operator does: a hashed
    sample of the moves gives the points, by time and change number, at which a busy
    ticket's slices begin, so that many moves at one instant are cut too. A trailer row
    per slice carries the next slice's first move, so the last visit of each slice still
    sees its successor."""
    one_in = max(1, wf.rows_per_split // 50)
    point = "named_struct('at', changed_at, 'tie', change_id)"
    return f"""
            WITH moves AS (
                SELECT issue_key, to_status_canon, from_status_canon, changed_at, change_id FROM canonical_changelog
            ), sampled AS (
                SELECT issue_key, points, CAST(CEIL(SIZE(points) * {one_in} / {wf.rows_per_split}) AS INT) AS parts
                FROM (SELECT issue_key, SORT_ARRAY(COLLECT_LIST({point})) AS points
                      FROM moves WHERE PMOD(XXHASH64(changed_at, change_id), {one_in}) = 0 GROUP BY issue_key)
                WHERE SIZE(points) * {one_in} > {wf.hot_key_rows}
            ), hot AS (
                SELECT issue_key, TRANSFORM(SEQUENCE(0, parts - 1), i -> points[CAST(FLOOR(i * SIZE(points) / parts) AS INT)]) AS cuts
                FROM sampled
            ), sliced AS (
                SELECT m.*, h.cuts IS NOT NULL AS hot,
                       CASE WHEN h.cuts IS NULL THEN 0 ELSE SIZE(FILTER(h.cuts, c -> c <= {point})) END AS slice
                FROM moves m LEFT JOIN hot h ON h.issue_key = m.issue_key
            ), trailers AS (
                SELECT issue_key, slice, next_first FROM (
                    SELECT issue_key, slice, LEAD(first_move) OVER (PARTITION BY issue_key ORDER BY slice) AS next_first
                    FROM (SELECT issue_key, slice, MIN(changed_at) AS first_move FROM sliced WHERE hot
                          GROUP BY issue_key, slice))
                WHERE next_first IS NOT NULL
            ), stitched AS (
                SELECT issue_key, slice, 1 AS kind, to_status_canon, from_status_canon, changed_at, change_id
                FROM sliced
                UNION ALL
                SELECT issue_key, slice, 2 AS kind, NULL, NULL, next_first, NULL FROM trailers
            )
            SELECT issue_key, to_status_canon AS status, CAST({visit} AS DOUBLE) / 10.0D AS hours_in_status
            FROM (SELECT *, LEAD(changed_at) OVER (PARTITION BY issue_key, slice
                         ORDER BY kind, changed_at, change_id, from_status_canon, to_status_canon) AS next_ts
                  FROM stitched)
            WHERE kind = 1"""


def view_statements(wf: Workflow = DEFAULT_WORKFLOW) -> list[tuple[str, str]]:
    """(view name, SELECT) pairs in dependency order."""
    start, review, done = _q(wf.start_status), _q(wf.review_status), _q(wf.done_status)
    cycle = _tenths("timestampdiff(MICROSECOND, started_at, done_at)")
    visit = _tenths("timestampdiff(MICROSECOND, changed_at, next_ts)")
    return [
        ("canonical_changelog", f"""
            SELECT issue_key, {_canon('to_status', wf)} AS to_status_canon,
                   {_canon('from_status', wf)} AS from_status_canon, changed_at, change_id
            FROM changelog WHERE field = {_q(wf.status_field)}"""),
        ("cycle_time", f"""
            SELECT issue_key, started_at, done_at, CAST({cycle} AS DOUBLE) / 10.0D AS cycle_time_hours
            FROM (SELECT issue_key,
                         MIN(CASE WHEN to_status_canon = {start} THEN changed_at END) AS started_at,
                         MIN(CASE WHEN to_status_canon = {done} THEN changed_at END) AS done_at
                  FROM canonical_changelog GROUP BY issue_key)
            WHERE done_at IS NOT NULL"""),
        ("time_in_status", _time_in_status_sql(wf, visit)),
        ("rework_flag", f"""
            SELECT issue_key,
                   MAX(CASE WHEN from_status_canon = {review} AND to_status_canon = {start} THEN 1 ELSE 0 END)
                       AS is_rework
            FROM canonical_changelog GROUP BY issue_key"""),
        ("issue_priority", """
            SELECT i.issue_key, split_part(i.issue_key, '-', 1) AS project_key, p.is_priority
            FROM issues i LEFT JOIN projects p ON p.project_key = split_part(i.issue_key, '-', 1)"""),
        ("ticket_facts", """
            SELECT i.issue_key, i.squad, i.sprint, i.issue_type, i.assignee_id, c.cycle_time_hours,
                   COALESCE(r.is_rework, 0) AS is_rework, p.is_priority
            FROM issues i
            LEFT JOIN projects p ON p.project_key = split_part(i.issue_key, '-', 1)
            LEFT JOIN cycle_time c ON c.issue_key = i.issue_key
            LEFT JOIN rework_flag r ON r.issue_key = i.issue_key"""),
    ]


def register_views(spark: SparkSession, wf: Workflow = DEFAULT_WORKFLOW) -> list[str]:
    """Create or replace the six model views over the session's ``changelog``,
    ``issues`` and ``projects`` tables or views; returns the view names."""
    names = []
    for name, select in view_statements(wf):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {select}")
        names.append(name)
    return names


def register_base_tables(spark: SparkSession, root: str,
                         names: tuple[str, ...] = ("changelog", "issues", "projects")) -> None:
    """Expose the landed tables under ``root`` as session views named after them.
    The views hold the path, not a list of files, so rows that land later show through."""
    for name in names:
        path = f"{root.rstrip('/')}/{name}.parquet".replace("`", "``")
        columns = ", ".join(f"`{c}`" for c in SCHEMAS[name].names)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")


def warehouse_views(spark: SparkSession, root: str, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Register the base tables and the six model views; return ``ticket_facts``."""
    register_base_tables(spark, root)
    register_views(spark, wf)
    return spark.table("ticket_facts")
