"""Helpers to compare Spark results with rows from an independent engine."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("changelog", "issues", "incidents", "people", "projects", "sprints", "squads")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def duckdb_rows(sql: str, root: Path) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table as a view named after it."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = root / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = normalize(rel.fetchall())
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), normalize(df.collect())


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]], ordered: bool = False):
    cols, rows = spark_rows(spark_df)
    exp_cols, exp_rows = expected
    assert cols == exp_cols
    if ordered:
        assert rows == exp_rows
    else:
        got, want = Counter(rows), Counter(exp_rows)
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        assert got == want, f"missing {missing} extra {extra} ({len(rows)} vs {len(exp_rows)} rows)"
