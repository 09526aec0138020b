"""Plain-SQL statements of what each query returns, kept beside the code.

Each ``<package>/sql/<query>.sql`` is one self-contained SELECT over the
workflow tables registered as views under their own names (DuckDB dialect).
The test suite runs them on an independent engine and compares the rows with
the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators/sql", "plans/sql", "streaming/sql")


def sql_names() -> list[str]:
    """Names of every query that has a SQL statement."""
    names = []
    for folder in _FOLDERS:
        d = _ROOT / folder
        if d.is_dir():
            names.extend(sorted(p.stem for p in d.glob("*.sql")))
    return names


def query_sql(name: str) -> str:
    """The SQL text for ``name``."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    raise KeyError(name)
