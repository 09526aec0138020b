"""Every query with a SQL statement returns exactly the rows of that statement,
run on DuckDB over the same tables: on a regular sample and on a dirty one
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from flowmetrics.plans import jobs
from flowmetrics.sqlfiles import query_sql, sql_names

from helpers import assert_same_rows, duckdb_rows

BATCH_JOBS = sorted(n for n in sql_names() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql(spark, data_root, name, folder):
    root = data_root / folder
    df = getattr(jobs, name)(spark, str(root))
    assert_same_rows(df, duckdb_rows(query_sql(name), root))
