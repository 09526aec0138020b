"""The refresh on dirty sources: every row has one outcome, and the rest is published."""

from __future__ import annotations

import datetime as dt
import glob

from flowmetrics.plans.clean_refresh import clean_refresh, clean_refresh_outcomes
from flowmetrics.sources.schemas import SOURCE_TABLES
from flowmetrics.sources.tables import read_table
from flowmetrics.sqlfiles import query_sql

import fixtures
from helpers import assert_same_rows, duckdb_rows


def test_outcomes_match_sql(spark, data_root):
    root = data_root / "odd"
    assert_same_rows(clean_refresh_outcomes(spark, str(root)), duckdb_rows(query_sql("clean_refresh"), root))


def test_dirty_rows_are_set_aside_and_the_rest_is_published(spark, scratch):
    base = fixtures.write_tables(spark, f"{scratch}/base")
    dirty = f"{scratch}/dirty"
    for name in SOURCE_TABLES:  # deliberately dirtied copies of the made-up sample
        df = read_table(spark, base, name)
        if name == "issues":
            old = df.where("issue_key = 'PAY-1'").withColumn("updated", df.updated - dt.timedelta(days=1))
            df = df.unionAll(old).unionAll(old).unionAll(df.where("issue_key = 'PAY-2'"))
        elif name == "changelog":
            df = df.unionAll(df.where("change_id = 1001")).unionAll(df.where("change_id = 1001"))
        elif name == "projects":
            df = df.unionAll(spark.createDataFrame([("PPM-9", "Payments again", "PAY", "Funded", "Yes")], df.schema))
        df.write.parquet(f"{dirty}/{name}.parquet")
    before = {name: read_table(spark, dirty, name).count() for name in SOURCE_TABLES}

    for _ in range(2):  # a rerun replaces what the first wrote
        result = clean_refresh(spark, dirty, f"{scratch}/out")
        rows = {(r.table, r.outcome): r.rows for r in result.outcomes.collect()}
        assert (rows["issues", "accepted"], rows["issues", "outdated"], rows["issues", "repeated"]) == (10, 2, 1)
        assert rows["changelog", "repeated"] == 2 and rows["projects", "ambiguous"] == 2
        for name in SOURCE_TABLES:
            assert sum(n for (table, _), n in rows.items() if table == name) == before[name]
        assert result.refresh.published
        aside = spark.read.parquet(f"{scratch}/out/quarantine/issues").select("issue_key", "outcome").collect()
        assert sorted(map(tuple, aside)) == [("PAY-1", "outdated")] * 2 + [("PAY-2", "repeated")]
    text = open(glob.glob(f"{scratch}/out/squad_summary/*.csv")[0], newline="").read()
    assert text.splitlines()[1] == "Payments,5,21.3,3,20.0"
