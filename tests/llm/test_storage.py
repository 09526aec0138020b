"""Stored tables and the disk space that making them takes."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from flowmetrics.llm.storage import stored


def shuffled(spark) -> set[Path]:
    folder = Path(spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir()))
    return set(folder.glob("blockmgr-*/*/shuffle_*.data"))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    numbers = spark.range(1000).repartition(4, "id")
    before = shuffled(spark)
    numbers.write.format("noop").mode("overwrite").save()
    assert shuffled(spark) - before
    before = shuffled(spark)
    table = stored(numbers, "numbers")
    assert shuffled(spark) - before == set()
    assert table.agg(F.sum("id")).first()[0] == 499_500
