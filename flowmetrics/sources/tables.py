"""Readers for the landed Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under the table's fixed schema.

    Giving the schema skips footer inference and pins the column types; Parquet
    column pruning and filter pushdown still apply to whatever the plan uses.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened workflow tables under one folder, one DataFrame per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def changelog(self) -> DataFrame:
        return self._read("changelog")

    @cached_property
    def issues(self) -> DataFrame:
        return self._read("issues")

    @cached_property
    def incidents(self) -> DataFrame:
        return self._read("incidents")

    @cached_property
    def people(self) -> DataFrame:
        return self._read("people")

    @cached_property
    def projects(self) -> DataFrame:
        return self._read("projects")

    @cached_property
    def sprints(self) -> DataFrame:
        return self._read("sprints")

    @cached_property
    def squads(self) -> DataFrame:
        return self._read("squads")

    @cached_property
    def imported_changes(self) -> DataFrame:
        """History moved over from a retired tracker, in the change log's columns."""
        return self.spark.read.schema(SCHEMAS["changelog"]).parquet(f"{self.root.rstrip('/')}/imported_changes.parquet")
