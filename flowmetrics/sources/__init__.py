"""Typed schemas and the readers and writers for the workflow tables."""

from flowmetrics.sources.schemas import SCHEMAS, SOURCE_TABLES
from flowmetrics.sources.tables import Tables, read_table
from flowmetrics.sources.csv import read_csv, write_csv, ingest_csv_exports

__all__ = [
    "SCHEMAS",
    "SOURCE_TABLES",
    "Tables",
    "read_table",
    "read_csv",
    "write_csv",
    "ingest_csv_exports",
]
