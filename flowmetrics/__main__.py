"""Command line: run the delivery refresh or print one report.

    python -m flowmetrics refresh TABLES_DIR OUT_DIR
    python -m flowmetrics report NAME TABLES_DIR [--csv OUT_DIR]

``TABLES_DIR`` holds ``<table>.parquet`` for the workflow tables. The refresh
exits with status 1 when a reconciliation check fails (nothing is published).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from flowmetrics.plans import jobs
from flowmetrics.plans.refresh import delivery_refresh
from flowmetrics.sources.csv import write_csv


def _reports() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run it, and return the exit status."""
    parser = argparse.ArgumentParser(prog="flowmetrics")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="model, reconcile and publish the dashboard extracts")
    refresh.add_argument("tables")
    refresh.add_argument("out")
    report = sub.add_parser("report", help="print or export one report")
    report.add_argument("name", choices=_reports())
    report.add_argument("tables")
    report.add_argument("--csv", help="write the report as a CSV extract to this folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"flowmetrics-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = delivery_refresh(spark, args.tables, args.out)
        result.checks.show(truncate=False)
        return 0 if result.published else 1
    df = getattr(jobs, args.name)(spark, args.tables)
    if args.csv:
        write_csv(df, args.csv, single_file=False)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
