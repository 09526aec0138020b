"""CSV extracts: the dashboard's exchange format.

Extracts have a header row, CRLF line ends, quoting only where needed, ISO-8601
timestamps and empty cells for NULL. Readers apply a fixed schema, check the
header against it and fail on the first malformed row instead of loading
partly or with NULLs in place of bad values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from flowmetrics.sources.outputs import check_replaceable
from flowmetrics.sources.schemas import SCHEMAS, SOURCE_TABLES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Tables with a free-text column, whose cells may hold line breaks.
FREE_TEXT_TABLES = ("issues",)

# Shared by reader and writer. Quotes are doubled inside quoted cells (RFC 4180),
# and leading or trailing spaces are data: a label like 'Staging ' must survive.
_COMMON = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Spark reads a quoted empty cell ("") as NULL when NULL is written as an empty
# cell. The reader maps quoted empties to this private-use character instead
# and turns it back into '' for string columns, so '' and NULL both survive.
_EMPTY_MARK = "\ue000"


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as a CSV extract at ``path``, replacing an earlier one.

    ``single_file`` coalesces to one part file; use it only for reports whose
    size is bounded by dimension cardinalities. Large extracts keep their
    partitions: after a global ``orderBy`` the part files are range partitions
    in order, so reading them in name order gives the sorted extract.
    A DataFrame with no rows still writes its header. Only an earlier output
    (or an absent or empty folder) is replaced.
    """
    check_replaceable(df.sparkSession, path)
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_COMMON)
        .option("lineSep", "\r\n")
        .option("timestampFormat", WRITE_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV extract under a fixed schema; fails on a malformed file.

    The header must carry the schema's column names (``enforceSchema=false``);
    empty cells become NULL; any value that does not parse as its column's type
    aborts the job (``FAILFAST``). Line ends may be LF or CRLF, and quoted
    cells may span lines. Without ``multi_line`` no cell may, and many tasks can
    share a file.
    """
    raw = (
        spark.read.options(**_COMMON)
        .option("multiLine", multi_line)
        .option("emptyValue", _EMPTY_MARK)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def ingest_csv_exports(
    spark: SparkSession,
    csv_root: str,
    out_root: str,
    tables: tuple[str, ...] = SOURCE_TABLES,
) -> DataFrame:
    """Load the raw CSV exports under their fixed schemas into typed Parquet tables.

    Reads ``<csv_root>/<table>`` for each table, writes ``<out_root>/<table>.parquet``
    (the write parses every column, so a bad value anywhere fails the job) and
    returns ``table, rows`` with the number of data rows loaded per table,
    counted from the typed tables the model will read.
    """
    counts = []
    for name in tables:
        typed = read_csv(spark, f"{csv_root.rstrip('/')}/{name}", SCHEMAS[name],
                         multi_line=name in FREE_TEXT_TABLES)
        target = f"{out_root.rstrip('/')}/{name}.parquet"
        check_replaceable(spark, target)
        typed.write.mode("overwrite").parquet(target)
        counts.append(
            spark.read.schema(SCHEMAS[name]).parquet(target)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), F.col("rows"))
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
