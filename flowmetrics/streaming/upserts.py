"""Tables that a stream keeps current: upserts by batch, and snapshots that each batch
derives from the one before. A replayed batch writes its own folder again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.sources.outputs import committed_children, remove_own_output


def log_path(path: str) -> str:
    return f"{path.rstrip('/')}/log"


def _compacted_path(path: str) -> str:
    return f"{path.rstrip('/')}/compacted"


def latest_rows(spark: SparkSession, path: str, keys: list[str], cols: list[str], schema: str,
            upto_batch: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """Latest row per key: the newest compacted snapshot, overridden by any
    batch written after it (up to ``upto_batch`` when given). With ``only``
    (a frame of some key columns), the rows of other keys are dropped before the merge,
    so only the rows of those keys are moved."""
    snapshots = [int(n.split("=", 1)[1]) for n in committed_children(spark, _compacted_path(path), "upto=")]
    if upto_batch is not None:
        snapshots = [b for b in snapshots if b <= upto_batch]
    base_batch = snapshots[-1] if snapshots else None
    parts = []
    if base_batch is not None:
        base = spark.read.schema(schema).parquet(f"{_compacted_path(path)}/upto={base_batch:012d}")
        parts.append(base.withColumn("batch_id", F.lit(base_batch).cast("long")))
    # Only the committed batches after the snapshot are listed and read, so
    # the work of a read does not grow with the number of past batches.
    batches = [int(n.split("=", 1)[1]) for n in committed_children(spark, log_path(path), "batch_id=")]
    batches = [b for b in batches
               if (base_batch is None or b > base_batch) and (upto_batch is None or b <= upto_batch)]
    if batches:
        log = spark.read.schema(schema).option("basePath", log_path(path)).parquet(
            *[f"{log_path(path)}/batch_id={b:012d}" for b in batches])
        parts.append(log.select(*keys, *cols, F.col("batch_id").cast("long").alias("batch_id")))
    if not parts:
        return spark.createDataFrame([], schema)
    if only is not None:
        parts = [part.join(only, only.columns, "left_semi") for part in parts]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def upsert_batch(path: str, keys: list[str], cols: list[str], schema: str, compact_every: int,
                  batch: DataFrame, batch_id: int) -> None:
    """Append one micro-batch of updated keys; every ``compact_every`` batches
    also write a compacted snapshot so reads stay proportional to the keys."""
    batch.write.mode("overwrite").parquet(f"{log_path(path)}/batch_id={batch_id:012d}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        latest_rows(batch.sparkSession, path, keys, cols, schema, upto_batch=batch_id).write.mode(
            "overwrite").parquet(f"{_compacted_path(path)}/upto={batch_id:012d}")


class BatchSnapshots:
    """What a stream keeps between batches, as one folder per batch under ``path``.

    The folders written here are removed once two newer ones exist, so that a replay of
    the last batch still finds the one before it."""

    def __init__(self, path: str, schema: str):
        self.path, self.schema, self._written = path.rstrip("/"), schema, []

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id:012d}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The snapshot that batch ``batch_id`` starts from; empty for the first."""
        done = [n for n in committed_children(spark, self.path, "batch_id=") if n < f"batch_id={batch_id:012d}"]
        if not done:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{done[-1]}")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the snapshot of a batch and read it back."""
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(self._folder(batch_id))
        self._written.append(batch_id)
        for old in [b for b in self._written if b < batch_id - 1]:
            remove_own_output(spark, self._folder(old))
            self._written.remove(old)
        return spark.read.schema(self.schema).parquet(self._folder(batch_id))
