"""Position and successor of each row in a per-key order, robust to hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. One
automation ticket can hold a large share of the change log, so that task would
carry it alone. Here the heaviest keys are cut into slices of about equal row
counts that Spark windows independently, and two small per-slice rows stitch
the slices together:

* a *header* row at the start of each slice carries how many rows of the key
  lie in earlier slices, so positions continue across slices (only added when
  positions are asked for);
* a *trailer* row at the end of each slice carries the first row of the key's
  next non-empty slice, so the last row of a slice still sees its successor.

Slices are cut at points (timestamp, first tie-breaker) of a small hashed sample
of the rows, so neither clustered history nor a bulk import at one instant lands
in one task. The sample only places the cuts: which keys are split, and where,
changes the task balance, never the result. Without a hot key the rows go
through one plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HEADER, _ROW, _TRAILER = 0, 1, 2
#: Sampled rows for each slice of a hot key.
_POINTS = 50
#: Most hot keys whose cuts are broadcast; beyond it they are joined by a shuffle.
_BROADCAST_KEYS = 10_000


def _point(order: Sequence[str]) -> Column:
    """A row's place in the order, as far as slices are cut by it."""
    return F.struct(F.unix_micros(order[0]).alias("at"), *[F.col(c).alias("tie") for c in order[1:2]])


def _slice_plan(rows: DataFrame, key: str, order: Sequence[str], hot_key_rows: int,
                rows_per_split: int) -> DataFrame:
    """Per hot key, the sorted points at which its slices begin (``_cuts``)."""
    one_in = max(1, rows_per_split // _POINTS)
    sampled = rows.where(F.pmod(F.xxhash64(*order[:2]), F.lit(one_in)) == 0)
    parts = F.ceil(F.col("_n") * one_in / F.lit(rows_per_split)).cast("int")
    cuts = F.transform(F.sequence(F.lit(0), parts - 1),
                       lambda i: F.get("_points", F.floor(i * F.col("_n") / parts).cast("int")))
    return (
        sampled.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list(_point(order))).alias("_points"))
        .where(F.col("_n") * one_in > hot_key_rows)
        .select(key, F.array_distinct(cuts).alias("_cuts"))
    )


def _cuts_up_to(point: Column) -> Column:
    """How many of the row's sorted ``_cuts`` are not beyond ``point``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(24))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_cuts", at + step - 1) <= point, at + step).otherwise(at))


def sequence_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    hot_key_rows: int,
    rows_per_split: int,
    step_col: str | None = "step",
    next_col: str = "next_ts",
    next_values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the 1-based position (``step_col``) and the next row's timestamp
    (``next_col``, NULL on a key's last row) in the per-key ``order``.

    ``order[0]`` must be a non-null timestamp column; the remaining columns
    break ties. Rows equal in every order column are interchangeable.
    ``next_values`` maps further new columns to the order columns whose value
    they take from the next row.
    """
    leads = {next_col: order[0], **(next_values or {})}
    plan = _slice_plan(rows, key, order, hot_key_rows, rows_per_split)
    hot = plan.limit(_BROADCAST_KEYS + 1).collect()
    if not hot:
        w = Window.partitionBy(key).orderBy(*order)
        out = rows.withColumns({name: F.lead(source).over(w) for name, source in leads.items()})
        return out if step_col is None else out.withColumn(step_col, F.row_number().over(w).cast("int"))
    if len(hot) <= _BROADCAST_KEYS:
        plan = F.broadcast(rows.sparkSession.createDataFrame(hot, plan.schema))
    sliced = (
        rows.join(plan, key, "left")
        .withColumn("_slice", F.when(F.col("_cuts").isNotNull(), _cuts_up_to(_point(order))).otherwise(0))
        .withColumn("_hot", F.col("_cuts").isNotNull())
        .drop("_cuts")
    )

    # One row per non-empty slice of a hot key: its size and first row.
    by_slice = Window.partitionBy(key).orderBy("_slice")
    slices = (
        sliced.where("_hot")
        .groupBy(key, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_first"))
        .select(
            key,
            "_slice",
            F.coalesce(
                F.sum("_n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_before"),
            F.lead("_first").over(by_slice).alias("_next_first"),
        )
    )
    trailers = slices.where(F.col("_next_first").isNotNull()).select(
        key, "_slice", F.lit(_TRAILER).alias("_kind"), "_next_first.*"
    )
    stitched = sliced.withColumn("_kind", F.lit(_ROW)).unionByName(trailers, allowMissingColumns=True)
    if step_col is not None:
        headers = slices.select(key, "_slice", F.lit(_HEADER).alias("_kind"), "_before")
        stitched = stitched.unionByName(headers, allowMissingColumns=True)

    w = Window.partitionBy(key, "_slice").orderBy("_kind", *order)
    out = stitched.withColumns({name: F.lead(source).over(w) for name, source in leads.items()})
    if step_col is not None:
        before = F.first("_before", ignorenulls=True).over(w)
        out = out.withColumn(
            step_col,
            (F.row_number().over(w) + F.coalesce(before - 1, F.lit(0))).cast("int"),
        )
    return out.where(F.col("_kind") == _ROW).drop("_kind", "_slice", "_hot", "_before")
