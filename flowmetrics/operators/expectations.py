"""How long work takes and how much is left, with tickets that are not finished counted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.durations import elapsed_micros, elapsed_tenths_of_hour
from flowmetrics.functions.labels import canonical_status
from flowmetrics.functions.rounding import tenths_to_double
from flowmetrics.operators.changelog import STATUS_ORDER, status_rows
from flowmetrics.operators.milestones import milestone_columns
from flowmetrics.operators.ordering import sequence_by_key
from flowmetrics.operators.tickets import latest_squads
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

#: Shares that differ by less than this are equal.
_TOLERANCE = 1e-9
_MICROS_PER_HOUR = 3_600_000_000


def time_to_done(issues: DataFrame, changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad: tickets started and finished, and the hours after which half and 85% of
    started work is done.

    Unfinished tickets count for as long as they have run, up to their dismissal or the
    end of the log; leaving them out would make slow squads look fast. The share still
    open falls at each run time by the tickets finished then, relative to all that ran
    at least as long. Tickets are counted per squad and run time first, so the running
    product is over the distinct run times of a squad, however many tickets it has.
    """
    rows = status_rows(changelog, wf)
    last = F.max_by(F.struct("to_status_canon", "changed_at"), F.struct(*STATUS_ORDER)).alias("last")
    end = F.when(F.col("last.to_status_canon") == wf.dismissed_status, F.col("last.changed_at")).otherwise(
        rows.agg(F.max("changed_at")).scalar())
    runs = (
        rows.groupBy("issue_key").agg(*milestone_columns(wf), last)
        .where("started_at IS NOT NULL AND (done_at IS NULL OR done_at >= started_at)")
        .select("issue_key", F.col("done_at").isNotNull().cast("long").alias("done"),
                elapsed_tenths_of_hour(F.col("started_at"), F.coalesce("done_at", end)).alias("tenths"))
    )
    counts = runs.join(latest_squads(issues), "issue_key", "left").groupBy("squad", "tenths").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("done").alias("_done"))
    by_time = Window.partitionBy("squad").orderBy("tenths")
    running = F.sum("_n").over(by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # the product as a sum of logarithms; it is 0 once all that ran so long are done
    falls = F.when(F.col("_done") < running, F.log1p(-F.col("_done") / running)).otherwise(F.lit(-1e9))
    shares = counts.withColumn("_fall", falls).withColumn(
        "_open", F.exp(F.sum("_fall").over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    reached = lambda share: tenths_to_double(F.min(F.when(F.col("_open") <= share + _TOLERANCE, F.col("tenths"))))
    return shares.groupBy("squad").agg(
        F.sum("_n").alias("started"), F.sum("_done").alias("finished"), reached(0.50).alias("p50_hours"),
        reached(0.15).alias("p85_hours"))


def _hours_left(ends: tuple[str, ...]):
    def solve(moves: pd.DataFrame) -> pd.DataFrame:
        """Solve one squad's chain; ``moves`` has a row per status and following status."""
        totals = moves.groupby("status", dropna=False)[["n", "micros"]].sum()
        totals = totals[[s not in ends for s in totals.index]]
        place = {None if pd.isna(s) else s: i for i, s in enumerate(totals.index)}
        size = len(place)
        chain, leaves = np.zeros((size, size)), np.zeros(size, bool)
        for status, following, n in zip(moves["status"], moves["next_status"], moves["n"]):
            at, to = (place.get(None if pd.isna(s) else s) for s in (status, following))
            if at is not None and to is not None:
                chain[at, to] += n / totals["n"].iloc[at]
            elif at is not None:
                leaves[at] = True
        reach = np.eye(size, dtype=bool) | (chain > 0)
        for _ in range(size.bit_length()):  # each step doubles the length of the paths
            reach = reach @ reach
        escapes = (reach & leaves).any(axis=1)
        safe = ~(reach & ~escapes).any(axis=1)
        stay = totals["micros"].to_numpy(float) / totals["n"].to_numpy() / _MICROS_PER_HOUR
        left = np.full(size, np.nan)
        left[safe] = np.linalg.solve(np.eye(safe.sum()) - chain[np.ix_(safe, safe)], stay[safe])
        return pd.DataFrame({
            "squad": moves["squad"].iloc[0], "status": list(place), "visits": totals["n"].to_numpy(),
            "hours_per_visit": stay, "hours_left": [None if np.isnan(x) else x for x in left]})

    return solve


def hours_left_by_status(issues: DataFrame, changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad and status: visits, their mean length, and the expected hours until a
    ticket there is finished or dismissed, with every return to earlier work included.

    The hours left in a status are its mean visit plus the hours left in whichever status
    follows, weighted by how often it does. They are null where tickets can get to
    statuses that only lead to each other. Visits are counted per pair of statuses
    before a squad's equations are solved together, so a squad's group has a row per
    pair of labels.
    """
    rows = status_rows(changelog, wf).dropDuplicates(["change_id"])
    seq = sequence_by_key(rows, "issue_key", STATUS_ORDER, hot_key_rows=wf.hot_key_rows, rows_per_split=wf.rows_per_split,
                          step_col=None, next_values={"next_status": "to_status"})
    moves = seq.where("next_ts IS NOT NULL").select(
        "issue_key", F.col("to_status_canon").alias("status"), canonical_status(F.col("next_status"), wf).alias("next_status"),
        elapsed_micros(F.col("changed_at"), F.col("next_ts")).alias("micros"))
    pairs = (
        moves.groupBy("issue_key", "status", "next_status").agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("micros"))
        .join(latest_squads(issues), "issue_key", "left")
        .groupBy("squad", "status", "next_status").agg(F.sum("n").alias("n"), F.sum("micros").alias("micros"))
    )
    return pairs.groupBy("squad").applyInPandas(
        _hours_left((wf.done_status, wf.dismissed_status)),
        "squad string, status string, visits bigint, hours_per_visit double, hours_left double")
