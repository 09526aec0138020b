"""When a squad's pace changed: its days divided into stretches of steady output."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.durations import day_index
from flowmetrics.operators.changelog import status_rows
from flowmetrics.operators.milestones import milestones
from flowmetrics.operators.tickets import latest_squads
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

#: Costs that differ by less than this share are equal.
_TOLERANCE = 1e-9


def steady_stretches(output: np.ndarray, shortest: int = 14, penalty: float = 3.0) -> list[tuple[int, int]]:
    """Divide days into stretches (first day, day after the last) of at least ``shortest``
    days at the least cost: the squared distance of each day from its stretch's mean, and
    for every stretch ``penalty`` times the logarithm of the number of days times the
    output's noise. Of equal costs fewer stretches win, then earlier borders.
    """
    days = len(output)
    if days < 2 * shortest:
        return [(0, days)]
    noise = np.mean(np.diff(output.astype(float)) ** 2) / 2
    fixed = penalty * np.log(days) * noise
    sums = np.concatenate([[0], np.cumsum(output, dtype=float)])
    squares = np.concatenate([[0], np.cumsum(output.astype(float) ** 2)])
    # the best division of the days from each one on: cost, stretches, first border
    cost, count, border = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    cost[days] = 0
    for day in range(days - shortest, -1, -1):
        ends = np.arange(day + shortest, days + 1)
        total = sums[ends] - sums[day]
        costs = squares[ends] - squares[day] - total**2 / (ends - day) + fixed + cost[ends]
        least = costs.min()
        equal = ends[costs <= least + _TOLERANCE * abs(least)]
        best = equal[np.argmin(count[equal])]
        cost[day], count[day], border[day] = costs[best - day - shortest], count[best] + 1, best
    stretches, day = [], 0
    while day < days:
        stretches.append((day, int(border[day])))
        day = int(border[day])
    return stretches


def _stretches(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` holds a squad's days with output and the span of all days."""
    first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
    output = np.zeros(last - first + 1, np.int64)
    output[rows["day"] - first] = rows["finished"]
    parts = steady_stretches(output)
    dates = lambda at: pd.to_datetime([first + d for d in at], unit="D").date
    return pd.DataFrame({
        "squad": rows["squad"].iloc[0], "from_day": dates(b for b, _ in parts), "to_day": dates(e - 1 for _, e in parts),
        "finished": [output[b:e].sum() for b, e in parts], "per_day": [output[b:e].mean() for b, e in parts]})


def pace_changes(issues: DataFrame, changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad, stretches of days with steady output, with the tickets finished in each
    and their daily mean. The days of the whole log count, also those without output.

    Tickets are counted per squad and day first, so a squad's group has a row per day.
    """
    day = day_index(F.col("changed_at"))
    span = status_rows(changelog, wf).agg(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()
    finished = milestones(changelog, wf).where("started_at IS NOT NULL AND done_at IS NOT NULL")
    daily = (
        finished.select("issue_key", day_index(F.col("done_at")).alias("day"))
        .join(latest_squads(issues), "issue_key", "left")
        .groupBy("squad", "day").agg(F.count(F.lit(1)).alias("finished"))
        .withColumns({"first": span["first"], "last": span["last"]})
    )
    return daily.groupBy("squad").applyInPandas(
        _stretches, "squad string, from_day date, to_day date, finished bigint, per_day double")
