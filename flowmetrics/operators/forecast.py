"""When the open work will be done, judged by each squad's recent output."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.durations import day_index
from flowmetrics.operators.changelog import STATUS_ORDER, status_rows
from flowmetrics.operators.milestones import milestone_columns
from flowmetrics.operators.tickets import latest_squads
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

HISTORY_DAYS = 84
#: Work is counted in units so that no more than so many are open.
_UNITS = 100_000
#: So many days' output in such units is too coarse to add up, but close to normal.
_MANY_DAYS = 1000


def days_needed(daily: np.ndarray, work: int, chances: tuple[float, ...]) -> list[int]:
    """The fewest days after which ``work`` is done with each of the ``chances``, if every
    day's output is drawn at random from ``daily``.

    The output of twice as many days has the distribution of one half added to the other,
    so a few doublings reach any horizon. Everything beyond ``work`` counts as done.
    """
    if work > max(_UNITS, _MANY_DAYS * daily.mean()):
        # n days bring n * mean, less as many deviations times sqrt(n) as the chance asks for
        short = np.array([NormalDist().inv_cdf(chance) for chance in chances]) * daily.std()
        root = (short + np.sqrt(short**2 + 4 * daily.mean() * work)) / (2 * daily.mean())
        return np.ceil(root**2).astype(int).tolist()
    unit = -(-work // _UNITS)
    work, daily = -(-work // unit), np.rint(daily / unit).astype(int)
    size = 1 << (2 * work + 1).bit_length()

    def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The chances of each amount of unfinished work's worth; what is missing from 1 is done."""
        both = np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[:work]
        return np.maximum(both, 0)

    steps = [np.bincount(daily[daily < work], minlength=work)[:work] / len(daily)]
    while steps[-1].sum() > 1 - max(chances):
        steps.append(added(steps[-1], steps[-1]))
    found = []
    for chance in chances:
        days, so_far = 0, np.zeros(work)
        so_far[0] = 1
        for power in reversed(range(len(steps))):
            further = added(so_far, steps[power])
            if 1 - further.sum() < chance - 1e-9:
                days, so_far = days + (1 << power), further
        found.append(days + 1)
    return found


def _forecast(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` holds a squad's days with output; a missing day stands for open tickets."""
    past = rows[rows["day"].notna()]
    open_tickets, finished = int(rows["open"].sum()), int(past["finished"].sum())
    daily = np.zeros(HISTORY_DAYS, np.int64)
    daily[: len(past)] = past["finished"]
    days = days_needed(daily, open_tickets, (0.50, 0.85)) if finished and open_tickets else [None, None]
    return pd.DataFrame({"squad": [rows["squad"].iloc[0]], "open_tickets": [open_tickets], "finished": [finished],
                         "p50_days": [days[0]], "p85_days": [days[1]]})


def delivery_forecast(issues: DataFrame, changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per squad with open tickets: how many there are, what it finished in the last
    ``HISTORY_DAYS`` days, and the days it needs at even odds and at 85%.

    Tickets are counted per squad and day first, so a squad's group has a row per day.
    """
    rows = status_rows(changelog, wf)
    last = F.max_by("to_status_canon", F.struct(*STATUS_ORDER)).alias("last")
    tickets = latest_squads(issues).join(rows.groupBy("issue_key").agg(*milestone_columns(wf), last), "issue_key", "left")
    today = rows.agg(F.max(day_index(F.col("changed_at")))).scalar()
    done = F.when(F.col("started_at").isNotNull(), day_index(F.col("done_at")))
    recent = F.when((done >= today - HISTORY_DAYS) & (done < today), done)
    is_open = ~F.coalesce(F.col("last").isin(wf.done_status, wf.dismissed_status), F.lit(False))
    counts = tickets.select("squad", recent.alias("day"), is_open.cast("long").alias("open")).groupBy("squad", "day").agg(
        F.sum("open").alias("open"), F.count(F.lit(1)).alias("finished"))
    return counts.groupBy("squad").applyInPandas(
        _forecast, "squad string, open_tickets bigint, finished bigint, p50_days bigint, p85_days bigint").where(
        "open_tickets > 0")
