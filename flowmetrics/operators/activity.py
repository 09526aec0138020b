"""Activity and review times of any period, from small summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.durations import day_index, elapsed_tenths_of_hour
from flowmetrics.functions.rounding import tenths_to_double
from flowmetrics.operators.tickets import latest_squads
from flowmetrics.operators.visits import sequenced_status_rows
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow

#: Sizes of the sketches: distinct tickets within about 1%, ranks of review times within 0.5%.
_TICKET_BITS, _REVIEW_ITEMS = 14, 800


def daily_activity(issues: DataFrame, changelog: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per UTC day and squad with status moves: a sketch of the tickets that moved, how
    many reviews began and have ended, and a sketch of their lengths. Sketches of several
    days merge without loss, and a ticket that moved on all of them still counts once."""
    seq = sequenced_status_rows(changelog, wf)
    review = F.when(F.col("to_status_canon") == wf.review_status, elapsed_tenths_of_hour(F.col("changed_at"), F.col("next_ts")))
    moves = seq.select("issue_key", day_index(F.col("changed_at")).alias("day"), review.alias("review"))
    return moves.join(latest_squads(issues), "issue_key", "left").groupBy("day", "squad").agg(
        F.hll_sketch_agg("issue_key", F.lit(_TICKET_BITS)).alias("tickets"), F.count("review").alias("reviews"),
        F.kll_sketch_agg_bigint("review", F.lit(_REVIEW_ITEMS)).alias("review_tenths"))


def months_and_years(daily: DataFrame) -> DataFrame:
    """Every UTC month and year with activity, as ``period`` and the ``day`` s in it."""
    date = F.date_from_unix_date(F.col("day").cast("int"))
    return daily.select("day").distinct().select(
        F.explode(F.array(F.date_format(date, "yyyy-MM"), F.date_format(date, "yyyy"))).alias("period"), "day")


def period_activity(daily: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Per period and squad, and per period over all squads: distinct tickets that moved,
    reviews, and the median and 85th percentile of their hours.

    ``periods`` names each period's days (``period``, ``day`` as days since 1970); by
    default months and years. Only the daily summaries are read.
    """
    days = daily.join(months_and_years(daily) if periods is None else periods, "day")
    merged = days.groupingSets([["period", "squad"], ["period"]], "period", "squad").agg(
        (F.grouping("squad") == 1).alias("all_squads"), F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("tickets"),
        F.sum("reviews").alias("reviews"), F.kll_merge_agg_bigint("review_tenths").alias("_times"))
    hours = lambda rank: F.when(F.col("reviews") > 0, tenths_to_double(
        F.kll_sketch_get_quantile_bigint("_times", F.lit(rank))))
    return merged.select("period", "all_squads", "squad", "tickets", "reviews", hours(0.5).alias("p50_hours"),
                         hours(0.85).alias("p85_hours"))
