"""Sequences of statuses that many tickets go through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.labels import canonical_status
from flowmetrics.operators.changelog import STATUS_ORDER, status_rows
from flowmetrics.operators.ordering import sequence_by_key
from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def common_routes(changelog: DataFrame, least_share: float = 0.01, least_tickets: int = 2,
                  wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Runs of two or more statuses that follow each other directly in at least
    ``least_tickets`` tickets and ``least_share`` of all, with how many tickets take each.

    Routes grow by one status at a time. A route can only be common if it is still common
    without its first and without its last status, so two places next to each other join
    to a longer route only where both are common. Places of a ticket are separate rows,
    so one with a very long history is spread over many tasks. Each length is written to
    the checkpoint folder before the next one is built from it.
    """
    rows = status_rows(changelog, wf).dropDuplicates(["change_id"])
    wanted = F.greatest(F.lit(float(least_tickets)), F.count_distinct("issue_key") * least_share)
    bound = rows.agg(wanted).first()[0]
    seq = sequence_by_key(rows, "issue_key", STATUS_ORDER, hot_key_rows=wf.hot_key_rows, rows_per_split=wf.rows_per_split,
                          next_values={"next_status": "to_status"})
    places = seq.where("next_ts IS NOT NULL").select(
        "issue_key", "step", F.array("to_status_canon", canonical_status(F.col("next_status"), wf)).alias("route"))
    found = None
    while True:
        places = places.checkpoint()
        common = (places.select("issue_key", "route").distinct().groupBy("route").agg(F.count(F.lit(1)).alias("tickets"))
                  .where(F.col("tickets") >= bound).checkpoint())
        if found is not None and common.isEmpty():
            return found.select("route", F.size("route").alias("steps"), "tickets")
        found = common if found is None else found.unionByName(common)
        kept = places.join(common.select("route"), "route", "left_semi")
        ends = kept.select("issue_key", (F.col("step") - 1).alias("step"), F.element_at("route", -1).alias("end"))
        places = kept.join(ends, ["issue_key", "step"]).select(
            "issue_key", "step", F.concat("route", F.array("end")).alias("route"))
