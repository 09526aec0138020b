"""Connected components of a link table, each named by its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.storage import stored


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every id (all of them, or those smaller than it) to
    the smallest id among it and them."""
    both = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = both.join(least, "a")
    if larger_only:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
    return (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has integer columns ``a`` and ``b``. Returns ``id`` and
    ``component`` for every id that is not the smallest of its component.

    Alternates two hooking steps until the links are stars around the smallest
    ids; the number of rounds grows with the logarithm of the longest chain.
    Nothing but two numbers a round reaches the driver.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = stored(ordered.where("a > b").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        current, before = stored(_hook(_hook(current, True), False), "links"), state
