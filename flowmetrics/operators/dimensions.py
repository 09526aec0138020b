"""Joins to small dimension tables whose keys are few and heavily repeated.

Ticket rows meet the project table on the key prefix: a handful of project keys
each carry a large share of the tickets. A shuffle join on that key would put a
whole project's tickets in one task, so the project side is broadcast instead,
but only after its row count has been checked against a bound. Above the bound
the keys are many, and a sort-merge join (with adaptive skew splitting) takes
over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task, in rows.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
