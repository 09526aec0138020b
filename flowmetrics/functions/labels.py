"""Status label canonicalisation and ticket key parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmetrics.workflow import DEFAULT_WORKFLOW, Workflow


def canonical_status(label: Column, workflow: Workflow = DEFAULT_WORKFLOW) -> Column:
    """Map a raw board label to its canonical label; anything else passes through.

    Matching is exact: ``'In review'`` or ``'DONE'`` are not aliases. NULL stays NULL.
    """
    expr = None
    for canon, raws in workflow.canonical_groups().items():
        cond = label.isin(*raws)
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return label if expr is None else expr.otherwise(label)


def key_prefix(issue_key: Column) -> Column:
    """Project key of a ticket: the text before the first ``-``, or the whole key."""
    return F.split_part(issue_key, F.lit("-"), F.lit(1))
