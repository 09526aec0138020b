"""Workflow flow metrics on Spark.

Turns a ticket table and its field-change log into cycle time, time in status,
rework and one-row-per-ticket facts, then into team, bottleneck, throughput,
quality and priority reports with reconciliation checks. Every operator takes
and returns DataFrames built from Spark built-ins, so the same code runs on a
laptop sample or a cluster-sized change log.
"""

from flowmetrics.workflow import Workflow

__all__ = ["Workflow"]
