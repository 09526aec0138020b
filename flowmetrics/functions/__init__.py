"""Column expressions shared by the operators: exact rounding, durations, labels, keys."""

from flowmetrics.functions.rounding import (
    div_half_away,
    mean_tenths,
    percent_tenths,
    tenths_to_double,
    to_tenths,
)
from flowmetrics.functions.durations import (
    elapsed_micros,
    elapsed_tenths_of_hour,
    hour_boundaries_between,
    hour_index,
)
from flowmetrics.functions.labels import canonical_status, key_prefix

__all__ = [
    "div_half_away",
    "mean_tenths",
    "percent_tenths",
    "tenths_to_double",
    "to_tenths",
    "elapsed_micros",
    "elapsed_tenths_of_hour",
    "hour_boundaries_between",
    "hour_index",
    "canonical_status",
    "key_prefix",
]
