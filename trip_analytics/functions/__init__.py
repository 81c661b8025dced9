"""Column-level rules shared by every layer."""

from trip_analytics.functions.columns import (
    PLACEHOLDER_ZONE_IDS,
    PROVIDER_NAMES,
    airport_flag,
    decode_provider,
    epoch_micros,
    exact_mean,
    exact_sum,
    hour_start,
    is_valid_trip,
    month_of,
    percent,
    round_half_up,
    source_month,
    valid_trip_filter,
    whole_seconds,
    whole_seconds_between,
    yes_flag,
)

__all__ = [
    "PLACEHOLDER_ZONE_IDS",
    "PROVIDER_NAMES",
    "airport_flag",
    "decode_provider",
    "epoch_micros",
    "exact_mean",
    "exact_sum",
    "hour_start",
    "is_valid_trip",
    "month_of",
    "percent",
    "round_half_up",
    "source_month",
    "valid_trip_filter",
    "whole_seconds",
    "whole_seconds_between",
    "yes_flag",
]
