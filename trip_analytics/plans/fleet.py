"""Jobs on bases, waits, surcharges and peak numbers of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.operators import fleet as ops
from trip_analytics.plans.common import load_fact, load_staged, load_valid_raw, load_zones


def base_provider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per dispatching base and licence, to spot bases that dispatch for several providers."""
    return ops.base_provider_mix(load_fact(spark, data_dir))


def congestion_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when the congestion surcharge applies."""
    return ops.congestion_by_zone_hour(load_fact(spark, data_dir))


def pickup_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of riders' waits per pickup borough and provider."""
    return ops.pickup_wait_quantiles(load_valid_raw(spark, data_dir), load_zones(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet size that each provider's demand required, per day."""
    return ops.peak_concurrent_trips(load_staged(spark, data_dir))
