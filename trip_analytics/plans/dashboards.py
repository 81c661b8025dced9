"""Dashboard dataset jobs, each with its SQL statement for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.operators import dashboards as ops
from trip_analytics.plans.common import load_fact


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline totals: trips, revenue, driver pay and mean fare."""
    return ops.executive_kpis(load_fact(spark, data_dir))


def driver_pay_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean driver pay per provider."""
    return ops.driver_pay_by_provider(load_fact(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare by source-file month."""
    return ops.monthly_trend(load_fact(spark, data_dir))


def borough_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup-by-dropoff borough trip counts in long form, zeros for empty cells."""
    return ops.borough_crosstab(load_fact(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten pickup zones by trips, placeholder zones excluded."""
    return ops.top_pickup_zones(load_fact(spark, data_dir))


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten dropoff zones by trips, placeholder zones excluded."""
    return ops.top_dropoff_zones(load_fact(spark, data_dir))


def airport_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport against non-airport trips, as counts and percent of all fact trips."""
    return ops.airport_split(load_fact(spark, data_dir))


def fill_unknown_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with missing borough and zone names shown as 'Unknown'."""
    from trip_analytics.schemas import ZONED_TRIP_COLUMNS

    return ops.fill_unknown_zones(load_fact(spark, data_dir)).select(ZONED_TRIP_COLUMNS)
