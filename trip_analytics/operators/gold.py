"""Gold layer builders: the fact and the provider, zone and date dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.schemas import ZONED_TRIP_COLUMNS

CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_DAYS = 2600  # 2019-01-01 to 2026-02-12


def fact_trips(zoned: DataFrame) -> DataFrame:
    """The fact: zone-enriched trips plus ``pickup_date`` for data skipping."""
    return zoned.select(*ZONED_TRIP_COLUMNS, F.to_date("pickup_datetime").alias("pickup_date"))


def dim_providers(staged: DataFrame) -> DataFrame:
    """Distinct (licence, provider name) pairs seen among valid trips, NULLs included."""
    return staged.select("hvfhs_license_num", "provider_name").distinct()


def dim_zones(staged_zones: DataFrame) -> DataFrame:
    """Snapshot of the staged zone lookup, unused and placeholder zones included."""
    return staged_zones.select("location_id", "borough", "zone", "service_zone")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``; day_of_week runs from 0 (Sunday) to 6 (Saturday)."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    dow = F.dayofweek("date_key") - 1
    return (
        spark.range(days)
        .select(d.alias("date_key"))
        .select(
            "date_key",
            F.year("date_key").alias("year"),
            F.month("date_key").alias("month"),
            F.dayofmonth("date_key").alias("day"),
            dow.alias("day_of_week"),
            F.date_format("date_key", "EEE").alias("day_name"),
            dow.isin(0, 6).alias("is_weekend"),
        )
    )
