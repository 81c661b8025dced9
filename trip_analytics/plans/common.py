"""The lazily derived layers every job starts from, and their SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.operators.enrich import int_trips_zoned
from trip_analytics.operators.gold import fact_trips
from trip_analytics.operators.staging import stg_trips, stg_zones, valid_trips
from trip_analytics.sources.raw import raw_trips
from trip_analytics.sources.tables import read_trip_rows, read_zone_lookup


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered trip row plus its file's month, repeats kept."""
    return raw_trips(read_trip_rows(spark, data_dir))


def load_valid_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trips(load_raw(spark, data_dir))


def load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_trips(load_raw(spark, data_dir))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_zones(read_zone_lookup(spark, data_dir))


def load_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    return int_trips_zoned(load_staged(spark, data_dir), load_zones(spark, data_dir))


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold fact's rows (zone-enriched trips with pickup_date), as a lazy plan."""
    return fact_trips(load_zoned(spark, data_dir))


def sql_round(expr: str, digits: int) -> str:
    """SQL text for half-away-from-zero rounding on the decimal value of a double."""
    return (
        f"(CASE WHEN abs({expr}) < 1e15 THEN CAST(ROUND(CAST({expr} AS DECIMAL(38,9)), {digits}) AS DOUBLE) "
        f"ELSE {expr} END)"
    )


def sql_pct(part: str, whole: str, digits: int) -> str:
    return sql_round(f"(100.0 * CAST({part} AS DOUBLE) / NULLIF(CAST({whole} AS DOUBLE), 0))", digits)


RAW_CTE = r"""raw AS (
  SELECT *, NULLIF(regexp_extract(source_file, '(\d{4}-\d{2})\.parquet', 1), '') AS _source_month
  FROM trips
)"""

VALID_RAW_CTE = RAW_CTE + """,
valid_raw AS (
  SELECT * FROM raw WHERE dropoff_datetime > pickup_datetime AND trip_miles >= 0
)"""
