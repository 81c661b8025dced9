"""Staging and gold-layer jobs, each with its SQL statement for DuckDB.

Jobs that publish a table write it under a fresh folder of the session's shared
root and return the table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.operators import dashboards as dash_ops
from trip_analytics.operators.gold import dim_date, dim_providers, dim_zones
from trip_analytics.operators.staging import rejected_trips as rejected_rows
from trip_analytics.plans.common import RAW_CTE, load_fact, load_raw, load_staged, load_zoned, load_zones
from trip_analytics.sources.gold import (
    ZONES_TABLE,
    publish_dim,
    publish_fact,
    read_dim_zones,
    read_fact,
)
from trip_analytics.sources.storage import TableStore, new_work_dir

QUARANTINE_TABLE = "rejected_trips"
DEFAULT_DAY = dt.date(2021, 6, 15)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows with the provider decoded and the yes/no and airport flags derived."""
    return load_staged(spark, data_dir)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows staging rejects, each with its first failing test, to a quarantine table."""
    store = _store(spark, "quarantine")
    store.replace(QUARANTINE_TABLE, rejected_rows(load_raw(spark, data_dir)))
    return store.read(QUARANTINE_TABLE)


REJECTED_TRIPS_SQL = f"""WITH {RAW_CTE}
SELECT _source_month, hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
  trip_miles, base_passenger_fare,
  CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
    WHEN dropoff_datetime <= pickup_datetime THEN 'time_order'
    WHEN trip_miles IS NULL THEN 'missing_miles'
    ELSE 'negative_miles' END AS reason
FROM raw
WHERE NOT COALESCE(dropoff_datetime > pickup_datetime AND trip_miles >= 0, FALSE)"""


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup renamed for staging, every row kept."""
    return load_zones(spark, data_dir)


STAGE_ZONES_SQL = """SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM zone_lookup"""


def zone_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with pickup and dropoff borough and zone, and the duration in minutes."""
    return load_zoned(spark, data_dir)


def build_fact_trips(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Publish the fact ordered by pickup time, split by pickup date, and read it back."""
    store = _store(spark, "gold")
    publish_fact(store, load_fact(spark, data_dir), files)
    return read_fact(store)


def build_dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct licence and provider name pairs among valid trips."""
    return dim_providers(load_staged(spark, data_dir))


def build_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone dimension, a snapshot of the staged lookup, and read it back."""
    store = _store(spark, "gold")
    publish_dim(store, ZONES_TABLE, dim_zones(load_zones(spark, data_dir)))
    return read_dim_zones(store)


BUILD_DIM_ZONES_SQL = STAGE_ZONES_SQL


def one_day_pickups(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Every stored fact row picked up on ``day``; only that date's files are scanned."""
    store = _store(spark, "gold")
    publish_fact(store, load_fact(spark, data_dir))
    return read_fact(store).filter(F.col("pickup_date") == F.lit(day))


def star_join_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact related to its provider, zone and date dimensions."""
    store, zones = _store(spark, "gold"), load_zones(spark, data_dir)
    publish_fact(store, load_fact(spark, data_dir))
    return dash_ops.star_join(
        read_fact(store),
        dim_providers(load_staged(spark, data_dir)),
        dim_zones(zones),
        dim_date(spark),
    )
