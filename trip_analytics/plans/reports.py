"""Report jobs over the fact, each with its SQL statement for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.operators import reports as ops
from trip_analytics.operators.gold import dim_date
from trip_analytics.plans.common import VALID_RAW_CTE, load_fact, load_valid_raw, load_zones, sql_pct


def borough_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean driver pay, fare and tip by pickup borough and provider."""
    return ops.borough_provider_summary(load_fact(spark, data_dir))


def provider_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's percent of all fact trips."""
    return ops.provider_market_share(load_fact(spark, data_dir))


def driver_pay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean driver pay against mean base fare per provider, and pay as a percent of fare."""
    return ops.driver_pay_ratio(load_fact(spark, data_dir))


def airport_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance by provider and airport flag."""
    return ops.airport_patterns(load_fact(spark, data_dir))


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone per clock hour."""
    return ops.hourly_zone_demand(load_fact(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration for every pickup and dropoff zone pair."""
    return ops.zone_pair_flows(load_fact(spark, data_dir))


def shared_ride_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often requested shared rides were matched, per provider and source month."""
    return ops.shared_ride_match_rate(load_fact(spark, data_dir))


def wav_fulfilment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often wheelchair-accessible requests were met, per provider, from the raw flags."""
    return ops.wav_fulfilment_rate(load_valid_raw(spark, data_dir))


WAV_FULFILMENT_RATE_SQL = f"""WITH {VALID_RAW_CTE}, g AS (
  SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
      WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS provider_name,
    COUNT(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requested,
    COUNT(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_matched
  FROM valid_raw GROUP BY 1
)
SELECT provider_name, wav_requested, wav_matched,
  {sql_pct('wav_matched', 'wav_requested', 1)} AS fulfilment_pct
FROM g"""


def pickup_wait_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider wait from request to pickup, per pickup zone."""
    return ops.pickup_wait_by_zone(load_valid_raw(spark, data_dir))


PICKUP_WAIT_BY_ZONE_SQL = f"""WITH {VALID_RAW_CTE}, w AS (
  SELECT PULocationID, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait_sec
  FROM valid_raw WHERE request_datetime IS NOT NULL AND request_datetime <= pickup_datetime
)
SELECT PULocationID, COUNT(*) AS trips, AVG(wait_sec) AS avg_wait_sec, MAX(wait_sec) AS max_wait_sec
FROM w GROUP BY 1"""


def tip_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips with a tip and the mean tip when tipped, by provider and pickup borough."""
    return ops.tip_rate_summary(load_fact(spark, data_dir))


def base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, licences seen and first and last pickup per dispatching base."""
    return ops.base_activity(load_fact(spark, data_dir))


def driver_pay_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of driver pay as a share of base fare, per provider, in tenths."""
    return ops.driver_pay_ratio_histogram(load_fact(spark, data_dir))


def fare_components_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of each money column per source month."""
    return ops.fare_components_by_month(load_fact(spark, data_dir))


def airport_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic to and from each airport zone by provider."""
    return ops.airport_zone_traffic(load_fact(spark, data_dir), load_zones(spark, data_dir))


def weekend_borough_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday trips, fare and duration per pickup borough."""
    return ops.weekend_borough_profile(load_fact(spark, data_dir), dim_date(spark))


def trip_time_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-reported trip_time against the timestamp duration, per provider and source month."""
    return ops.trip_time_discrepancy(load_fact(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean fare by pickup weekday."""
    return ops.trips_by_weekday(load_fact(spark, data_dir), dim_date(spark))


def service_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money by pickup service zone."""
    return ops.service_zone_summary(load_fact(spark, data_dir), load_zones(spark, data_dir))


def monthly_provider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's share of trips within each source month."""
    return ops.monthly_provider_share(load_fact(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per source month with the change from the previous month."""
    return ops.month_over_month_growth(load_fact(spark, data_dir))


def rolling_7day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per borough with a trailing seven-day total."""
    return ops.rolling_7day_trips(load_fact(spark, data_dir))


def zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by revenue within each pickup borough, top five ranks."""
    return ops.zone_revenue_rank(load_fact(spark, data_dir))
