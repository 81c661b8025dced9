"""Jobs that watch fares: a price index per provider, and a quarantine for unusual fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.operators import fares as ops
from trip_analytics.plans.common import RAW_CTE, load_staged
from trip_analytics.sources.storage import TableStore, new_work_dir

OUTLIERS_TABLE = "fare_outliers"


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each provider's fares moved since its first month, had its routes stayed as they were."""
    return ops.fare_price_index(load_staged(spark, data_dir))


_PRICED_CTE = f"""{RAW_CTE}, priced AS (
  SELECT *, CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
      WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS provider_name,
    PULocationID AS pu_location_id, DOLocationID AS do_location_id
  FROM raw
  WHERE dropoff_datetime > pickup_datetime AND trip_miles >= 0
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND base_passenger_fare IS NOT NULL
)"""

FARE_PRICE_INDEX_SQL = f"""WITH {_PRICED_CTE}, routes AS (
  SELECT provider_name, pu_location_id, do_location_id, _source_month, COUNT(*) AS trips,
    CAST(SUM(CAST(base_passenger_fare AS DECIMAL(24,9))) AS DOUBLE) AS fares
  FROM priced WHERE provider_name IS NOT NULL GROUP BY ALL
), base AS (
  SELECT * FROM routes r
  WHERE _source_month = (SELECT MIN(_source_month) FROM routes f WHERE f.provider_name = r.provider_name)
)
SELECT r.provider_name, r._source_month, CAST(SUM(r.trips) AS BIGINT) AS trips, COUNT(b.trips) AS matched_routes,
  100 * SUM(b.trips * r.fares / r.trips)
    / CAST(NULLIF(SUM(CAST(b.fares AS DECIMAL(24,9))), 0) AS DOUBLE) AS price_index
FROM routes r LEFT JOIN base b USING (provider_name, pu_location_id, do_location_id)
GROUP BY ALL"""


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes trips whose fare is far from what their route usually costs to a quarantine table, and returns it."""
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    store.replace(OUTLIERS_TABLE, ops.fare_outliers(load_staged(spark, data_dir)))
    return store.read(OUTLIERS_TABLE)


FARE_OUTLIERS_SQL = f"""WITH {_PRICED_CTE}, quartiles AS (
  SELECT pu_location_id, do_location_id, COUNT(*) AS route_trips,
    quantile_cont(base_passenger_fare, 0.25) AS q1, quantile_cont(base_passenger_fare, 0.75) AS q3
  FROM priced GROUP BY ALL
), usual AS (
  SELECT pu_location_id, do_location_id, route_trips,
    ROUND(q1 - 3 * (q3 - q1), 4) AS usual_low, ROUND(q3 + 3 * (q3 - q1), 4) AS usual_high
  FROM quartiles
)
SELECT hvfhs_license_num, provider_name, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
  trip_miles, base_passenger_fare, _source_month, route_trips, usual_low, usual_high
FROM priced JOIN usual USING (pu_location_id, do_location_id)
WHERE base_passenger_fare < usual_low - 0.001 OR base_passenger_fare > usual_high + 0.001"""
