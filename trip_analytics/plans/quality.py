"""Quality-check jobs on the raw table and the fact, with SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.operators import profiling
from trip_analytics.operators import quality as ops
from trip_analytics.plans.common import RAW_CTE, load_fact, load_raw, sql_pct
from trip_analytics.schemas import TRIP_FILE_COLUMNS


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-rebuild gate and report its outcome as one row.

    The gate itself raises :class:`~trip_analytics.operators.quality.QualityGateError`
    (code -20001) on bad rows; this job catches it and reports it.
    """
    fact = load_fact(spark, data_dir)
    try:
        message = ops.quality_gate(fact)
        row = (True, 0, int(message.rsplit(" ", 1)[1]), None, message)
    except ops.QualityGateError as err:
        row = (False, err.bad_rows, err.total_rows, err.code, str(err))
    return spark.createDataFrame(
        [row], "passed boolean, bad_rows bigint, total_rows bigint, error_code int, message string"
    )


def bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the fact rows that the gate counts as bad to a quarantine table, and returns that table."""
    from trip_analytics.schemas import ZONED_TRIP_COLUMNS
    from trip_analytics.sources.storage import TableStore, new_work_dir

    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    store.replace("bad_rows", ops.bad_rows(load_fact(spark, data_dir)).select(ZONED_TRIP_COLUMNS))
    return store.read("bad_rows")


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose dropoff is not after pickup, in the fact and in the raw table."""
    return ops.check_time_order(load_fact(spark, data_dir), load_raw(spark, data_dir))


def check_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips whose licence maps to no known provider."""
    return ops.check_providers(load_fact(spark, data_dir))


def check_zone_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips whose pickup or dropoff borough is missing."""
    return ops.check_zone_integrity(load_fact(spark, data_dir))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw table and the fact, and their difference."""
    return ops.reconcile_rows(load_raw(spark, data_dir), load_fact(spark, data_dir))


def reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows the staging validity filter removes."""
    return ops.reject_rate(load_raw(spark, data_dir))


REJECT_RATE_SQL = f"""WITH {RAW_CTE}, c AS (
  SELECT COUNT(*) AS raw_rows,
    COUNT(*) FILTER (WHERE dropoff_datetime > pickup_datetime AND trip_miles >= 0) AS passed_rows
  FROM raw
)
SELECT raw_rows, passed_rows, raw_rows - passed_rows AS rejected_rows,
  {sql_pct('raw_rows - passed_rows', 'raw_rows', 6)} AS reject_pct
FROM c"""


def zone_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of fact trips with a pickup and with a dropoff borough."""
    return ops.zone_match_rate(load_fact(spark, data_dir))


def placeholder_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fact trips that start or end in a placeholder zone."""
    return ops.placeholder_share(load_fact(spark, data_dir))


def raw_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows per source month, in month order."""
    return profiling.raw_rows_by_month(load_raw(spark, data_dir))


RAW_ROWS_BY_MONTH_SQL = f"""WITH {RAW_CTE}
SELECT _source_month, COUNT(*) AS trips FROM raw GROUP BY 1 ORDER BY 1"""


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULL count of each declared trip column per source month."""
    return profiling.profile_raw_columns(load_raw(spark, data_dir))


PROFILE_RAW_COLUMNS_SQL = f"""WITH {RAW_CTE}
SELECT _source_month, column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_null) AS null_count
FROM (
  {' UNION ALL '.join(f"SELECT _source_month, '{c}' AS column_name, {c} IS NULL AS is_null FROM raw" for c in TRIP_FILE_COLUMNS)}
) GROUP BY 1, 2"""


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose pickup month differs from the month of their file."""
    return profiling.late_arriving_rows(load_raw(spark, data_dir))


LATE_ARRIVING_ROWS_SQL = f"""WITH {RAW_CTE}, m AS (
  SELECT _source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month FROM raw
  WHERE pickup_datetime IS NOT NULL
)
SELECT _source_month, pickup_month, COUNT(*) AS trips FROM m
WHERE pickup_month IS DISTINCT FROM _source_month GROUP BY 1, 2"""


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated trip rows per source month."""
    return profiling.duplicate_trip_rows(load_raw(spark, data_dir))


DUPLICATE_TRIP_ROWS_SQL = f"""WITH {RAW_CTE}, g AS (
  SELECT _source_month, COUNT(*) AS copies FROM raw
  GROUP BY _source_month, {', '.join(TRIP_FILE_COLUMNS)}, source_file
)
SELECT _source_month, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
  CAST(SUM(copies) - COUNT(*) AS BIGINT) AS extra_copies,
  COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups
FROM g GROUP BY 1"""
