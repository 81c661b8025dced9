"""Raw-layer loading jobs: one month, a full backfill, and their DuckDB SQL.

The delivered ``trips`` table holds the rows of every monthly file together
with the file's name, so a month's file is the rows sharing one
``source_file``. Each job writes a raw table under a fresh folder of the
session's shared root and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.plans.warehouse import DEFAULT_LOADED_AT, load_trip_rows, new_warehouse
from trip_analytics.schemas import TRIP_FILE_COLUMNS
from trip_analytics.sources.catalog import MONTH
from trip_analytics.sources.raw import month_file_name, stamp_month
from trip_analytics.sources.tables import read_trip_rows

DEFAULT_MONTH = "2021-03"


def load_trip_month(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, loaded_at: dt.datetime = DEFAULT_LOADED_AT
) -> DataFrame:
    """Load one month's file into the raw table twice and return that month's rows.

    The other months are loaded before, so the result also shows that a reload
    neither duplicates the month nor touches its neighbours.
    """
    warehouse, rows = new_warehouse(spark), read_trip_rows(spark, data_dir)
    load_trip_rows(warehouse, rows.where(F.col("source_file") != month_file_name(month)), loaded_at)
    file_rows = stamp_month(rows.where(F.col("source_file") == month_file_name(month)), month, loaded_at)
    for _ in range(2):
        warehouse.replace_months(("raw", "trips"), file_rows, [month])
    return warehouse.read("raw", "trips").where(F.col(MONTH) == month)


def _raw_select_sql(month_expr: str, loaded_at: dt.datetime) -> str:
    return f"""SELECT {', '.join(TRIP_FILE_COLUMNS)}, {month_expr} AS _source_month,
  TIMESTAMP '{loaded_at.isoformat(sep=' ')}' AS _loaded_at
FROM trips"""


LOAD_TRIP_MONTH_SQL = (
    _raw_select_sql(f"'{DEFAULT_MONTH}'", DEFAULT_LOADED_AT)
    + f"\nWHERE source_file = '{month_file_name(DEFAULT_MONTH)}'"
)


def backfill_trip_months(spark: SparkSession, data_dir: str, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Load every monthly file into an empty raw table and return the table; a later run replaces what it loads."""
    warehouse = new_warehouse(spark)
    load_trip_rows(warehouse, read_trip_rows(spark, data_dir), loaded_at)
    return warehouse.read("raw", "trips")


BACKFILL_TRIP_MONTHS_SQL = _raw_select_sql(
    r"regexp_extract(source_file, '(\d{4}-\d{2})\.parquet', 1)", DEFAULT_LOADED_AT
)
