"""Read the delivered input tables from a data directory.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``:
``trips`` (trip rows with the name of their monthly file), ``zone_lookup``,
``zone_file_lines`` (a revised lookup CSV, one row per text line) and
``task_history`` (the scheduler's history of the rebuild and gate tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.schemas import TRIP_ROWS_SCHEMA, ZONE_LOOKUP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows with their ``source_file``, read to the declared column types."""
    return spark.read.schema(TRIP_ROWS_SCHEMA).parquet(table_path(data_dir, "trips"))


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current zone lookup, one row per loaded lookup line."""
    return spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(table_path(data_dir, "zone_lookup"))


def read_zone_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A revised zone lookup CSV as (line_no, line) rows."""
    return spark.read.parquet(table_path(data_dir, "zone_file_lines"))


def read_zone_revision_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated revisions of the zone lookup CSV as (line_id, revision_date, line) rows."""
    return spark.read.parquet(table_path(data_dir, "zone_revision_lines"))


def read_task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler history of the rebuild and quality-check tasks."""
    return spark.read.parquet(table_path(data_dir, "task_history"))
