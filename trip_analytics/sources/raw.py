"""The raw trips table: file rows stamped with their month and load time.

A month is that of the file, not of its pickups, so late rows stay in the month that delivered them.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trip_analytics.functions.columns import MONTH_IN_FILE_NAME, source_month, wall_clock
from trip_analytics.schemas import RAW_TRIPS_COLUMNS, TRIP_FILE_COLUMNS, TRIP_FILE_FIELDS


def raw_trips(trip_rows: DataFrame) -> DataFrame:
    """Trip rows plus ``_source_month``, the YYYY-MM of the file that delivered them.

    Repeated rows and invalid rows are kept: the raw layer is a bag of what the
    files held.
    """
    return trip_rows.withColumn("_source_month", source_month("source_file"))


def _exactly(column: str, stored: T.DataType, declared: T.DataType) -> Column:
    """A column in its declared type; a value that this type can't hold exactly fails the job."""
    value = F.col(column)
    if stored == declared:
        return value
    cast = value.try_cast(declared)
    kept = value.isNull() | F.coalesce(cast.try_cast(stored) == value, F.lit(False))
    message = F.concat(F.lit(f"{column}: {declared.simpleString()} can't hold "), value.cast("string"))
    return F.when(kept, cast).otherwise(F.raise_error(message).cast(declared))


def read_trip_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Monthly trip files in the 24 declared columns, with ``_source_month`` from each file's name.

    Files may differ in the order, presence and types of their columns. Those of a month that are
    stored alike are read together. Columns are found by name, in any case; an absent one is NULL.
    """
    alike: dict[tuple[str, str], tuple[T.StructType, list[str]]] = {}
    for path in paths:
        # Only the file's footer is read.
        schema = spark.read.parquet(path).schema
        alike.setdefault((month_of_file_name(path), schema.json()), (schema, []))[1].append(path)
    groups = []
    for (month, _), (schema, files) in alike.items():
        stored = {field.name.lower(): field for field in schema.fields}
        columns = [
            (_exactly(found.name, found.dataType, declared) if (found := stored.get(name.lower())) else F.lit(None).cast(declared)).alias(name)
            for name, declared in TRIP_FILE_FIELDS
        ]
        groups.append(spark.read.schema(schema).parquet(*files).select(*columns, F.lit(month).alias("_source_month")))
    return reduce(DataFrame.unionByName, groups)


def stamp_month(file_rows: DataFrame, month: str | Column, loaded_at: dt.datetime | Column) -> DataFrame:
    """Select the declared columns and stamp ``_source_month`` and ``_loaded_at``."""
    month_col = month if isinstance(month, Column) else F.lit(month)
    loaded_col = loaded_at if isinstance(loaded_at, Column) else wall_clock(loaded_at)
    return file_rows.select(
        *[F.col(c) for c in TRIP_FILE_COLUMNS],
        month_col.alias("_source_month"),
        loaded_col.cast("timestamp_ntz").alias("_loaded_at"),
    )


def write_delivered_files(rows: DataFrame, raw_location: str) -> None:
    """Replace the rows of the files that ``rows`` came from (column ``_delivery``); keep all others.

    A month may be delivered in any number of files: each has a folder of its own below its month's.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_source_month", "_delivery")
        .parquet(raw_location)
    )


def read_raw_table(spark: SparkSession, raw_location: str) -> DataFrame:
    """The stored raw table with its columns in declared order."""
    from trip_analytics.schemas import RAW_TRIPS_SCHEMA

    return spark.read.schema(RAW_TRIPS_SCHEMA).parquet(raw_location).select(RAW_TRIPS_COLUMNS)


def month_file_name_check(month_col: Column) -> Column:
    """Fail the job on a row whose file name carries no YYYY-MM month."""
    return F.coalesce(month_col, F.raise_error(F.lit("trip file name carries no YYYY-MM month")).cast("string"))


def month_file_name(month: str) -> str:
    """Name of the monthly trip file for a YYYY-MM month."""
    return f"tripdata_hv_{month}.parquet"


def month_of_file_name(path: str) -> str:
    """The YYYY-MM in the name of a monthly file."""
    found = re.search(MONTH_IN_FILE_NAME, path)
    if not found:
        raise ValueError(f"trip file name carries no YYYY-MM month: {path}")
    return found[1]
