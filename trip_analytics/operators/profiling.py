"""Load checks and profiles of the raw trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions import month_of
from trip_analytics.schemas import TRIP_FILE_COLUMNS


def raw_rows_by_month(raw: DataFrame) -> DataFrame:
    """Raw rows per source month, invalid and repeated rows included, in month order."""
    return raw.groupBy("_source_month").agg(F.count(F.lit(1)).alias("trips")).orderBy("_source_month")


def profile_raw_columns(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows and NULL count per (source month, declared column), from one aggregation.

    All NULL counts are computed in a single pass grouped by month; the wide
    row per month is then unfolded into one row per column.
    """
    columns = columns or TRIP_FILE_COLUMNS
    wide = raw.groupBy("_source_month").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(columns)])
    )
    return wide.select("_source_month", F.col("_rows").alias("rows"), cells.alias("_c")).select(
        "_source_month", "_c.column_name", "rows", "_c.null_count"
    )


def late_arriving_rows(raw: DataFrame) -> DataFrame:
    """Rows per (file month, pickup month) where the two differ; NULL pickups left out."""
    pickup_month = month_of("pickup_datetime")
    return (
        raw.filter(F.col("pickup_datetime").isNotNull())
        .groupBy("_source_month", pickup_month.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .filter(~F.col("_source_month").eqNullSafe(F.col("pickup_month")))
    )


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Raw rows, distinct rows, extra copies and repeated groups per source month.

    Two rows are the same when all declared columns and the file name are
    equal, NULL equal to NULL. One aggregation counts the copies of each
    distinct row, a second (over far fewer rows) sums them per month.
    """
    key = ["_source_month", *TRIP_FILE_COLUMNS, "source_file"]
    copies = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("_source_month").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
    )
