"""Next-month trip forecasts per pickup zone from a least-squares trend.

Monthly counts are one aggregation per (zone, pickup month). The trend line of
a zone over the last ``window`` months needs only four sums; the sums over the
month offsets are fixed by the window, and a month without trips adds nothing
to the sums of counts, so no zone-by-month grid is ever built. Each zone is one
group of a few monthly rows however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.sources.storage import cut_lineage


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col) - 1


def _month_label(index: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def monthly_zone_trips(fact: DataFrame) -> DataFrame:
    """pu_location_id, month (pickup month as year * 12 + month - 1), trips; NULL zones and times left out."""
    return (
        fact.filter(F.col("pu_location_id").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy("pu_location_id", _month_index("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def trend_forecast(monthly: DataFrame, last_month: int, first_month: int, window: int | None = None) -> DataFrame:
    """Per zone: the least-squares line over months (last - w + 1 .. last), evaluated one month later.

    w = months since ``first_month``, or ``window`` if that is given and less. Months inside the span with
    no trips count as zero. Forecasts below zero are clipped to zero; with a
    single month the forecast is that month's count.
    """
    months = last_month - first_month + 1
    w = max(1, months if window is None else min(window, months))
    offsets = range(-w + 1, 1)
    sx = float(sum(offsets))
    sxx = float(sum(t * t for t in offsets))
    t = (F.col("month") - F.lit(last_month)).cast("double")
    in_window = monthly.filter((F.col("month") > F.lit(last_month - w)) & (F.col("month") <= F.lit(last_month)))
    sums = in_window.groupBy("pu_location_id").agg(
        F.sum("trips").cast("double").alias("sy"),
        F.sum(t * F.col("trips")).alias("sxy"),
        F.sum(F.when(t == 0, F.col("trips")).otherwise(0)).alias("last_trips"),
    )
    denominator = w * sxx - sx * sx
    if denominator == 0:
        slope = F.lit(0.0)
    else:
        slope = (F.lit(float(w)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denominator)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(float(w))
    return sums.select(
        "pu_location_id",
        F.col("last_trips").cast("bigint").alias("last_trips"),
        slope.alias("trend_per_month"),
        F.greatest(intercept + slope, F.lit(0.0)).alias("forecast"),
    )


def zone_demand_forecast(fact: DataFrame, window: int | None = None) -> DataFrame:
    """Forecast of next month's pickups for every pickup zone seen in the fact, with a one-month backtest.

    Columns: pu_location_id, forecast_month, forecast_trips, last_month_trips,
    trend_per_month, backtest_month, backtest_forecast (the same method fitted
    without the last month), backtest_actual (the last month's real count).
    """
    monthly = cut_lineage(monthly_zone_trips(fact))
    span = monthly.agg(F.min("month"), F.max("month")).first()
    zones = monthly.select("pu_location_id").distinct()
    if span[0] is None:
        empty = zones.select(
            "pu_location_id",
            F.lit(None).cast("string").alias("forecast_month"),
            F.lit(None).cast("double").alias("forecast_trips"),
            F.lit(None).cast("bigint").alias("last_month_trips"),
            F.lit(None).cast("double").alias("trend_per_month"),
            F.lit(None).cast("string").alias("backtest_month"),
            F.lit(None).cast("double").alias("backtest_forecast"),
            F.lit(None).cast("bigint").alias("backtest_actual"),
        )
        return empty
    first, last = int(span[0]), int(span[1])
    ahead = trend_forecast(monthly, last, first, window)
    result = zones.join(ahead, "pu_location_id", "left").select(
        "pu_location_id",
        _month_label(F.lit(last + 1)).alias("forecast_month"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast_trips"),
        F.coalesce("last_trips", F.lit(0)).cast("bigint").alias("last_month_trips"),
        F.coalesce("trend_per_month", F.lit(0.0)).alias("trend_per_month"),
    )
    if last > first:
        back = trend_forecast(monthly, last - 1, first, window).select(
            "pu_location_id", F.col("forecast").alias("backtest_forecast")
        )
        result = result.join(back, "pu_location_id", "left").select(
            "*",
            _month_label(F.lit(last)).alias("backtest_month"),
            F.col("last_month_trips").alias("backtest_actual"),
        )
        result = result.select(
            "pu_location_id",
            "forecast_month",
            "forecast_trips",
            "last_month_trips",
            "trend_per_month",
            "backtest_month",
            F.coalesce("backtest_forecast", F.lit(0.0)).alias("backtest_forecast"),
            "backtest_actual",
        )
    else:
        result = result.select(
            "*",
            F.lit(None).cast("string").alias("backtest_month"),
            F.lit(None).cast("double").alias("backtest_forecast"),
            F.lit(None).cast("bigint").alias("backtest_actual"),
        )
    return result
