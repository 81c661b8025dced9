"""Datasets behind the dashboard: headline totals, trends, matrices and top zones.

Those that add trips up take the fact or its summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.functions import PLACEHOLDER_ZONE_IDS, exact_sum, percent, round_half_up
from trip_analytics.operators.reports import _money_sum
from trip_analytics.operators.summary import mean_amount, measured, trips

UNKNOWN = "Unknown"
ZONE_NAME_COLUMNS = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


def fill_unknown_zones(fact: DataFrame) -> DataFrame:
    """Show missing borough and zone names as 'Unknown'; other NULLs stay.

    For dashboards only: the quality checks must run on the unfilled fact, or
    a missing zone could never be detected.
    """
    return fact.fillna(UNKNOWN, subset=ZONE_NAME_COLUMNS)


def executive_kpis(fact: DataFrame) -> DataFrame:
    """One row: total trips, revenue, driver pay and mean fare, placeholders included."""
    return measured(fact).agg(
        trips().alias("total_trips"),
        _money_sum("base_passenger_fare").alias("total_revenue"),
        _money_sum("driver_pay").alias("total_driver_pay"),
        mean_amount("base_passenger_fare").alias("avg_fare"),
    )


def driver_pay_by_provider(fact: DataFrame) -> DataFrame:
    """Trips, total and mean driver pay per provider."""
    return (
        measured(fact).groupBy("provider_name")
        .agg(
            trips(),
            _money_sum("driver_pay").alias("total_driver_pay"),
            mean_amount("driver_pay").alias("avg_driver_pay"),
        )
        .orderBy(F.desc("total_driver_pay"), F.asc_nulls_last("provider_name"))
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per source-file month (late rows stay in their file's month)."""
    return (
        measured(fact).groupBy("_source_month")
        .agg(
            trips(),
            _money_sum("base_passenger_fare").alias("revenue"),
            mean_amount("base_passenger_fare").alias("avg_fare"),
        )
        .orderBy("_source_month")
    )


def borough_crosstab(fact: DataFrame) -> DataFrame:
    """Pickup-by-dropoff borough trip counts in long form, zeros for empty cells.

    The fact is read once, for the pairs that occur. Every pickup borough gets a row for
    every dropoff borough, also if its own trips all end in an unknown one.
    """
    pairs = measured(fact).groupBy("pickup_borough", "dropoff_borough").agg(trips())
    columns = pairs.agg(F.collect_set("dropoff_borough").alias("_columns"))
    entry = F.when(F.col("dropoff_borough").isNotNull(), F.struct("dropoff_borough", "trips"))
    rows = pairs.where(F.col("pickup_borough").isNotNull()).groupBy("pickup_borough").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_trips")
    )
    cells = rows.join(columns).select("pickup_borough", "_trips", F.explode("_columns").alias("dropoff_borough"))
    count = F.coalesce(F.try_element_at("_trips", F.col("dropoff_borough")), F.lit(0)).cast("bigint")
    return cells.select("pickup_borough", "dropoff_borough", count.alias("trips")).orderBy("pickup_borough", "dropoff_borough")


def _top_zones(fact: DataFrame, role: str, by: str, k: int) -> DataFrame:
    if by not in ("trips", "revenue"):
        raise ValueError("by must be 'trips' or 'revenue'")
    prefix = "pu" if role == "pickup" else "do"
    groups = (
        measured(fact).filter(
            ~F.col(f"{prefix}_location_id").isin(*PLACEHOLDER_ZONE_IDS) & F.col(f"{role}_zone").isNotNull()
        )
        .groupBy(
            F.col(f"{prefix}_location_id").alias("location_id"),
            F.col(f"{role}_borough").alias("borough"),
            F.col(f"{role}_zone").alias("zone"),
        )
        .agg(trips(), exact_sum("base_passenger_fare").alias("_revenue"))
    )
    measure = "trips" if by == "trips" else "_revenue"
    return (
        groups.orderBy(F.desc(measure), F.asc("location_id"), F.asc("zone"))
        .limit(k)
        .select("location_id", "borough", "zone", "trips", round_half_up("_revenue", 2).alias("revenue"))
    )


def top_pickup_zones(fact: DataFrame, by: str = "trips", k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most trips or revenue, placeholders and unmatched ids left out."""
    return _top_zones(fact, "pickup", by, k)


def top_dropoff_zones(fact: DataFrame, by: str = "trips", k: int = 10) -> DataFrame:
    """The ``k`` dropoff zones with the most trips or revenue, placeholders and unmatched ids left out."""
    return _top_zones(fact, "dropoff", by, k)


def airport_split(fact: DataFrame) -> DataFrame:
    """Airport against non-airport trips, as counts and percent of all fact trips."""
    counts = measured(fact).groupBy("is_airport_trip").agg(trips())
    return counts.withColumn("pct_trips", percent("trips", F.sum("trips").over(Window.partitionBy()), 1)).orderBy(
        "is_airport_trip"
    )


def star_join(fact: DataFrame, providers: DataFrame, zones: DataFrame, calendar: DataFrame) -> DataFrame:
    """Relate fact rows to the provider, zone and date dimensions.

    Each left join keeps unmatched rows with NULLs and repeats a row for every
    matching dimension row. Spark broadcasts each dimension below its own size
    limit, so the fact is not shuffled. A filter on the date dimension then also
    picks the folders of a stored fact that are read.
    """
    prov = (
        providers.select(F.col("hvfhs_license_num").alias("_lic"), F.col("provider_name").alias("_dim_provider"))
    )
    pu = (
        zones.select(F.col("location_id").alias("_pu_id"), F.col("service_zone").alias("pickup_service_zone"))
    )
    do = (
        zones.select(F.col("location_id").alias("_do_id"), F.col("service_zone").alias("dropoff_service_zone"))
    )
    cal = calendar.select(F.col("date_key").alias("_day"), "day_of_week", "day_name", "is_weekend")
    joined = (
        fact.join(prov, fact["hvfhs_license_num"] == prov["_lic"], "left")
        .join(pu, fact["pu_location_id"] == pu["_pu_id"], "left")
        .join(do, fact["do_location_id"] == do["_do_id"], "left")
        .join(cal, fact["pickup_date"] == cal["_day"], "left")
    )
    return joined.select(
        "hvfhs_license_num",
        "provider_name",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "base_passenger_fare",
        "driver_pay",
        "pickup_date",
        "pickup_service_zone",
        "dropoff_service_zone",
        "day_of_week",
        "day_name",
        "is_weekend",
    )
