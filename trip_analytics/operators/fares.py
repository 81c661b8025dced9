"""Fares by route: a price index for an unchanged mix of routes, and fares far from a route's usual ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.functions import exact_sum, round_half_up

ROUTE = ["pu_location_id", "do_location_id"]
#: How many times the middle half's spread a fare may lie outside it.
USUAL_SPREADS = 3
#: Dollars by which a fare must pass a limit, so that rounding alone makes no outlier.
TOLERANCE = 0.001


def _priced(staged: DataFrame) -> DataFrame:
    return staged.dropna(subset=[*ROUTE, "base_passenger_fare"])


def fare_price_index(staged: DataFrame) -> DataFrame:
    """Each provider's fares by month, as a percentage of its first month's, for that month's mix of routes.

    A month's mean fare per route is weighted by the route's trips in the first
    month, over the routes that both months have. The index is NULL if there are
    none, or if their fares in the first month add up to 0.
    """
    trips = _priced(staged).where("provider_name IS NOT NULL")
    first = trips.groupBy(F.col("provider_name").alias("of_provider")).agg(F.min("_source_month").alias("base_month"))
    # At most one row per provider, route and month is left, so neither window below grows with the trips.
    routes = trips.groupBy("provider_name", *ROUTE, "_source_month").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("base_passenger_fare").alias("fares")
    )
    routes = routes.join(first, F.col("provider_name") == F.col("of_provider"))
    in_base = F.when(F.col("_source_month") == F.col("base_month"), F.struct("trips", "fares"))
    routes = routes.withColumn("base", F.max(in_base).over(Window.partitionBy("provider_name", *ROUTE)))
    now = exact_sum(F.col("base.trips") * F.col("fares") / F.col("trips"))
    return routes.groupBy("provider_name", "_source_month").agg(
        F.sum("trips").alias("trips"),
        F.count("base").alias("matched_routes"),
        (F.lit(100.0) * now / F.nullif(exact_sum("base.fares"), F.lit(0.0))).alias("price_index"),
    )


def usual_fares(staged: DataFrame) -> DataFrame:
    """Trips of each route, and the limits between which its fares usually lie.

    Equal fares are counted first, so a busy route's quantiles are taken over its
    different fares, however many trips it has.
    """
    fares = _priced(staged).groupBy(*ROUTE, "base_passenger_fare").agg(F.count(F.lit(1)).alias("n"))
    quartiles = F.percentile("base_passenger_fare", F.array(F.lit(0.25), F.lit(0.75)), F.col("n"))
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    return (
        fares.groupBy(*ROUTE)
        .agg(F.sum("n").alias("route_trips"), quartiles.alias("quartiles"))
        .select(
            *ROUTE,
            "route_trips",
            round_half_up(low - USUAL_SPREADS * (high - low), 4).alias("usual_low"),
            round_half_up(high + USUAL_SPREADS * (high - low), 4).alias("usual_high"),
        )
    )


def fare_outliers(staged: DataFrame) -> DataFrame:
    """The trips whose fare lies outside their route's usual ones, repeats kept."""
    fare = F.col("base_passenger_fare")
    unusual = (fare < F.col("usual_low") - TOLERANCE) | (fare > F.col("usual_high") + TOLERANCE)
    return (
        _priced(staged)
        .join(usual_fares(staged), ROUTE)
        .where(unusual)
        .select(
            "hvfhs_license_num", "provider_name", "pickup_datetime", "dropoff_datetime", *ROUTE, "trip_miles",
            "base_passenger_fare", "_source_month", "route_trips", "usual_low", "usual_high",
        )
    )
