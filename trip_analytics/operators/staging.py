"""Staging: typed, cleaned views over the raw trips and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions import airport_flag, decode_provider, is_valid_trip, valid_trip_filter, yes_flag


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw rows with dropoff strictly after pickup and miles >= 0 (NULLs rejected)."""
    return raw.filter(valid_trip_filter())


def stg_trips(raw: DataFrame) -> DataFrame:
    """Valid raw rows with the provider decoded and flags derived.

    Fares are not checked. ``originating_base_num``, ``request_datetime``,
    ``on_scene_datetime``, ``wav_match_flag`` and the airport fee amount are
    dropped; the fee survives only as ``is_airport_trip``.
    """
    return valid_trips(raw).select(
        "hvfhs_license_num",
        decode_provider("hvfhs_license_num").alias("provider_name"),
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        "trip_miles",
        "trip_time",
        "base_passenger_fare",
        "tolls",
        "bcf",
        "sales_tax",
        "congestion_surcharge",
        airport_flag("airport_fee").alias("is_airport_trip"),
        "tips",
        "driver_pay",
        yes_flag("shared_request_flag").alias("is_shared_requested"),
        yes_flag("shared_match_flag").alias("is_shared_matched"),
        yes_flag("wav_request_flag").alias("is_wav_requested"),
        yes_flag("access_a_ride_flag").alias("is_access_a_ride"),
        "_source_month",
    )


def rejection_reason() -> F.Column:
    """The first validity test a raw row fails, NULL for a valid row."""
    pickup, dropoff, miles = F.col("pickup_datetime"), F.col("dropoff_datetime"), F.col("trip_miles")
    return (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff <= pickup, "time_order")
        .when(miles.isNull(), "missing_miles")
        .when(miles < 0, "negative_miles")
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that staging rejects, each once, with the first reason that applies.

    Kept plus rejected equals raw: this is exactly the complement of
    :func:`valid_trips`.
    """
    return raw.filter(~is_valid_trip()).select(
        "_source_month",
        "hvfhs_license_num",
        "pickup_datetime",
        "dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "trip_miles",
        "base_passenger_fare",
        rejection_reason().alias("reason"),
    )


def stg_zones(lookup: DataFrame) -> DataFrame:
    """The zone lookup renamed for staging; no filter, no de-duplication."""
    return lookup.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )
