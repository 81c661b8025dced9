"""Enrichment: attach pickup and dropoff zones and the trip duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions import whole_seconds_between
from trip_analytics.schemas import STAGED_TRIP_COLUMNS


def trip_duration_min(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> F.Column:
    """Whole-second boundaries between pickup and dropoff, over 60; trip_time is ignored."""
    return whole_seconds_between(pickup, dropoff) / F.lit(60.0)


def _zone_side(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"_{role}_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    )


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join on pu_location_id; every matching lookup row yields a row."""
    side = _zone_side(zones, "pickup")
    return trips.join(side, trips["pu_location_id"] == side["_pickup_id"], "left").drop("_pickup_id")


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join on do_location_id; every matching lookup row yields a row."""
    side = _zone_side(zones, "dropoff")
    return trips.join(side, trips["do_location_id"] == side["_dropoff_id"], "left").drop("_dropoff_id")


def int_trips_zoned(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips with both zones and ``trip_duration_min``.

    ``zones`` is the staged lookup (location_id, borough, zone, service_zone).
    An id listed twice in the lookup doubles the trip at that end; a NULL or
    unmatched id keeps the trip with NULL names. The lookup is broadcast when
    its size is proven small, so neither join shuffles the trips.
    """
    small = zones.select("location_id", "borough", "zone")
    zoned = join_dropoff_zone(join_pickup_zone(staged, small), small)
    return zoned.select(
        *STAGED_TRIP_COLUMNS,
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        trip_duration_min().alias("trip_duration_min"),
    )
