"""The zone lookup over time: which names held when, and trips with the names of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.sources.zone_csv import parse_zone_lines

_ATTRS = ["Borough", "Zone", "service_zone"]


def parse_revisions(lines: DataFrame) -> DataFrame:
    """The parsed data lines of all dated lookup files, each with its ``line_id`` and ``revision_date``.

    The lowest line_id of a date is its file's header.
    """
    in_file = Window.partitionBy("revision_date").orderBy("line_id")
    numbered = lines.withColumn("line_no", F.row_number().over(in_file))
    return parse_zone_lines(numbered, "line_id", "revision_date")


def zone_history(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per zone id and unbroken period with the same names, NULL ``valid_to`` for one without end.

    A file holds until the next later one, whatever the order of delivery. Of
    several valid lines for an id in one file, the last counts.
    """
    # One row per file, so the window over all of them stays small.
    files = lines.select("revision_date").distinct()
    by_date = Window.partitionBy().orderBy("revision_date")
    files = files.select("revision_date", F.row_number().over(by_date).alias("file"), F.lead("revision_date").over(by_date).alias("until"))
    listed = (
        parsed.where("reason IS NULL")
        .groupBy("revision_date", "LocationID")
        .agg(F.max_by(F.struct(*_ATTRS), "line_id").alias("names"))
        .join(files, "revision_date")
    )
    in_order = Window.partitionBy("LocationID").orderBy("file")
    goes_on = (F.lag("file").over(in_order) == F.col("file") - 1) & F.lag("names").over(in_order).eqNullSafe(F.col("names"))
    return (
        listed.withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(in_order))
        .groupBy("LocationID", "period")
        .agg(F.first("names").alias("names"), F.min("revision_date").alias("valid_from"), F.max_by("until", "file").alias("valid_to"))
        .select("LocationID", "names.*", "valid_from", "valid_to")
    )


def with_dated_zones(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Each trip with the pickup and dropoff names that held on its pickup day, NULL where none did."""
    day = F.to_date("pickup_datetime")
    trips = staged
    for end, zone_id in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        names = history.select(
            F.col("LocationID").alias("_id"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
            F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone"),
        )
        holds = (F.col(zone_id) == F.col("_id")) & (F.col("_from") <= day) & (F.col("_to").isNull() | (day < F.col("_to")))
        trips = trips.join(names, holds, "left").drop("_id", "_from", "_to")
    return trips.select(
        "hvfhs_license_num", "provider_name", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "trip_miles",
        "base_passenger_fare", "driver_pay", "_source_month", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
    )
