"""One pass over the fact that serves every dashboard dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions import exact_sum, round_half_up

DIMENSIONS = [
    "provider_name", "_source_month", "is_airport_trip",
    "pu_location_id", "pickup_borough", "pickup_zone", "do_location_id", "dropoff_borough", "dropoff_zone",
]
AMOUNTS = ["base_passenger_fare", "driver_pay"]


def summarise(fact: DataFrame) -> DataFrame:
    """Trips and amounts by provider, month, airport flag and both zones: at most one row per pair of zones and such group, however many trips there are.

    Dashboard functions take it in place of the fact.
    """
    amounts = [column for c in AMOUNTS for column in (exact_sum(c).alias(c), F.count(c).alias(f"{c}_known"))]
    return fact.groupBy(DIMENSIONS).agg(F.count("*").alias("trips"), *amounts)


def measured(fact: DataFrame) -> DataFrame:
    """``fact`` with the columns that a summary adds up, each row as one trip; a summary stays as it is."""
    if "trips" in fact.columns:
        return fact
    return fact.withColumns({"trips": F.lit(1).cast("bigint")} | {f"{c}_known": F.col(c).isNotNull().cast("bigint") for c in AMOUNTS})


def trips() -> Column:
    return F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")


def mean_amount(amount: str) -> Column:
    """The mean of the known amounts, to the cent."""
    return round_half_up(exact_sum(amount) / F.nullif(F.sum(f"{amount}_known"), F.lit(0)), 2)
