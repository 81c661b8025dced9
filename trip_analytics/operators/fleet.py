"""Reports on the vehicles behind the trips: their bases, waits, surcharges and peak numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.functions import decode_provider, epoch_micros, hour_start, round_half_up


def base_provider_mix(fact: DataFrame) -> DataFrame:
    """Trips per (base, licence) as written, and how many known providers each base dispatches for."""
    trips = fact.groupBy("dispatching_base_num", "hvfhs_license_num", "provider_name").agg(F.count(F.lit(1)).alias("trips"))
    # One row per base and licence is left, so a busy base is no large window.
    providers = F.size(F.collect_set("provider_name").over(Window.partitionBy("dispatching_base_num")))
    return trips.withColumn("base_providers", providers.cast("bigint"))


def congestion_by_zone_hour(fact: DataFrame) -> DataFrame:
    """Trips, charged trips and the surcharge collected per pickup zone and clock hour."""
    surcharge = F.coalesce(F.col("congestion_surcharge"), F.lit(0.0))
    return fact.groupBy("pu_location_id", hour_start("pickup_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(surcharge > 0).alias("charged_trips"),
        round_half_up(F.sum(surcharge), 2).alias("surcharge"),
    )


def pickup_wait_quantiles(valid_raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the seconds from request to pickup, per pickup borough and provider.

    Equal waits are counted first, per zone and provider, so a group's last
    step sees each wait that occurs once, however many trips there are.
    """
    wait = (epoch_micros("pickup_datetime") - epoch_micros("request_datetime")) / F.lit(1e6)
    waits = (
        valid_raw.where("request_datetime <= pickup_datetime")
        .groupBy("PULocationID", decode_provider("hvfhs_license_num").alias("provider_name"), wait.alias("wait_sec"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = zones.select("location_id", F.col("borough").alias("pickup_borough"))
    return (
        waits.join(names, waits["PULocationID"] == names["location_id"], "left")
        .groupBy("pickup_borough", "provider_name")
        .agg(
            F.sum("n").alias("trips"),
            F.percentile("wait_sec", F.lit(0.5), F.col("n")).alias("median_wait_sec"),
            F.percentile("wait_sec", F.lit(0.9), F.col("n")).alias("p90_wait_sec"),
        )
    )


def peak_concurrent_trips(staged: DataFrame) -> DataFrame:
    """Each provider's largest number of trips under way at one instant of a day, and when it was first reached.

    Every trip adds one at its pickup and takes one away at its dropoff. The
    running total is taken over whole hours first and then within each hour, so
    no task has to go through all the instants of a provider.
    """
    pickup = F.col("pickup_datetime")
    instant = "struct<at: timestamp_ntz, change: bigint, pickups: bigint>"
    changes = F.array(
        F.struct(pickup, F.lit(1), F.lit(1)).cast(instant),
        F.struct(F.col("dropoff_datetime"), F.lit(-1), F.lit(0)).cast(instant),
        # Trips from the day before count from midnight on.
        F.struct(F.to_date(pickup).cast("timestamp_ntz"), F.lit(0), F.lit(0)).cast(instant),
    )
    instants = (
        staged.select("provider_name", F.inline(changes))
        .groupBy("provider_name", "at")
        .agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
        .withColumn("hour", hour_start("at"))
    )
    before = Window.partitionBy("provider_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("provider_name", "hour").agg(F.sum("change").alias("change"))
    hours = hours.select(
        F.col("provider_name").alias("of_provider"), F.col("hour").alias("of_hour"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening")
    )
    within = Window.partitionBy("provider_name", "hour").orderBy("at")
    same_hour = F.col("provider_name").eqNullSafe(F.col("of_provider")) & (F.col("hour") == F.col("of_hour"))
    return (
        instants.withColumn("under_way", F.sum("change").over(within))
        .join(hours, same_hour)
        .groupBy("provider_name", F.to_date("at").alias("pickup_date"))
        .agg(F.min(F.struct((-F.col("under_way") - F.col("opening")).alias("less"), "at")).alias("peak"), F.sum("pickups").alias("pickups"))
        .where("pickups > 0")
        .select("provider_name", "pickup_date", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
    )
