"""Business reports over the fact.

Every report is a single aggregation: Spark runs a partial aggregate in each
scan task and a final aggregate after one shuffle of the (small) partial rows,
so a provider or zone that holds most trips costs nothing extra. Windows are
applied only to the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.functions import PLACEHOLDER_ZONE_IDS, exact_mean, exact_sum, hour_start, percent, round_half_up, whole_seconds_between
from trip_analytics.operators.summary import measured, trips


def _mean(c: str, digits: int = 2) -> F.Column:
    return round_half_up(exact_mean(c), digits)


def _money_sum(c: str) -> F.Column:
    return round_half_up(exact_sum(c), 2)


def _all_rows() -> Window:
    # Applied after aggregation: the single window partition holds one row per group.
    return Window.partitionBy()


def borough_provider_summary(fact: DataFrame) -> DataFrame:
    """Trips and mean pay, fare and tip per (pickup borough, provider); NULL boroughs left out."""
    return (
        fact.filter(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough", "provider_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _mean("driver_pay").alias("avg_driver_pay"),
            _mean("base_passenger_fare").alias("avg_fare"),
            _mean("tips").alias("avg_tip"),
        )
        .orderBy(F.asc_nulls_last("pickup_borough"), F.desc("trips"), F.asc_nulls_last("provider_name"))
    )


def provider_market_share(fact: DataFrame) -> DataFrame:
    """Each provider's percent of all fact trips; a NULL provider is a group."""
    counts = measured(fact).groupBy("provider_name").agg(trips())
    return counts.select(
        "provider_name",
        "trips",
        percent("trips", F.sum("trips").over(_all_rows()), 1).alias("pct_market_share"),
    ).orderBy(F.desc("trips"), F.asc_nulls_last("provider_name"))


def driver_pay_ratio(fact: DataFrame) -> DataFrame:
    """Mean pay, mean fare and the ratio of the unrounded means, per provider."""
    return (
        fact.groupBy("provider_name")
        .agg(exact_mean("driver_pay").alias("_pay"), exact_mean("base_passenger_fare").alias("_fare"))
        .select(
            "provider_name",
            round_half_up("_pay", 2).alias("avg_driver_pay"),
            round_half_up("_fare", 2).alias("avg_base_fare"),
            percent("_pay", "_fare", 1).alias("driver_pay_pct_of_fare"),
        )
        .orderBy(F.asc_nulls_last("provider_name"))
    )


def airport_patterns(fact: DataFrame) -> DataFrame:
    """Trips, mean fare and mean miles per (provider, airport flag)."""
    return (
        fact.groupBy("provider_name", "is_airport_trip")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _mean("base_passenger_fare").alias("avg_fare"),
            _mean("trip_miles").alias("avg_miles"),
        )
        .orderBy(F.asc_nulls_last("provider_name"), F.asc("is_airport_trip"))
    )


def hourly_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone per clock hour."""
    return fact.groupBy("pu_location_id", hour_start("pickup_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per (pickup zone, dropoff zone)."""
    return fact.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        _money_sum("base_passenger_fare").alias("revenue"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
    )


def shared_ride_match_rate(fact: DataFrame) -> DataFrame:
    """Requested and matched shared rides per (source month, provider)."""
    requested = F.coalesce(F.col("is_shared_requested"), F.lit(False))
    matched = requested & F.coalesce(F.col("is_shared_matched"), F.lit(False))
    return (
        fact.groupBy("_source_month", "provider_name")
        .agg(F.count_if(requested).alias("shared_requested"), F.count_if(matched).alias("shared_matched"))
        .withColumn("match_pct", percent("shared_matched", "shared_requested", 1))
    )


def wav_fulfilment_rate(valid_raw: DataFrame) -> DataFrame:
    """Wheelchair-accessible requests and matches per provider, from the raw flags of valid rows."""
    from trip_analytics.functions import decode_provider

    requested = F.coalesce(F.col("wav_request_flag") == "Y", F.lit(False))
    matched = requested & F.coalesce(F.col("wav_match_flag") == "Y", F.lit(False))
    return (
        valid_raw.groupBy(decode_provider("hvfhs_license_num").alias("provider_name"))
        .agg(F.count_if(requested).alias("wav_requested"), F.count_if(matched).alias("wav_matched"))
        .withColumn("fulfilment_pct", percent("wav_matched", "wav_requested", 1))
    )


def pickup_wait_by_zone(valid_raw: DataFrame) -> DataFrame:
    """Rider wait in seconds, fractions kept, from request to pickup per pickup zone."""
    from trip_analytics.functions import epoch_micros

    wait = (epoch_micros("pickup_datetime") - epoch_micros("request_datetime")) / F.lit(1e6)
    return (
        valid_raw.filter(
            F.col("request_datetime").isNotNull() & (F.col("request_datetime") <= F.col("pickup_datetime"))
        )
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(wait).alias("avg_wait_sec"),
            F.max(wait).alias("max_wait_sec"),
        )
    )


def tip_rate_summary(fact: DataFrame) -> DataFrame:
    """Share of tipped trips and the mean tip when tipped, per (provider, pickup borough)."""
    tipped = F.coalesce(F.col("tips") > 0, F.lit(False))
    return (
        fact.groupBy("provider_name", "pickup_borough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(tipped).alias("tipped_trips"),
            round_half_up(F.avg(F.when(tipped, F.col("tips"))), 2).alias("avg_tip_when_tipped"),
        )
        .select(
            "provider_name",
            "pickup_borough",
            "trips",
            "tipped_trips",
            percent("tipped_trips", "trips", 1).alias("tipped_pct"),
            "avg_tip_when_tipped",
        )
    )


def base_activity(fact: DataFrame) -> DataFrame:
    """Trips, distinct licences and first and last pickup per dispatching base."""
    return fact.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("hvfhs_license_num").alias("licences"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def driver_pay_ratio_histogram(fact: DataFrame) -> DataFrame:
    """Trips per provider and tenth of fare paid to the driver, clamped to -1..20."""
    ratio_bucket = F.floor(F.lit(10.0) * F.col("driver_pay") / F.col("base_passenger_fare"))
    bucket = F.least(F.greatest(ratio_bucket, F.lit(-1)), F.lit(20)).cast("int")
    return (
        fact.filter((F.col("base_passenger_fare") > 0) & F.col("driver_pay").isNotNull())
        .groupBy("provider_name", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


MONEY_COLUMNS = [
    ("base_fare", "base_passenger_fare"),
    ("tolls", "tolls"),
    ("bcf", "bcf"),
    ("sales_tax", "sales_tax"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("tips", "tips"),
    ("driver_pay", "driver_pay"),
]


def fare_components_by_month(fact: DataFrame) -> DataFrame:
    """Sums of each money column per source month, and the airport trips."""
    return fact.groupBy("_source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        *[_money_sum(src).alias(name) for name, src in MONEY_COLUMNS],
        F.count_if("is_airport_trip").alias("airport_trips"),
    )


def airport_zone_traffic(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare to and from each airport zone, per provider.

    Airport zones are lookup ids whose service_zone is exactly 'Airports'. The
    fact is expanded into one (zone, direction) row per trip end, keeping only
    airport ends, so a trip between two airports counts in both directions.
    """
    airports = (
        zones.filter(F.col("service_zone") == "Airports").select(F.col("location_id").alias("_airport_id")).distinct()
    )
    ends = fact.select(
        "provider_name",
        "base_passenger_fare",
        F.explode(
            F.array(
                F.struct(F.col("pu_location_id").alias("location_id"), F.lit("pickup").alias("direction")),
                F.struct(F.col("do_location_id").alias("location_id"), F.lit("dropoff").alias("direction")),
            )
        ).alias("_end"),
    ).select("provider_name", "base_passenger_fare", "_end.location_id", "_end.direction")
    return (
        ends.join(airports, ends["location_id"] == airports["_airport_id"], "left_semi")
        .groupBy("location_id", "direction", "provider_name")
        .agg(F.count(F.lit(1)).alias("trips"), _mean("base_passenger_fare").alias("avg_fare"))
    )


def with_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the date dimension on the pickup date; days outside it get NULLs."""
    cal = calendar.select("date_key", "day_of_week", "day_name", "is_weekend")
    return fact.join(cal, fact["pickup_date"] == cal["date_key"], "left").drop("date_key")


def weekend_borough_profile(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per pickup borough, weekend against weekday."""
    return (
        with_calendar(fact.filter(F.col("pickup_borough").isNotNull()), calendar)
        .groupBy("pickup_borough", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _mean("base_passenger_fare").alias("avg_fare"),
            _mean("trip_duration_min").alias("avg_duration_min"),
        )
    )


def trip_time_discrepancy(fact: DataFrame) -> DataFrame:
    """Provider-reported trip_time against the timestamp duration, per month and provider."""
    diff = F.col("trip_time") - whole_seconds_between("pickup_datetime", "dropoff_datetime")
    return (
        fact.filter(F.col("trip_time").isNotNull())
        .withColumn("_diff", diff)
        .groupBy("_source_month", "provider_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_diff") != 0).alias("mismatched"),
            F.avg(F.abs("_diff")).cast("double").alias("avg_abs_diff_sec"),
        )
    )


def trips_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup weekday, from the date dimension."""
    return (
        with_calendar(fact, calendar)
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _money_sum("base_passenger_fare").alias("revenue"),
            _mean("base_passenger_fare").alias("avg_fare"),
        )
        .orderBy(F.asc_nulls_last("day_of_week"))
    )


def service_zone_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and money per pickup service zone, joined from the zone dimension."""
    side = zones.select(F.col("location_id").alias("_sz_id"), "service_zone")
    return (
        fact.join(side, fact["pu_location_id"] == side["_sz_id"], "left")
        .groupBy("service_zone")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _money_sum("base_passenger_fare").alias("revenue"),
            _money_sum("driver_pay").alias("driver_pay_total"),
            _mean("base_passenger_fare").alias("avg_fare"),
        )
    )


def monthly_provider_share(fact: DataFrame) -> DataFrame:
    """Each provider's percent of the trips of each source month."""
    counts = fact.groupBy("_source_month", "provider_name").agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("_source_month"))
    return counts.withColumn("pct_of_month", percent("trips", month_total, 1))


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Trips and revenue per source month with the change from the previous month present."""
    monthly = fact.groupBy("_source_month").agg(
        F.count(F.lit(1)).alias("trips"), _money_sum("base_passenger_fare").alias("revenue")
    )
    prev = F.lag("trips").over(Window.partitionBy().orderBy("_source_month"))
    return (
        monthly.withColumn("prev_trips", prev)
        .withColumn("trips_growth_pct", percent(F.col("trips") - F.col("prev_trips"), "prev_trips", 1))
        .orderBy("_source_month")
    )


def rolling_7day_trips(fact: DataFrame) -> DataFrame:
    """Daily pickups per borough with the total of that day and the six before it.

    The window is a range over days, so days without trips count as 0.
    """
    daily = (
        fact.filter(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough", "pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day_no = F.datediff("pickup_date", F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("pickup_borough").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(trailing))


def zone_revenue_rank(fact: DataFrame, top: int = 5) -> DataFrame:
    """Pickup zones ranked by revenue within their borough; the top ``top`` ranks kept."""
    groups = (
        fact.filter(
            ~F.col("pu_location_id").isin(*PLACEHOLDER_ZONE_IDS)
            & F.col("pickup_borough").isNotNull()
            & F.col("pickup_zone").isNotNull()
        )
        .groupBy("pickup_borough", "pu_location_id", "pickup_zone")
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum("base_passenger_fare").alias("_revenue"))
    )
    rank = F.rank().over(Window.partitionBy("pickup_borough").orderBy(F.desc("_revenue")))
    return (
        groups.withColumn("rank_in_borough", rank.cast("int"))
        .filter(F.col("rank_in_borough") <= top)
        .select(
            "pickup_borough",
            "pu_location_id",
            "pickup_zone",
            "trips",
            round_half_up("_revenue", 2).alias("revenue"),
            "rank_in_borough",
        )
    )
