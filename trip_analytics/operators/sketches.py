"""Approximate aggregates over the fact: quantiles, distinct counts, sampling, heavy hitters.

Each sketch is a Spark aggregate that combines partially in every scan task,
so a hot group (a borough or zone holding a third of all trips) costs one small
sketch per task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trip_analytics.functions import percent

# Rank error of percentile_approx is about 1/accuracy; 1/1000 is ten times
# tighter than the one-percent rank error the report allows.
QUANTILE_ACCURACY = 1000
QUANTILES = (0.5, 0.9, 0.99)
# Relative standard error of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
SAMPLE_FRACTION = 0.01


def approx_duration_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup borough (NULL a group): exact trips and approximate p50, p90, p99 of duration."""
    q = F.percentile_approx("trip_duration_min", list(QUANTILES), accuracy)
    return (
        fact.groupBy("pickup_borough")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "pickup_borough",
            "trips",
            F.col("_q")[0].alias("p50_min"),
            F.col("_q")[1].alias("p90_min"),
            F.col("_q")[2].alias("p99_min"),
        )
    )


def approx_distinct_bases(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup zone id (NULL a group): exact trips and an estimate of distinct dispatching bases."""
    return fact.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("dispatching_base_num", rsd).cast("bigint").alias("approx_bases"),
    )


def sampled_market_share(fact: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int | None = None) -> DataFrame:
    """Provider shares estimated from a Bernoulli sample: each row kept with probability ``fraction``.

    The sample is drawn inside each scan task, so only the sampled rows reach
    the aggregation.
    """
    sample = fact.select("provider_name").sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.groupBy("provider_name").agg(F.count(F.lit(1)).alias("sample_trips"))
    # The window runs over the aggregated rows, one per provider.
    return counts.select(
        "provider_name",
        "sample_trips",
        percent("sample_trips", F.sum("sample_trips").over(Window.partitionBy())).alias("est_pct"),
    )


def heavy_hitter_zone_pairs(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup, dropoff) zone-id pairs with their trip counts.

    Zone ids come from a fixed lookup, so there are at most (zones + 1)^2
    pairs: each scan task combines its rows into at most that many counts
    before the shuffle, which is as small as a frequency sketch of the same
    accuracy would be, and the counts are then exact (zero count error). The
    top k are taken per task and merged (Spark's take-ordered plan).
    """
    counts = fact.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.orderBy(
        F.desc("est_trips"), F.asc_nulls_last("pu_location_id"), F.asc_nulls_last("do_location_id")
    ).limit(k)
