"""Hour-of-day demand profiles of pickup zones, clustered with k-means.

A profile is one row per pickup zone: the 24 shares of its trips by pickup
hour. All 24 counts come from one aggregation (partial counts per scan task,
one shuffle of at most zones x tasks rows), so a zone holding a third of all
trips is no harder than any other. Spark ML's k-means then runs over the
profile rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.sources.storage import new_work_dir

HOURS = range(24)
K = 6
#: Centroids that move less have settled. Sums of shares differ by rounding with the order in which
#: tasks end, so they may never stand still; one zone that changes its cluster moves two of them much further.
SETTLED = 1e-9


def hour_profiles(fact: DataFrame) -> DataFrame:
    """One row per non-NULL pickup zone: trips and share_0 .. share_23 (summing to 1)."""
    hour = F.hour("pickup_datetime")
    counts = fact.filter(F.col("pu_location_id").isNotNull()).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count(F.when(hour == h, 1)).alias(f"n_{h}") for h in HOURS],
    )
    return counts.select(
        "pu_location_id",
        "trips",
        *[(F.col(f"n_{h}") / F.col("trips")).alias(f"share_{h}") for h in HOURS],
    )


def cluster_profiles(profiles: DataFrame, k: int = K, seed: int = 11, attempts: int = 5) -> DataFrame:
    """pu_location_id, cluster (0..k-1), trips: a k-means fixed point over the hour profiles.

    k-means runs until the centroids have settled, so every centroid is
    the mean of its zones and each zone is nearest to its own centroid. If a
    run ends with an empty cluster or without converging, it is repeated
    with another seed. The profiles are stored first: trips are read once, and
    each step has as many tasks as the stored profiles need, not one per shuffle partition.
    """
    stored = new_work_dir(profiles.sparkSession, "zone-profiles")
    profiles.write.parquet(stored)
    profiles = profiles.sparkSession.read.parquet(stored)
    vectors = VectorAssembler(inputCols=[f"share_{h}" for h in HOURS], outputCol="features").transform(profiles)
    vectors = vectors.select("pu_location_id", "trips", "features").cache()
    try:
        model = None
        for attempt in range(attempts):
            candidate = KMeans(k=k, seed=seed + attempt, tol=SETTLED, maxIter=500, featuresCol="features").fit(vectors)
            summary = candidate.summary
            if len(summary.clusterSizes) == k and min(summary.clusterSizes) > 0 and summary.numIter < 500:
                model = candidate
                break
        if model is None:
            raise RuntimeError(f"no {k} clusters found in {attempts} attempts")
        assigned = model.transform(vectors)
        return assigned.select("pu_location_id", F.col("prediction").cast("int").alias("cluster"), "trips")
    finally:
        vectors.unpersist()
