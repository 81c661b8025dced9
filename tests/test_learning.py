"""Learning jobs: exact AUC, k-means fixed point, trend forecasts, held-out model quality."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from trip_analytics.operators import forecast, zone_profiles
from trip_analytics.plans import learning
from trip_analytics.plans.common import load_fact


def _brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def small_fact(spark, data_root):
    return load_fact(spark, f"{data_root}/sf0.001")


def test_zone_clusters_are_a_kmeans_fixed_point(small_fact):
    profiles = zone_profiles.hour_profiles(small_fact).toPandas().set_index("pu_location_id")
    got = zone_profiles.cluster_profiles(zone_profiles.hour_profiles(small_fact)).toPandas().set_index(
        "pu_location_id"
    )
    assert set(got.index) == set(profiles.index)
    assert (got["trips"] == profiles.loc[got.index, "trips"]).all()
    shares = profiles[[f"share_{h}" for h in range(24)]].loc[got.index].to_numpy()
    assert np.allclose(shares.sum(axis=1), 1.0)
    labels = got["cluster"].to_numpy()
    assert sorted(set(labels)) == list(range(6))
    centroids = np.stack([shares[labels == c].mean(axis=0) for c in range(6)])
    dist = ((shares[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(labels)), labels]
    assert (own <= dist.min(axis=1) + 1e-9).all()


def test_zone_clusters_compute_profiles_once_and_step_in_few_tasks(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    # Made-up profiles: each zone's trips fall in two neighbouring hours.
    shares = [F.when(F.col("id") % 24 == h, 0.75).when((F.col("id") + 1) % 24 == h, 0.25).otherwise(0.0).alias(f"share_{h}") for h in range(24)]
    rows = spark.range(0, 48, 1, 40).select(F.col("id").alias("pu_location_id"), F.lit(4).cast("long").alias("trips"), *shares)
    got = zone_profiles.cluster_profiles(rows.mapInArrow(counted, rows.schema))
    assert got.select("cluster").distinct().count() == 6
    assert computed.value == 48
    assert got.rdd.getNumPartitions() < 40


def test_forecast_matches_least_squares(spark):
    # Made-up pickups: zone 1 grows by 10 a month, zone 2 skips months, zone 3 only early.
    rows = []
    for month, n in zip(range(1, 8), (10, 20, 30, 40, 50, 60, 70)):
        rows += [(1, f"2021-{month:02d}-03 10:00:00")] * n
    for month, n in ((2, 5), (5, 9), (7, 4)):
        rows += [(2, f"2021-{month:02d}-15 08:00:00")] * n
    rows += [(3, "2021-01-20 09:00:00")] * 3 + [(None, "2021-07-01 00:00:00")]
    fact = spark.createDataFrame(rows, "pu_location_id bigint, ts string").select(
        "pu_location_id", F.to_timestamp("ts").alias("pickup_datetime")
    )
    got = {r.pu_location_id: r for r in forecast.zone_demand_forecast(fact, window=6).collect()}
    assert set(got) == {1, 2, 3}

    def brute(series, last):
        months = np.arange(last - 5, last + 1)
        y = np.array([series.get(m, 0) for m in months], dtype=float)
        slope, intercept = np.polyfit(months - last, y, 1)
        return max(0.0, intercept + slope)

    counts = {1: {m: 10 * m for m in range(1, 8)}, 2: {2: 5, 5: 9, 7: 4}, 3: {1: 3}}
    for zone, series in counts.items():
        assert got[zone].forecast_month == "2021-08"
        assert got[zone].forecast_trips == pytest.approx(brute(series, 7), abs=1e-9)
        assert got[zone].backtest_month == "2021-07"
        assert got[zone].backtest_forecast == pytest.approx(brute(series, 6), abs=1e-9)
        assert got[zone].backtest_actual == series.get(7, 0)
        assert got[zone].last_month_trips == series.get(7, 0)
    assert got[1].forecast_trips == pytest.approx(80.0)


def test_tip_model_ranks_tipped_trips_higher(spark, data_root):
    out = tempfile.mkdtemp(prefix="tip-model-")
    row = learning.tip_likelihood_model(spark, f"{data_root}/sf0.01", out).first()
    scores = spark.read.parquet(f"{out}/test_scores").toPandas()
    assert row.test_rows == len(scores)
    assert row.positive_rate == pytest.approx(scores["label"].mean())
    assert row.auc == pytest.approx(_brute_auc(scores["label"].tolist(), scores["score"].tolist()), abs=1e-9)
    assert row.auc >= 0.6
    assert os.path.isdir(f"{out}/model")
