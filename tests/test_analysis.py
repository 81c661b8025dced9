"""Approximate aggregates and flow-graph jobs, checked against exact and brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trip_analytics.operators import flow_graph, sketches
from trip_analytics.plans.common import load_fact


@pytest.fixture(scope="module")
def fact_pd(spark, data_root):
    fact = load_fact(spark, f"{data_root}/sf0.001")
    return fact, fact.toPandas()


def _pairs_fact(spark, pairs):
    """A fact with only the zone-id columns, one row per listed (pickup, dropoff) trip."""
    return spark.createDataFrame(pairs, "pu_location_id bigint, do_location_id bigint")


def test_duration_quantiles_within_rank_error(fact_pd):
    fact, pdf = fact_pd
    got = sketches.approx_duration_quantiles(fact).toPandas()
    assert len(got) == pdf["pickup_borough"].nunique(dropna=False)
    for _, row in got.iterrows():
        group = pdf[pdf["pickup_borough"].isna()] if row.pickup_borough is None else pdf[
            pdf["pickup_borough"] == row.pickup_borough
        ]
        values = np.sort(group["trip_duration_min"].dropna().to_numpy())
        assert row.trips == len(group)
        for q, col in ((0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")):
            positions = np.nonzero(np.isclose(values, row[col]))[0] + 1
            assert positions.size, (row.pickup_borough, col)
            lo, hi = (q - 0.01) * len(values), (q + 0.01) * len(values)
            assert ((positions >= np.floor(lo)) & (positions <= np.ceil(hi) + 1)).any()


def test_distinct_bases_close_to_exact(fact_pd):
    fact, pdf = fact_pd
    got = sketches.approx_distinct_bases(fact).toPandas()
    exact = pdf.groupby("pu_location_id", dropna=False)["dispatching_base_num"].nunique()
    trips = pdf.groupby("pu_location_id", dropna=False).size()
    ok = 0
    for _, row in got.iterrows():
        key = np.nan if row.pu_location_id is None or row.pu_location_id != row.pu_location_id else row.pu_location_id
        e = exact.loc[key] if key == key else exact[exact.index.isna()].iloc[0]
        t = trips.loc[key] if key == key else trips[trips.index.isna()].iloc[0]
        assert row.trips == t
        if e == 0:
            assert row.approx_bases == 0
        ok += abs(row.approx_bases - e) <= round(0.05 * e)
    assert ok >= 0.95 * len(got)


def test_sampled_share_is_a_bernoulli_sample(spark):
    # Made-up fact: 60% A, 30% B, 10% C over 200,000 rows.
    n = 200_000
    fact = spark.range(n).select(
        F.when(F.col("id") % 10 < 6, "A").when(F.col("id") % 10 < 9, "B").otherwise("C").alias("provider_name")
    )
    got = {r.provider_name: r for r in sketches.sampled_market_share(fact, seed=7).collect()}
    total = sum(r.sample_trips for r in got.values())
    assert 0.008 * n < total < 0.012 * n
    assert abs(got["A"].est_pct - 60) < 2.0 and abs(got["B"].est_pct - 30) < 2.0
    assert abs(sum(r.est_pct for r in got.values()) - 100) < 1e-9


def test_heavy_hitters_match_exact_top(fact_pd):
    fact, pdf = fact_pd
    got = sketches.heavy_hitter_zone_pairs(fact, k=20).toPandas()
    exact = pdf.groupby(["pu_location_id", "do_location_id"], dropna=False).size().sort_values(ascending=False)
    assert len(got) == min(20, len(exact))
    kth = exact.iloc[len(got) - 1]
    n = len(pdf)
    for _, row in got.iterrows():
        match = exact[
            [(a == row.pu_location_id or (a != a and row.pu_location_id != row.pu_location_id)) and
             (b == row.do_location_id or (b != b and row.do_location_id != row.do_location_id))
             for a, b in exact.index]
        ]
        assert abs(match.iloc[0] - row.est_trips) <= 0.001 * n
    assert got["est_trips"].min() >= kth - 0.002 * n


def _brute_rank(pairs, damping=0.85):
    nodes = sorted({x for p in pairs for x in p if x is not None})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a is not None and b is not None:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    a = np.eye(n) - damping * m
    r = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, r))


def test_flow_rank_solves_the_rank_equation(spark):
    # Made-up trips: a cycle, a hub, a dangling zone (9), self-loops and NULL ends.
    pairs = [(1, 2), (2, 3), (3, 1), (1, 4), (4, 1), (4, 4), (5, 4), (6, 4), (2, 9), (None, 3), (7, None), (4, 1)]
    got = {r.zone_id: r.rank for r in flow_graph.zone_flow_rank(_pairs_fact(spark, pairs)).collect()}
    want = _brute_rank(pairs)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_flow_rank_on_fact(fact_pd, spark):
    fact, pdf = fact_pd
    pairs = [
        (None if a != a else int(a), None if b != b else int(b))
        for a, b in zip(pdf["pu_location_id"], pdf["do_location_id"])
    ]
    got = {r.zone_id: r.rank for r in flow_graph.zone_flow_rank(fact).collect()}
    want = _brute_rank(pairs)
    assert set(got) == set(want)
    assert max(abs(got[k] - v) for k, v in want.items()) < 1e-8


def test_communities_separate_two_dense_groups(spark):
    # Made-up trips: zones 1-4 ride among themselves, zones 11-14 likewise, one trip between.
    group_a, group_b = [1, 2, 3, 4], [11, 12, 13, 14]
    pairs = []
    for group in (group_a, group_b):
        for a in group:
            for b in group:
                if a != b:
                    pairs += [(a, b)] * 5
    pairs += [(1, 11), (20, None)]
    got = {r.zone_id: r for r in flow_graph.zone_flow_communities(_pairs_fact(spark, pairs)).collect()}
    assert {got[z].community for z in group_a} == {1}
    assert {got[z].community for z in group_b} == {11}
    assert got[1].community_zones == 4
    assert got[20].community == 20 and got[20].community_zones == 1


def test_communities_cover_every_zone(fact_pd):
    fact, pdf = fact_pd
    got = flow_graph.zone_flow_communities(fact).toPandas()
    nodes = set(pdf["pu_location_id"].dropna().astype(int)) | set(pdf["do_location_id"].dropna().astype(int))
    assert set(got["zone_id"]) == nodes
    sizes = got.groupby("community").size()
    assert (got.set_index("community")["community_zones"].groupby(level=0).first() == sizes).all()
    assert got["community"].nunique() > 1
