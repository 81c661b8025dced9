"""Approximate aggregates and zone flow-graph analyses over the fact.

Most results are estimates or iterative solutions, so they carry no SQL
statement; the tests check them against exact or brute-force answers. The
busiest zone pairs are counted exactly, so that job has its SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trip_analytics.operators import flow_graph, sketches
from trip_analytics.plans.common import load_fact


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip duration per pickup borough."""
    return sketches.approx_duration_quantiles(load_fact(spark, data_dir))


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct dispatching bases per pickup zone."""
    return sketches.approx_distinct_bases(load_fact(spark, data_dir))


def sampled_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider market share estimated from a one percent sample of fact trips."""
    return sketches.sampled_market_share(load_fact(spark, data_dir))


def heavy_hitter_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup and dropoff zone pairs."""
    return sketches.heavy_hitter_zone_pairs(load_fact(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk centrality of each zone in the trip flow graph."""
    return flow_graph.zone_flow_rank(load_fact(spark, data_dir))


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of zones with dense mutual trip flow."""
    return flow_graph.zone_flow_communities(load_fact(spark, data_dir))
