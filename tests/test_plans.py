"""Physical plan shape: broadcast zone joins without shuffling trips, pruned scans, no Python."""

from __future__ import annotations

import pytest

from trip_analytics.plans.common import load_fact, load_zoned
from trip_analytics.operators.reports import provider_market_share


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_joins_broadcast_without_shuffle(spark, sf_dir):
    plan = _plan(load_zoned(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_report_reads_only_needed_columns(spark, sf_dir):
    df = provider_market_share(load_fact(spark, sf_dir))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in plan.splitlines() if "trips.parquet" in line and "ReadSchema" in line]
    assert scan, plan
    read_schema = scan[0].split("ReadSchema:")[1]
    for unused in ("tips", "driver_pay", "tolls", "originating_base_num", "airport_fee"):
        assert unused not in read_schema


def test_validity_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(load_fact(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "trips.parquet" in line and "PushedFilters" in line]
    assert scan, plan
    pushed = scan[0].split("PushedFilters:")[1]
    assert "IsNotNull(trip_miles)" in pushed and "GreaterThanOrEqu" in pushed
    assert "IsNotNull(pickup_datetime)" in pushed
