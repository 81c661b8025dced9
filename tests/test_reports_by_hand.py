"""Reports and checks over thirteen made-up trips, against results worked out by hand."""

from __future__ import annotations

import pytest

from tests.made_up_trips import TRIPS, write_tables
from trip_analytics.operators.quality import QualityGateError
from trip_analytics.operators.quality import quality_gate as gate
from trip_analytics.plans import dashboards, gold, quality, reports
from trip_analytics.plans.common import load_fact


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("trips"), TRIPS)


EXPECTED = [
    (reports.borough_provider_summary, [
        ("Manhattan", "Uber", 2, 14.5, 20.0, 1.0), ("Manhattan", "Via", 1, 3.0, 0.0, 0.0), ("Queens", "Lyft", 1, 4.0, 5.0, 0.0),
        ("Queens", None, 1, 4.0, 8.0, 0.0), ("Unknown", "Lyft", 1, 15.0, 20.0, 2.0),
    ]),
    (reports.provider_market_share, [("Uber", 3, 37.5), ("Lyft", 2, 25.0), ("Juno", 1, 12.5), ("Via", 1, 12.5), (None, 1, 12.5)]),
    (reports.driver_pay_ratio, [
        ("Juno", 6.0, 8.0, 75.0), ("Lyft", 9.5, 12.5, 76.0), ("Uber", 10.0, 12.0, 83.3), ("Via", 3.0, 0.0, None), (None, 4.0, 8.0, 50.0),
    ]),
    (reports.airport_patterns, [
        ("Juno", False, 1, 8.0, 1.0), ("Lyft", False, 2, 12.5, 3.0), ("Uber", False, 2, 3.0, 1.5), ("Uber", True, 1, 30.0, 10.0),
        ("Via", False, 1, 0.0, 1.0), (None, False, 1, 8.0, 1.0),
    ]),
    (dashboards.executive_kpis, [(8, 77.0, 62.0, 9.63)]),
    (dashboards.driver_pay_by_provider, [("Uber", 3, 30.0, 10.0), ("Lyft", 2, 19.0, 9.5), ("Juno", 1, 6.0, 6.0), (None, 1, 4.0, 4.0), ("Via", 1, 3.0, 3.0)]),
    (dashboards.monthly_trend, [("2021-01", 2, 40.0, 20.0), ("2021-02", 1, 5.0, 5.0), ("2021-03", 5, 32.0, 6.4)]),
    (dashboards.borough_crosstab, [
        ("Manhattan", "Manhattan", 1), ("Manhattan", "N/A", 0), ("Manhattan", "Queens", 2), ("Queens", "Manhattan", 1), ("Queens", "N/A", 0),
        ("Queens", "Queens", 0), ("Unknown", "Manhattan", 0), ("Unknown", "N/A", 1), ("Unknown", "Queens", 0),
    ]),
    (dashboards.top_pickup_zones, [(1, "Manhattan", "Alpha", 3, 40.0), (2, "Queens", "Beta", 2, 13.0), (3, None, "Gamma", 1, -4.0)]),
    (dashboards.top_dropoff_zones, [(1, "Manhattan", "Alpha", 4, 9.0), (2, "Queens", "Beta", 2, 40.0)]),
    (quality.check_time_order, [(0, 2)]),
    (quality.check_providers, [(1,)]),
    (quality.check_zone_integrity, [(8, 2, 1)]),
    (quality.reconcile_rows, [(13, 8, 5)]),
    (quality.raw_rows_by_month, [("2021-01", 2), ("2021-02", 1), ("2021-03", 10)]),
]


@pytest.mark.parametrize("job,expected", [pytest.param(*e, id=e[0].__name__) for e in EXPECTED])
def test_report(spark, folder, job, expected):
    assert [tuple(row) for row in job(spark, folder).collect()] == expected


def test_airport_split(spark, folder):
    assert {tuple(r) for r in dashboards.airport_split(spark, folder).collect()} == {(False, 7, 87.5), (True, 1, 12.5)}


def test_providers_of_valid_trips_only(spark, folder):
    found = {tuple(r) for r in gold.build_dim_providers(spark, folder).collect()}
    assert found == {("HV0002", "Juno"), ("HV0003", "Uber"), ("HV0004", "Via"), ("HV0005", "Lyft"), ("HV9999", None)}


def test_gate_counts_a_row_once_and_quarantines_it(spark, folder, tmp_path):
    with pytest.raises(QualityGateError) as failed:
        gate(load_fact(spark, folder))
    assert failed.value.bad_rows == 3
    assert {r.pu_location_id for r in quality.bad_rows(spark, folder).collect()} == {999, 2, 3}
    assert tuple(quality.quality_gate(spark, write_tables(spark, tmp_path, TRIPS[:5])).first())[:3] == (True, 0, 5)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_are_wall_clock(spark, folder, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = load_fact(spark, folder).orderBy("pickup_datetime").select("trip_duration_min").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in rows] == pytest.approx([10, 30, 1 / 60, 80, 1.5, 5, 5, 5])
