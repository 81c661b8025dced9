"""Further reports over the made-up trips, against results worked out by hand; the order of rows is free."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.made_up_trips import TRIPS, ZONES, write_tables
from trip_analytics.plans import dashboards, gold, pipeline, quality, reports, zones


def _at(text):
    return dt.datetime.fromisoformat(f"2021-{text}")


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("trips"), TRIPS)


EXPECTED = [
    (reports.zone_pair_flows, [
        (1, 2, 2, 40.0, 20.0), (2, 1, 1, 5.0, round(1 / 60, 9)), (264, 265, 1, 20.0, 80.0), (1, 1, 1, 0.0, 1.5), (999, 1, 1, 8.0, 5.0),
        (2, None, 1, 8.0, 5.0), (3, 1, 1, -4.0, 5.0),
    ]),
    (reports.shared_ride_match_rate, [
        ("2021-01", "Uber", 1, 1, 100.0), ("2021-02", "Lyft", 0, 0, None),
        *(("2021-03", provider, 0, 0, None) for provider in ("Lyft", "Via", "Juno", None, "Uber")),
    ]),
    (reports.tip_rate_summary, [
        ("Uber", "Manhattan", 2, 1, 50.0, 1.0), ("Lyft", "Queens", 1, 0, 0.0, None), ("Lyft", "Unknown", 1, 1, 100.0, 2.0),
        ("Via", "Manhattan", 1, 0, 0.0, None), ("Juno", None, 1, 0, 0.0, None), (None, "Queens", 1, 0, 0.0, None), ("Uber", None, 1, 0, 0.0, None),
    ]),
    (reports.base_activity, [
        ("B1", 3, 2, _at("01-01 10:00"), _at("03-15 08:00")), ("B2", 2, 2, _at("02-06 12:00:00.9"), _at("03-17 08:00")),
        ("B264", 1, 1, _at("03-14 01:50"), _at("03-14 01:50")), ("B999", 1, 1, _at("03-16 08:00"), _at("03-16 08:00")),
        ("B3", 1, 1, _at("03-18 08:00"), _at("03-18 08:00")),
    ]),
    (reports.driver_pay_ratio_histogram, [("Uber", 8, 1), ("Uber", 7, 1), ("Lyft", 8, 1), ("Lyft", 7, 1), ("Juno", 7, 1), (None, 5, 1)]),
    (reports.fare_components_by_month, [
        ("2021-01", 2, 40.0, 0.0, 0.0, 0.0, 0.0, 1.0, 29.0, 1), ("2021-02", 1, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0, 0),
        ("2021-03", 5, 32.0, 0.0, 0.0, 0.0, 0.0, 2.0, 29.0, 0),
    ]),
    (reports.airport_zone_traffic, [(2, "pickup", "Lyft", 1, 5.0), (2, "pickup", None, 1, 8.0), (2, "dropoff", "Uber", 2, 20.0)]),
    (reports.weekend_borough_profile, [
        ("Manhattan", False, 2, 5.0, 5.75), ("Manhattan", True, 1, 30.0, 30.0), ("Queens", True, 1, 5.0, 0.02),
        ("Queens", False, 1, 8.0, 5.0), ("Unknown", True, 1, 20.0, 80.0),
    ]),
    (reports.trip_time_discrepancy, [
        ("2021-01", "Uber", 2, 1, 600.0), ("2021-02", "Lyft", 1, 1, 599.0), ("2021-03", "Lyft", 1, 1, 4200.0), ("2021-03", "Via", 1, 1, 510.0),
        *(("2021-03", provider, 1, 1, 300.0) for provider in ("Juno", None, "Uber")),
    ]),
    (reports.trips_by_weekday, [
        (0, "Sun", True, 2, 50.0, 25.0), (1, "Mon", False, 1, 0.0, 0.0), (2, "Tue", False, 1, 8.0, 8.0), (3, "Wed", False, 1, 8.0, 8.0),
        (4, "Thu", False, 1, -4.0, -4.0), (5, "Fri", False, 1, 10.0, 10.0), (6, "Sat", True, 1, 5.0, 5.0),
    ]),
    (reports.service_zone_summary, [("Core Zone", 3, 40.0, 32.0, 13.33), ("Airports", 2, 13.0, 8.0, 6.5), ("N/A", 1, 20.0, 15.0, 20.0), (None, 2, 4.0, 7.0, 2.0)]),
    (reports.monthly_provider_share, [
        ("2021-01", "Uber", 2, 100.0), ("2021-02", "Lyft", 1, 100.0), *(("2021-03", provider, 1, 20.0) for provider in ("Lyft", "Via", "Juno", None, "Uber")),
    ]),
    (reports.month_over_month_growth, [("2021-01", 2, 40.0, None, None), ("2021-02", 1, 5.0, 2, -50.0), ("2021-03", 5, 32.0, 1, 400.0)]),
    (quality.zone_match_rate, [(75.0, 87.5)]),
    (quality.placeholder_share, [(8, 1, 12.5)]),
    (pipeline.publish_dashboard_datasets, [
        ("executive_kpis", 1), ("driver_pay_by_provider", 5), ("monthly_trend", 3), ("borough_crosstab", 9), ("top_pickup_zones", 3),
        ("top_dropoff_zones", 2), ("airport_split", 2), ("provider_market_share", 5),
    ]),
]


@pytest.mark.parametrize("job,expected", [pytest.param(*e, id=e[0].__name__) for e in EXPECTED])
def test_report(spark, folder, job, expected):
    assert _rows(job(spark, folder)) == sorted(expected, key=repr)


def test_missing_zone_names_are_filled_and_providers_are_not(spark, folder):
    filled = dashboards.fill_unknown_zones(spark, folder)
    assert _rows(filled.where("pu_location_id IN (3, 999) OR do_location_id IS NULL").select(
        "pu_location_id", "provider_name", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"
    )) == sorted([
        (3, "Uber", "Unknown", "Gamma", "Manhattan", "Alpha"), (999, "Juno", "Unknown", "Unknown", "Manhattan", "Alpha"),
        (2, None, "Queens", "Beta", "Unknown", "Unknown"),
    ], key=repr)


def test_one_day_holds_trips_that_end_on_the_next(spark, folder):
    found = gold.one_day_pickups(spark, folder, dt.date(2021, 1, 31)).select("pickup_datetime", "dropoff_datetime")
    assert _rows(found) == [(_at("01-31 23:50"), _at("02-01 00:20"))]


def test_star_join_names_service_zones_and_weekdays(spark, folder):
    found = gold.star_join_trips(spark, folder).select("pu_location_id", "do_location_id", "pickup_service_zone", "dropoff_service_zone", "day_name", "is_weekend")
    assert _rows(found) == sorted([
        (1, 2, "Core Zone", "Airports", "Fri", False), (1, 2, "Core Zone", "Airports", "Sun", True), (2, 1, "Airports", "Core Zone", "Sat", True),
        (264, 265, "N/A", "N/A", "Sun", True), (1, 1, "Core Zone", "Core Zone", "Mon", False), (999, 1, None, "Core Zone", "Tue", False),
        (2, None, "Airports", None, "Wed", False), (3, 1, None, "Core Zone", "Thu", False),
    ], key=repr)


def test_change_impact_counts_both_ends_of_changed_zones_only(spark, folder):
    lines = ['"LocationID","Borough","Zone","service_zone"', '1,"Manhattan","Alpha","Core Zone"', '2,"Queens","Beta Park","Airports"',
             '264,"Unknown","Unknown","N/A"', '265,"N/A","N/A","N/A"', '7,"Bronx","New","Outer Zone"']
    spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string").write.mode("overwrite").parquet(f"{folder}/zone_file_lines.parquet")
    assert _rows(zones.zone_lookup_change_impact(spark, folder)) == [(2, "changed", 2, 2), (3, "removed", 1, 0), (7, "added", 0, 0)]


@pytest.fixture(scope="module")
def fortnight(spark, tmp_path_factory):
    """Trips of two weeks; zones 1 and 4 earn the same, in another order."""
    fares = [("05-01 10:05", 1, 0.1), ("05-01 10:55", 1, 0.2), ("05-05 11:00", 1, 0.3), ("05-07 12:00", 4, 0.3), ("05-08 12:00", 4, 0.2),
             ("05-08 12:59", 4, 0.1), ("05-14 12:00", 5, 0.5), ("05-14 13:00", 264, 9.0)]
    trips = [("HV0003", f"2021-{at}", "2021-05-20 00:00", zone, 1, 1.0, fare, None, None, None, "N") for at, zone, fare in fares]
    more = [(4, "Manhattan", "Delta", "Core Zone"), (5, "Manhattan", "Epsilon", "Core Zone")]
    return write_tables(spark, tmp_path_factory.mktemp("fortnight"), trips, ZONES + more)


def test_equal_revenues_share_a_rank(spark, fortnight):
    assert _rows(reports.zone_revenue_rank(spark, fortnight)) == [
        ("Manhattan", 1, "Alpha", 3, 0.6, 1), ("Manhattan", 4, "Delta", 3, 0.6, 1), ("Manhattan", 5, "Epsilon", 1, 0.5, 3),
    ]


def test_seven_days_end_with_the_day_itself(spark, fortnight):
    found = reports.rolling_7day_trips(spark, fortnight).where("pickup_borough = 'Manhattan'").selectExpr("day(pickup_date)", "trips", "trips_7d")
    assert _rows(found) == sorted([(1, 2, 2), (5, 1, 3), (7, 1, 4), (8, 2, 4), (14, 1, 3)], key=repr)


def test_demand_is_counted_by_clock_hour(spark, fortnight):
    assert _rows(reports.hourly_zone_demand(spark, fortnight)) == sorted([
        (1, _at("05-01 10:00"), 2), (1, _at("05-05 11:00"), 1), (4, _at("05-07 12:00"), 1), (4, _at("05-08 12:00"), 2), (5, _at("05-14 12:00"), 1),
        (264, _at("05-14 13:00"), 1),
    ], key=repr)
