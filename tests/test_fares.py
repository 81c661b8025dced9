"""The fare index and unusual fares, over made-up trips and against results worked out by hand."""

from __future__ import annotations

import pytest

from trip_analytics.operators import fares

SCHEMA = (
    "provider_name string, _source_month string, pu_location_id long, do_location_id long, base_passenger_fare double, "
    "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_miles double"
)


def _staged(spark, trips):
    """Staged trips from ``provider, month, pickup zone, dropoff zone, fare``."""
    return spark.createDataFrame([(*trip, None, None, None, None) for trip in trips], SCHEMA)


def _index(spark, trips):
    return {(r[0], r[1]): tuple(r)[2:] for r in fares.fare_price_index(_staged(spark, trips)).collect()}


TRIPS = [
    # The short route doubles from 10 to 20, the long one stays at 100; its share of trips changes.
    ("Uber", "2021-01", 1, 2, 8.0), ("Uber", "2021-01", 1, 2, 12.0), ("Uber", "2021-01", 1, 3, 100.0),
    ("Uber", "2021-02", 1, 2, 20.0), ("Uber", "2021-02", 1, 3, 100.0), ("Uber", "2021-02", 1, 3, 100.0), ("Uber", "2021-02", 9, 9, 5.0),
    ("Uber", "2021-03", 2, 1, 7.0),
    # Another provider starts later; fares that add up to nothing give no index.
    ("Lyft", "2021-02", 1, 2, 0.3), ("Lyft", "2021-02", 1, 2, -0.1), ("Lyft", "2021-02", 1, 2, -0.2), ("Lyft", "2021-03", 1, 2, 4.0),
    (None, "2021-01", 1, 2, 3.0), ("Via", "2021-01", None, 2, 3.0), ("Via", "2021-01", 1, 2, None),
]


def test_index_keeps_the_first_months_mix_of_routes(spark):
    assert _index(spark, TRIPS) == {
        ("Uber", "2021-01"): (3, 2, 100.0),
        ("Uber", "2021-02"): (4, 2, pytest.approx(100 * (2 * 20 + 100) / 120)),
        ("Uber", "2021-03"): (1, 0, None),
        ("Lyft", "2021-02"): (3, 1, None),
        ("Lyft", "2021-03"): (1, 1, None),
    }


def test_index_ignores_how_often_a_route_is_driven_later_and_doubles_with_fares(spark):
    more = _index(spark, TRIPS + [("Uber", "2021-02", 1, 2, 20.0)] * 50)
    assert more["Uber", "2021-02"][2] == pytest.approx(_index(spark, TRIPS)["Uber", "2021-02"][2])
    twice = _index(spark, [(*t[:4], t[4] * 2) if t[:2] == ("Uber", "2021-02") else t for t in TRIPS])
    assert twice["Uber", "2021-02"][2] == pytest.approx(2 * more["Uber", "2021-02"][2])


def test_outliers_lie_three_spreads_outside_the_middle_half(spark):
    # The quartiles of 10 to 16 are 11.5 and 14.5. Of four trips, none is unusual.
    trips = [("Uber", "2021-01", 1, 2, float(f)) for f in range(10, 17)] + [("Uber", "2021-01", 1, 3, f) for f in (1.0, 1.0, 1.0, 900.0)]
    assert fares.fare_outliers(_staged(spark, trips)).count() == 0
    usual = {tuple(r)[:2]: tuple(r)[2:] for r in fares.usual_fares(_staged(spark, trips)).collect()}
    assert usual == {(1, 2): (7, 2.5, 23.5), (1, 3): (4, -673.25, 900.0)}


def test_repeated_outliers_are_kept_and_a_limit_itself_is_usual(spark):
    # Both quartiles are 5, so only 5 is usual, give or take a tenth of a cent.
    steady = [("Lyft", "2021-04", 7, 8, 5.0)] * 12
    odd = [(None, "2021-05", 7, 8, 5.01)] * 2 + [("Lyft", "2021-05", 7, 8, 5.0009)]
    found = fares.fare_outliers(_staged(spark, steady + odd + [("Lyft", "2021-05", 7, None, 99.0)])).collect()
    assert [(r.provider_name, r.base_passenger_fare, r.route_trips, r.usual_low, r.usual_high) for r in found] == [(None, 5.01, 15, 5.0, 5.0)] * 2
