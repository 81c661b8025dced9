"""Reports on bases, waits and peaks, dated zone names and stored reports, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

from trip_analytics.operators import fleet
from trip_analytics.operators.zone_history import parse_revisions, with_dated_zones, zone_history
from trip_analytics.plans.stored_reports import publish_reports
from trip_analytics.schemas import FACT_SCHEMA
from trip_analytics.sources.gold import publish_fact
from trip_analytics.sources.storage import TableStore


def _at(text):
    return dt.datetime.fromisoformat(f"2021-{text}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_peak_counts_trips_from_the_day_before_and_not_those_just_ending(spark):
    trips = [
        ("Uber", _at("01-01 23:00:00"), _at("01-03 00:30:00")),
        ("Uber", _at("01-02 10:00:00"), _at("01-02 10:10:00")),
        ("Uber", _at("01-02 10:10:00"), _at("01-02 10:20:00")),
        ("Uber", _at("01-02 10:19:59.500000"), _at("01-02 10:20:00")),
        ("Uber", _at("01-03 09:00:00"), _at("01-03 09:10:00")),
        (None, _at("01-01 08:00:00"), _at("01-01 08:10:00")),
        (None, _at("01-01 08:00:00"), _at("01-01 08:10:00")),
    ]
    staged = _frame(spark, trips, "provider_name string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert _rows(fleet.peak_concurrent_trips(staged)) == sorted([
        ("Uber", dt.date(2021, 1, 1), 1, _at("01-01 23:00:00")),
        ("Uber", dt.date(2021, 1, 2), 3, _at("01-02 10:19:59.500000")),
        ("Uber", dt.date(2021, 1, 3), 1, _at("01-03 00:00:00")),
        (None, dt.date(2021, 1, 1), 2, _at("01-01 08:00:00")),
    ], key=repr)


def test_wait_quantiles_are_interpolated_and_repeated_zones_repeat_trips(spark):
    start = _at("05-01 12:00:00")
    waits = [(1, 0.0), (1, 10.0), (1, 10.0), (1, 40.5), (2, 7.0), (9, 3.0), (1, -5.0), (1, None)]
    trips = [("HV0003", zone, None if s is None else start - dt.timedelta(seconds=s), start) for zone, s in waits]
    raw = _frame(spark, trips, "hvfhs_license_num string, PULocationID long, request_datetime timestamp_ntz, pickup_datetime timestamp_ntz")
    zones = _frame(spark, [(1, "North"), (2, "South"), (2, "South")], "location_id long, borough string")
    found = {row[0]: (row[1], row[2], round(row[3], 9), round(row[4], 9)) for row in fleet.pickup_wait_quantiles(raw, zones).collect()}
    assert found == {"North": ("Uber", 4, 10.0, 31.35), "South": ("Uber", 2, 7.0, 7.0), None: ("Uber", 1, 3.0, 3.0)}


def test_unknown_licences_do_not_raise_a_bases_providers(spark):
    trips = [("B1", "HV0003", "Uber")] * 2 + [("B1", "HV0005", "Lyft"), ("B1", " HV0003", None), ("b1", "HV0003", "Uber"), (None, None, None)]
    fact = _frame(spark, trips, "dispatching_base_num string, hvfhs_license_num string, provider_name string")
    assert _rows(fleet.base_provider_mix(fact)) == sorted([
        ("B1", "HV0003", "Uber", 2, 2), ("B1", "HV0005", "Lyft", 1, 2), ("B1", " HV0003", None, 1, 2), ("b1", "HV0003", "Uber", 1, 1), (None, None, None, 1, 0),
    ], key=repr)


def test_surcharges_are_summed_per_zone_and_hour(spark):
    trips = [(1, _at("01-01 10:59:59"), 2.75), (1, _at("01-01 10:00:00"), None), (1, _at("01-01 11:00:00"), -2.75), (None, _at("01-01 10:00:00"), 0.0)]
    fact = _frame(spark, trips, "pu_location_id long, pickup_datetime timestamp_ntz, congestion_surcharge double")
    assert _rows(fleet.congestion_by_zone_hour(fact)) == sorted([
        (1, _at("01-01 10:00:00"), 2, 1, 2.75), (1, _at("01-01 11:00:00"), 1, 0, -2.75), (None, _at("01-01 10:00:00"), 1, 0, 0.0),
    ], key=repr)


# Made-up files: the one for May was delivered last, zone 2 is missing from it, and its second line for zone 1 counts.
FILES = {
    "2021-01-01": ["id,b,z,s", "1,North,Old,", "2,South,Park,x"],
    "2021-09-01": ["id,b,z,s", "1,North,New,", "2,South,Park,x", "x,South,Bad,x", ""],
    "2021-05-01": ["id,b,z,s", "1,North,Wrong,", "1,North,New,\r"],
}


def test_history_has_gaps_and_joins_equal_periods(spark):
    lines = [(k, dt.date.fromisoformat(date), line) for k, (date, line) in enumerate((d, x) for d, file in FILES.items() for x in file)]
    lines = _frame(spark, lines, "line_id long, revision_date date, line string")
    parsed = parse_revisions(lines)
    assert [row.line_id for row in parsed.where("reason IS NOT NULL").collect()] == [6]
    history = zone_history(lines, parsed)
    january, may, september = (dt.date(2021, month, 1) for month in (1, 5, 9))
    assert _rows(history) == sorted([
        (1, "North", "Old", None, january, may), (1, "North", "New", None, may, None),
        (2, "South", "Park", "x", january, may), (2, "South", "Park", "x", september, None),
    ], key=repr)

    trips = [(_at("04-30 23:59:59"), 1, 2), (_at("05-01 00:00:00"), 1, 2), (_at("12-01 00:00:00"), None, 7)]
    staged = _frame(spark, trips, "pickup_datetime timestamp_ntz, pu_location_id long, do_location_id long").selectExpr(
        "*", "'HV0003' AS hvfhs_license_num", "'Uber' AS provider_name", "pickup_datetime AS dropoff_datetime", "1D AS trip_miles",
        "1D AS base_passenger_fare", "1D AS driver_pay", "'2021-01' AS _source_month",
    )
    named = with_dated_zones(staged, history).orderBy("pickup_datetime")
    assert [tuple(row)[-4:] for row in named.collect()] == [("North", "Old", "South", "Park"), ("North", "New", None, None), (None,) * 4]


def test_reports_read_only_the_stored_fact(spark, tmp_path):
    trip = dict.fromkeys(FACT_SCHEMA.fieldNames()) | {
        "provider_name": "Uber", "pickup_borough": "North", "pickup_datetime": _at("01-01 10:00:00"), "pickup_date": dt.date(2021, 1, 1),
        "driver_pay": 8.0, "base_passenger_fare": 10.0, "tips": 1.0, "trip_miles": 2.0, "is_airport_trip": False,
    }
    store = TableStore(spark, str(tmp_path))
    publish_fact(store, spark.createDataFrame([tuple(trip.values())], FACT_SCHEMA), 1)
    tables = publish_reports(store)
    assert [tuple(row) for row in tables["provider_market_share"].collect()] == [("Uber", 1, 100.0)]
    assert [tuple(row) for row in tables["driver_pay_ratio"].collect()] == [("Uber", 8.0, 10.0, 80.0)]
