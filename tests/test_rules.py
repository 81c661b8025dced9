"""Column rules and staging on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trip_analytics.functions import (
    airport_flag,
    decode_provider,
    is_valid_trip,
    round_half_up,
    whole_seconds_between,
    yes_flag,
)
from trip_analytics.operators.gold import dim_date
from trip_analytics.operators.staging import rejected_trips, stg_trips, valid_trips
from trip_analytics.schemas import RAW_TRIPS_SCHEMA

T0 = dt.datetime(2021, 3, 1, 12, 0, 0)


def _raw(spark, rows):
    """Raw trip rows from dicts; unspecified columns are NULL."""
    names = RAW_TRIPS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_TRIPS_SCHEMA)


def test_decode_provider_exact_codes_only(spark):
    df = spark.createDataFrame(
        [("HV0002",), ("HV0003",), ("HV0004",), ("HV0005",), ("HV0006",), (" HV0003",), ("hv0005",), (None,)],
        "c string",
    )
    got = [r[0] for r in df.select(decode_provider("c")).collect()]
    assert got == ["Juno", "Uber", "Via", "Lyft", None, None, None, None]


def test_yes_flag_keeps_null(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (" ",), (None,)], "c string")
    assert [r[0] for r in df.select(yes_flag("c")).collect()] == [True, False, False, False, None]


def test_airport_flag_never_null(spark):
    df = spark.createDataFrame([(2.5,), (0.0,), (-1.25,), (None,)], "c double")
    assert [r[0] for r in df.select(airport_flag("c")).collect()] == [True, False, False, False]


def test_validity_rejects_nulls_and_order(spark):
    later = T0 + dt.timedelta(minutes=5)
    rows = [
        (T0, later, 1.0, True),
        (T0, T0, 1.0, False),
        (later, T0, 1.0, False),
        (T0, later, 0.0, True),
        (T0, later, -0.1, False),
        (None, later, 1.0, False),
        (T0, None, 1.0, False),
        (T0, later, None, False),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, m double, want boolean")
    got = df.select(is_valid_trip("p", "d", "m").alias("ok"), "want").collect()
    assert all(r.ok == r.want for r in got)


def test_whole_seconds_counts_boundaries(spark):
    a = dt.datetime(2021, 1, 1, 0, 0, 0, 900000)
    b = dt.datetime(2021, 1, 1, 0, 0, 1, 100000)
    df = spark.createDataFrame([(a, b), (T0, T0 + dt.timedelta(seconds=90))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_seconds_between("a", "b")).collect()] == [1, 90]


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (0.125,), (None,), (1e20,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [1.01, -2.68, 0.13, None, 1e20]


def test_kept_plus_rejected_is_raw(spark):
    later = T0 + dt.timedelta(minutes=7)
    rows = [
        {"hvfhs_license_num": "HV0003", "pickup_datetime": T0, "dropoff_datetime": later, "trip_miles": 2.0},
        {"hvfhs_license_num": "HV0003", "pickup_datetime": T0, "dropoff_datetime": later, "trip_miles": 2.0},
        {"hvfhs_license_num": "HV0006", "pickup_datetime": T0, "dropoff_datetime": T0, "trip_miles": 1.0},
        {"hvfhs_license_num": None, "pickup_datetime": None, "dropoff_datetime": later, "trip_miles": 1.0},
        {"hvfhs_license_num": "HV0005", "pickup_datetime": T0, "dropoff_datetime": later, "trip_miles": None},
        {"hvfhs_license_num": "HV0005", "pickup_datetime": T0, "dropoff_datetime": later, "trip_miles": -3.0},
    ]
    raw = _raw(spark, rows)
    kept, rejected = valid_trips(raw).count(), rejected_trips(raw)
    assert kept == 2
    assert kept + rejected.count() == raw.count()
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["missing_miles", "missing_time", "negative_miles", "time_order"]


def test_staging_keeps_unknown_provider_and_repeats(spark):
    later = T0 + dt.timedelta(minutes=3)
    base = {"pickup_datetime": T0, "dropoff_datetime": later, "trip_miles": 1.0, "airport_fee": None}
    rows = [dict(base, hvfhs_license_num="HV0006"), dict(base, hvfhs_license_num="HV0004", shared_request_flag="Y")]
    rows.append(rows[-1])
    staged = stg_trips(_raw(spark, rows)).orderBy("hvfhs_license_num").collect()
    assert [r.provider_name for r in staged] == ["Via", "Via", None]
    assert [r.is_shared_requested for r in staged] == [True, True, None]
    assert all(r.is_airport_trip is False for r in staged)


def test_dim_date_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 2600
    first = cal.orderBy("date_key").first()
    assert first.date_key == dt.date(2019, 1, 1) and first.day_name == "Tue" and first.day_of_week == 2
    last = cal.agg(F.max("date_key")).first()[0]
    assert last == dt.date(2026, 2, 12)
    weekend = cal.filter("is_weekend").select(F.collect_set("day_name")).first()[0]
    assert sorted(weekend) == ["Sat", "Sun"]
