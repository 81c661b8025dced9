"""Declared schemas of the input files and the layers built from them."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _TS, _L, _D, _B = T.StringType(), T.TimestampNTZType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 24 data columns of a monthly trip file, in file order.
TRIP_FILE_FIELDS: list[tuple[str, T.DataType]] = [
    ("hvfhs_license_num", _S),
    ("dispatching_base_num", _S),
    ("originating_base_num", _S),
    ("request_datetime", _TS),
    ("on_scene_datetime", _TS),
    ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS),
    ("PULocationID", _L),
    ("DOLocationID", _L),
    ("trip_miles", _D),
    ("trip_time", _L),
    ("base_passenger_fare", _D),
    ("tolls", _D),
    ("bcf", _D),
    ("sales_tax", _D),
    ("congestion_surcharge", _D),
    ("airport_fee", _D),
    ("tips", _D),
    ("driver_pay", _D),
    ("shared_request_flag", _S),
    ("shared_match_flag", _S),
    ("access_a_ride_flag", _S),
    ("wav_request_flag", _S),
    ("wav_match_flag", _S),
]
TRIP_FILE_COLUMNS = [n for n, _ in TRIP_FILE_FIELDS]
TRIP_FILE_SCHEMA = _struct(TRIP_FILE_FIELDS)

# Trip rows as delivered together with the name of the file that held them.
TRIP_ROWS_SCHEMA = _struct(TRIP_FILE_FIELDS + [("source_file", _S)])

# The raw table: the file columns, the file's month and the load time.
RAW_TRIPS_SCHEMA = _struct(TRIP_FILE_FIELDS + [("_source_month", _S), ("_loaded_at", _TS)])
RAW_TRIPS_COLUMNS = [f.name for f in RAW_TRIPS_SCHEMA.fields]

ZONE_LOOKUP_SCHEMA = _struct(
    [("LocationID", _L), ("Borough", _S), ("Zone", _S), ("service_zone", _S)]
)
ZONE_LOOKUP_COLUMNS = [f.name for f in ZONE_LOOKUP_SCHEMA.fields]

STAGED_TRIP_COLUMNS = [
    "hvfhs_license_num",
    "provider_name",
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "is_airport_trip",
    "tips",
    "driver_pay",
    "is_shared_requested",
    "is_shared_matched",
    "is_wav_requested",
    "is_access_a_ride",
    "_source_month",
]

ZONED_TRIP_COLUMNS = STAGED_TRIP_COLUMNS + [
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "trip_duration_min",
]

# The stored fact carries the pickup date so that day filters can skip files.
FACT_COLUMNS = ZONED_TRIP_COLUMNS + ["pickup_date"]

RUN_LOG_SCHEMA = _struct(
    [
        ("run_id", _S),
        ("step", _S),
        ("state", _S),
        ("scheduled_time", _TS),
        ("completed_time", _TS),
        ("error_code", T.IntegerType()),
        ("message", _S),
    ]
)

_FACT_TYPES = {
    "hvfhs_license_num": _S,
    "provider_name": _S,
    "dispatching_base_num": _S,
    "pickup_datetime": _TS,
    "dropoff_datetime": _TS,
    "pu_location_id": _L,
    "do_location_id": _L,
    "trip_miles": _D,
    "trip_time": _L,
    "base_passenger_fare": _D,
    "tolls": _D,
    "bcf": _D,
    "sales_tax": _D,
    "congestion_surcharge": _D,
    "is_airport_trip": _B,
    "tips": _D,
    "driver_pay": _D,
    "is_shared_requested": _B,
    "is_shared_matched": _B,
    "is_wav_requested": _B,
    "is_access_a_ride": _B,
    "_source_month": _S,
    "pickup_borough": _S,
    "pickup_zone": _S,
    "dropoff_borough": _S,
    "dropoff_zone": _S,
    "trip_duration_min": _D,
    "pickup_date": T.DateType(),
}

# The stored fact, as read back from its files.
FACT_SCHEMA = _struct([(c, _FACT_TYPES[c]) for c in FACT_COLUMNS])

DIM_ZONES_SCHEMA = _struct([("location_id", _L), ("borough", _S), ("zone", _S), ("service_zone", _S)])
DIM_PROVIDERS_SCHEMA = _struct([("hvfhs_license_num", _S), ("provider_name", _S)])
DIM_DATE_SCHEMA = _struct(
    [("date_key", T.DateType())] + [(c, T.IntegerType()) for c in ("year", "month", "day", "day_of_week")] + [("day_name", _S), ("is_weekend", _B)]
)
