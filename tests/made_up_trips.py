"""Thirteen made-up trips and five zones, and their tables as the jobs read them."""

from __future__ import annotations

import datetime as dt

from trip_analytics.schemas import TRIP_FILE_SCHEMA

# Licence, pickup, dropoff, pickup and dropoff zone, miles, fare, airport fee, tips, driver pay, all flags.
TRIPS = [
    ("HV0003", "2021-01-01 10:00:00", "2021-01-01 10:10:00", 1, 2, 2.0, 10.0, None, 1.0, 8.0, "Y"),
    ("HV0003", "2021-01-31 23:50:00", "2021-02-01 00:20:00", 1, 2, 10.0, 30.0, 2.5, None, 21.0, "N"),
    ("HV0005", "2021-02-06 12:00:00.9", "2021-02-06 12:00:01.1", 2, 1, 0.0, 5.0, 0.0, 0.0, 4.0, "N"),
    ("HV0005", "2021-03-14 01:50:00", "2021-03-14 03:10:00", 264, 265, 6.0, 20.0, -1.0, 2.0, 15.0, "y"),
    ("HV0004", "2021-03-15 08:00:00", "2021-03-15 08:01:30", 1, 1, 1.0, 0.0, 0.0, 0.0, 3.0, None),
    ("HV0002", "2021-03-16 08:00:00", "2021-03-16 08:05:00", 999, 1, 1.0, 8.0, 0.0, 0.0, 6.0, "N"),
    ("HV9999", "2021-03-17 08:00:00", "2021-03-17 08:05:00", 2, None, 1.0, 8.0, 0.0, 0.0, 4.0, "N"),
    ("HV0003", "2021-03-18 08:00:00", "2021-03-18 08:05:00", 3, 1, 1.0, -4.0, 0.0, 0.0, 1.0, "N"),
    ("HV0003", "2021-03-19 08:00:00", "2021-03-19 08:00:00", 1, 1, 1.0, 9.0, 0.0, 0.0, 7.0, "N"),
    ("HV0003", "2021-03-19 09:00:00", "2021-03-19 08:00:00", 1, 1, -1.0, 9.0, 0.0, 0.0, 7.0, "N"),
    ("HV8888", "2021-03-19 10:00:00", "2021-03-19 10:05:00", 1, 1, -1.0, 9.0, 0.0, 0.0, 7.0, "N"),
    ("HV0003", "2021-03-19 11:00:00", "2021-03-19 11:05:00", 1, 1, None, 9.0, 0.0, 0.0, 7.0, "N"),
    ("HV0003", "2021-03-19 12:00:00", None, 1, 1, 1.0, 9.0, 0.0, 0.0, 7.0, "N"),
]
ZONES = [
    (1, "Manhattan", "Alpha", "Core Zone"), (2, "Queens", "Beta", "Airports"), (3, None, "Gamma", None),
    (264, "Unknown", "Unknown", "N/A"), (265, "N/A", "N/A", "N/A"),
]


def write_tables(spark, folder, trips, zones=ZONES):
    """Every trip is reported to take ten minutes, and its base is named for its pickup zone."""
    rows = []
    for licence, pickup, dropoff, pu, do, miles, fare, fee, tips, pay, flag in trips:
        row = dict.fromkeys(TRIP_FILE_SCHEMA.fieldNames())
        row |= {c: flag for c in row if c.endswith("_flag")}
        row |= {
            "hvfhs_license_num": licence, "PULocationID": pu, "DOLocationID": do, "trip_miles": miles, "base_passenger_fare": fare,
            "airport_fee": fee, "tips": tips, "driver_pay": pay, "pickup_datetime": dt.datetime.fromisoformat(pickup),
            "dropoff_datetime": dropoff and dt.datetime.fromisoformat(dropoff), "trip_time": 600, "dispatching_base_num": f"B{pu}",
        }
        rows.append((*row.values(), f"tripdata_hv_{pickup[:7]}.parquet"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIP_FILE_SCHEMA) + ", source_file string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/trips.parquet")
    lookup = spark.createDataFrame(zones, "LocationID long, Borough string, Zone string, service_zone string")
    lookup.write.parquet(f"{folder}/zone_lookup.parquet")
    return str(folder)
