"""The warehouse in the session catalog: layers by name, months replaced by themselves, drifting files, corrections."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from trip_analytics.operators.relationships import star_relationships
from trip_analytics.sources.storage import ranges_for
from trip_analytics.sources.tables import read_trip_rows

LOADED_AT = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.001"


def _same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def test_a_range_is_small_enough_to_sort(spark, sf_dir):
    # Stands for a gigabyte of files: Spark multiplies the size of files by this factor.
    trips = f"{sf_dir}/trips.parquet"
    size = spark.read.parquet(trips)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    spark.conf.set("spark.sql.sources.fileCompressionFactor", str((1 << 30) / size))
    try:
        assert ranges_for(spark.read.parquet(trips)) >= 60
    finally:
        spark.conf.unset("spark.sql.sources.fileCompressionFactor")


def test_more_data_gets_more_ranges(spark, sf_dir, data_root):
    small, large = (read_trip_rows(spark, folder) for folder in (sf_dir, f"{data_root}/sf0.01"))
    assert ranges_for(small) == ranges_for(large) == 1
    assert 1 <= ranges_for(small, 1 << 16) * 4 < ranges_for(large, 1 << 16)
    assert ranges_for(spark.range(10)) == 1


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))


def test_relationships_count_bad_keys(spark):
    fact = spark.createDataFrame(
        [("a", 1, 1, None), ("a", 1, 9, dt.date(2021, 1, 1)), (None, 2, None, dt.date(2021, 1, 1))],
        "hvfhs_license_num string, pu_location_id long, do_location_id long, pickup_date date",
    )
    dimensions = {
        "dim_providers": spark.createDataFrame([("a",), (None,)], "hvfhs_license_num string"),
        "dim_zones": spark.createDataFrame([(1,), (1,), (2,)], "location_id long"),
        "dim_date": spark.createDataFrame([(dt.date(2021, 1, 1),)], "date_key date"),
    }
    got = {r.fact_column: tuple(r)[2:] for r in star_relationships(fact, dimensions).collect()}
    assert got == {
        "hvfhs_license_num": (3, 1, 0, 0, 1, 3, False),
        "pu_location_id": (3, 0, 0, 1, 0, 5, False),
        "do_location_id": (3, 1, 1, 1, 0, 4, False),
        "pickup_date": (3, 1, 0, 0, 0, 3, True),
    }
