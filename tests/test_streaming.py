"""Streaming jobs over made-up trips that land in two waves, with a restart in between."""

from __future__ import annotations

import pytest

from tests.made_up_trips import TRIPS, write_tables
from trip_analytics.plans.common import load_fact
from trip_analytics.schemas import FACT_COLUMNS
from trip_analytics.sources.storage import TableStore
from trip_analytics.sources.tables import read_zone_lookup
from trip_analytics.streaming import jobs

FILES = [f"tripdata_hv_2021-0{month}.parquet" for month in (1, 2, 3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("delivered"), TRIPS)


def _land_and_run(spark, folder, landing, run, waves=(FILES[:1], FILES[1:])):
    trips = spark.read.parquet(f"{folder}/trips.parquet")
    for names in waves:
        for name in names:
            trips.where(trips.source_file == name).drop("source_file").write.mode("append").parquet(f"{landing}/{name}")
        run()
    run()


def test_counts_go_on_after_a_restart(spark, folder, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    _land_and_run(spark, folder, f"{tmp_path}/in", lambda: jobs.stream_zone_hour_counts(spark, f"{tmp_path}/in", store, f"{tmp_path}/ckpt"))
    counts = store.read("zone_hour_counts")
    assert {(r.PULocationID, r.hour_start.isoformat()[5:13], r.trips) for r in counts.collect()} == {
        (1, "01-01T10", 1), (1, "01-31T23", 1), (2, "02-06T12", 1), (264, "03-14T01", 1), (1, "03-15T08", 1), (999, "03-16T08", 1),
        (2, "03-17T08", 1), (3, "03-18T08", 1),
    }


def test_metrics_of_each_file(spark, folder, tmp_path):
    lookup = read_zone_lookup(spark, folder)
    _land_and_run(spark, folder, f"{tmp_path}/in", lambda: jobs.stream_file_quality_metrics(spark, f"{tmp_path}/in", lookup, f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    assert sorted(map(tuple, jobs.read_file_quality_metrics(spark, f"{tmp_path}/out").collect())) == [
        (FILES[0], "2021-01", 2, 0, 0, 0, 0), (FILES[1], "2021-02", 1, 0, 0, 0, 0), (FILES[2], "2021-03", 10, 5, 1, 2, 1),
    ]


def test_rows_that_repeat_in_a_later_batch_are_dropped(spark, folder, tmp_path):
    # The first file is delivered again, in further parts.
    _land_and_run(spark, folder, f"{tmp_path}/in", lambda: jobs.stream_dedup_trips(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt"), (FILES[:2], FILES))
    found = jobs.read_batches(spark, f"{tmp_path}/out")
    assert found.count() == len(TRIPS)
    assert found.groupBy("pickup_datetime", "dropoff_datetime").count().where("count > 1").count() == 0


def test_repeats_are_sought_among_rows_of_the_same_files_only(spark, folder, tmp_path):
    def run():
        jobs.stream_dedup_trips(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt")
        for part in tmp_path.glob(f"out/batch_id=*/source_file={FILES[0]}/*.parquet"):
            part.write_text("made up for this test, so that reading the first month's rows again fails")

    _land_and_run(spark, folder, f"{tmp_path}/in", run)
    later = spark.read.parquet(*map(str, tmp_path.glob("out/batch_id=*/source_file=*0[23].parquet")))
    assert later.count() == len([trip for trip in spark.read.parquet(f"{folder}/trips.parquet").distinct().collect() if trip.source_file != FILES[0]])


def test_streamed_fact_equals_the_batch_fact(spark, folder, tmp_path):
    lookup = read_zone_lookup(spark, folder)
    _land_and_run(spark, folder, f"{tmp_path}/in", lambda: jobs.stream_raw_to_fact(spark, f"{tmp_path}/in", lookup, f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    found, wanted = jobs.read_batches(spark, f"{tmp_path}/out").select(FACT_COLUMNS), load_fact(spark, folder).select(FACT_COLUMNS)
    assert found.count() == 8
    assert found.exceptAll(wanted).count() == 0
