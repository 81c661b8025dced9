"""Gold publishing, the gate, the monthly run, clustering and refresh, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trip_analytics.operators import quality
from trip_analytics.operators.clustering import clustering_report, file_key_ranges
from trip_analytics.operators.summary import summarise
from trip_analytics.plans import pipeline
from trip_analytics.plans.common import load_fact
from trip_analytics.plans.gold import star_join_trips
from trip_analytics.schemas import FACT_SCHEMA, RUN_LOG_SCHEMA
from trip_analytics.sources import storage
from trip_analytics.sources.gold import publish_calendar, publish_fact, read_fact
from trip_analytics.sources.storage import TableStore, in_ranges


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.001"


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp")))


def test_gate_passes_on_clean_rows_and_fails_on_bad(spark, sf_dir):
    fact = load_fact(spark, sf_dir)
    clean = fact.filter(~quality.bad_row_condition())
    n = clean.count()
    assert quality.quality_gate(clean) == f"All quality checks passed, 0 bad rows out of {n}"
    assert quality.quality_gate(clean.limit(0)) == "All quality checks passed, 0 bad rows out of 0"
    bad = quality.bad_rows(fact).count()
    if bad:
        with pytest.raises(quality.QualityGateError) as err:
            quality.quality_gate(fact)
        assert err.value.code == -20001 and err.value.bad_rows == bad


def test_failed_write_keeps_old_table(spark, sf_dir):
    store = _store(spark)
    publish_fact(store, load_fact(spark, sf_dir))
    before = read_fact(store).count()
    boom = load_fact(spark, sf_dir).withColumn("pickup_date", F.raise_error(F.lit("write fails")).cast("date"))
    with pytest.raises(Exception):
        publish_fact(store, boom)
    assert read_fact(store).count() == before


def test_clustering_overlaps_match_brute_force(spark, sf_dir):
    store = _store(spark)
    location = publish_fact(store, load_fact(spark, sf_dir), files=4)
    stored = spark.read.schema(FACT_SCHEMA).parquet(location)
    rows = clustering_report(file_key_ranges(stored, "pickup_datetime")).collect()
    assert sum(r.rows for r in rows) == stored.count()

    def overlap(a, b):
        return min(a.max_key, b.max_key) > max(a.min_key, b.min_key)

    for a in rows:
        want = sum(1 for b in rows if b.unit != a.unit and a.min_key and b.min_key and overlap(a, b))
        assert a.overlaps == want
        assert a.min_key is None or a.min_key <= a.max_key
    # A shuffled copy, written without clustering, overlaps heavily.
    shuffled_dir = f"{store.root}/shuffled"
    stored.repartition(4).write.parquet(shuffled_dir)
    shuffled = clustering_report(file_key_ranges(spark.read.schema(FACT_SCHEMA).parquet(shuffled_dir), "pickup_datetime"))
    assert shuffled.agg(F.max("overlaps")).first()[0] == 3


def test_storing_a_fact_computes_each_row_once(spark, sf_dir):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        seen.add(1)
        return value

    store = _store(spark)
    publish_fact(store, load_fact(spark, sf_dir).withColumn("tips", counted("tips")), files=4)
    assert seen.value == read_fact(store).count() > 0


def test_ranges_follow_each_other_and_are_alike(spark):
    # Two letters with 100 hours each, ten rows an hour, and ten rows without a time.
    time = F.expr("TIMESTAMP_NTZ'1969-12-30 00:00:00.5' + make_dt_interval(0, CAST(id % 100 AS INT))")
    rows = spark.range(2000).select(F.when(F.col("id") < 1000, "a").otherwise("b").alias("letter"), time.alias("time"))
    rows = rows.union(spark.range(10).select(F.lit("a"), F.lit(None).cast("timestamp_ntz")))
    key = F.struct("letter", "time")
    ranged = in_ranges(rows, 4, "time", "letter")
    assert ranged.columns == rows.columns
    parts = ranged.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high"))
    found = parts.orderBy("part").select("rows", F.coalesce(F.lag("high").over(Window.orderBy("part")) < F.col("low"), F.lit(True)).alias("after")).collect()
    assert [row.after for row in found] == [True] * 4
    assert sum(row.rows for row in found) == 2010 and all(490 <= row.rows <= 515 for row in found)


def test_ranges_stay_small_however_well_files_compress(spark, monkeypatch):
    monkeypatch.setattr(storage, "RANGE_ROWS", 100)
    # Four rows each hour, in no file at all.
    rows = spark.range(2000).select(F.timestamp_seconds(F.col("id") * 900).cast("timestamp_ntz").alias("time"))
    sizes = [row[1] for row in in_ranges(rows, None, "time").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 20 and max(sizes) <= 104
    assert in_ranges(rows.limit(0), None, "time").count() == 0


def test_monthly_run_logs_both_steps(spark, sf_dir):
    store = _store(spark)
    clock = iter([dt.datetime(2022, 1, 1, 6, 5), dt.datetime(2022, 1, 1, 6, 9)])
    scheduled = dt.datetime(2022, 1, 1, 6, 0)
    bad = quality.bad_rows(load_fact(spark, sf_dir)).count()
    try:
        steps = pipeline.run_monthly(spark, sf_dir, store, "r1", scheduled, clock=lambda: next(clock))
        assert bad == 0
    except pipeline.PipelineFailed as failed:
        assert bad > 0
        steps = failed.steps
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{store.root}/run_log").orderBy("completed_time").collect()
    assert [(r.step, r.completed_time) for r in log] == [
        ("rebuild", dt.datetime(2022, 1, 1, 6, 5)),
        ("quality_check", dt.datetime(2022, 1, 1, 6, 9)),
    ]
    assert log[0].state == "SUCCEEDED" and log[0].message == "Gold layer rebuilt successfully"
    assert log[1].state == ("FAILED" if bad else "SUCCEEDED")
    assert log[1].error_code == (-20001 if bad else None)
    assert len(steps) == 2
    stored = store.current_location("dim_date")
    assert spark.read.parquet(stored).count() == 2600
    publish_calendar(store, spark.range(1))
    assert store.current_location("dim_date") == stored


def test_monthly_run_skips_gate_after_failed_rebuild(spark, tmp_path):
    store = _store(spark)
    with pytest.raises(pipeline.PipelineFailed) as failed:
        pipeline.run_monthly(spark, str(tmp_path / "missing"), store, "r2", dt.datetime(2022, 2, 1, 6, 0))
    states = [(s[1], s[2]) for s in failed.value.steps]
    assert states == [("rebuild", "FAILED"), ("quality_check", "SKIPPED")]
    assert failed.value.steps[1][4] is None


def test_run_history_window_and_order(spark):
    t = dt.datetime(2021, 6, 1, 6, 0)
    rows = [(f"q{i:02d}", "TASK_REBUILD_GOLD", "SUCCEEDED", None, None, t - dt.timedelta(days=i % 10), None, None, None, i)
            for i in range(20)]
    history = spark.createDataFrame(
        rows,
        "query_id string, name string, state string, error_code string, error_message string, "
        "scheduled_time timestamp_ntz, query_start_time timestamp_ntz, completed_time timestamp_ntz, "
        "return_value string, run_id bigint",
    )
    from trip_analytics.operators.runs import run_history

    got = [r.query_id for r in run_history(history, limit=5).collect()]
    assert got == ["q00", "q10", "q01", "q11", "q02"]
    assert run_history(history).count() == 16


def test_write_counts_what_the_gate_counts(spark, sf_dir):
    store = _store(spark)
    gold = pipeline.rebuild_gold_tables(spark, sf_dir, store)
    counts = quality.gate_counts(read_fact(store)).first()
    assert (gold["bad_rows"], gold["fact_rows"]) == (counts.bad_rows, counts.total_rows)


def test_dashboards_from_the_summary_equal_those_from_the_fact(spark, sf_dir):
    fact = load_fact(spark, sf_dir)
    stored = _store(spark)
    stored.replace("trip_summary", summarise(fact))
    from_summary = pipeline.dashboard_datasets(stored.read("trip_summary"))
    for name, want in pipeline.dashboard_datasets(fact).items():
        assert from_summary[name].dtypes == want.dtypes
        assert from_summary[name].collect() == want.collect(), name


def test_weekend_filter_reads_weekend_folders_only(spark, sf_dir):
    trips = star_join_trips(spark, sf_dir).where("is_weekend")
    assert "dynamicpruning" in trips._jdf.queryExecution().optimizedPlan().toString()
    weekend = load_fact(spark, sf_dir).where(F.dayofweek("pickup_date").isin(1, 7))
    # A licence or zone that a dimension holds twice repeats its trips.
    assert trips.select("pickup_datetime").distinct().exceptAll(weekend.select("pickup_datetime").distinct()).isEmpty()
    assert {r[0] for r in trips.select("day_name").distinct().collect()} == {"Sat", "Sun"}
