"""Gold-layer pipeline jobs: rebuild, incremental month refresh, the monthly run with
its gate and run log, run monitoring, clustering measurement and dashboard publishing.

Every job that writes uses a table store under a fresh folder of the session's
shared root (``spark.checkpoint.dir``), and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.operators import dashboards as dash_ops
from trip_analytics.operators import quality as quality_ops
from trip_analytics.operators.clustering import clustering_report as overlap_report
from trip_analytics.operators.clustering import file_key_ranges
from trip_analytics.operators.gold import dim_date, dim_providers, dim_zones
from trip_analytics.operators.reports import provider_market_share
from trip_analytics.operators.summary import summarise
from trip_analytics.operators.runs import run_history as recent_runs
from trip_analytics.plans.common import load_fact, load_staged, load_zones
from trip_analytics.schemas import FACT_SCHEMA, RUN_LOG_SCHEMA
from trip_analytics.sources.gold import publish_calendar, publish_datasets, publish_fact, read_fact
from trip_analytics.sources.gold import rebuild_gold as rebuild_tables
from trip_analytics.sources.storage import TableStore, append_rows, new_work_dir
from trip_analytics.sources.tables import read_task_history

RUN_LOG = "run_log"


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def rebuild_gold_tables(spark: SparkSession, data_dir: str, store: TableStore) -> dict:
    """Rebuild fact, providers and zones from the delivered tables into ``store``."""
    return rebuild_tables(
        store,
        load_fact(spark, data_dir),
        dim_providers(load_staged(spark, data_dir)),
        dim_zones(load_zones(spark, data_dir)),
    )


def rebuild_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fact, provider and zone tables in that order; report the message and row counts."""
    result = rebuild_gold_tables(spark, data_dir, _store(spark, "gold"))
    return spark.createDataFrame(
        [(result["message"], result["fact_rows"], result["provider_rows"], result["zone_rows"])],
        "message string, fact_rows bigint, provider_rows bigint, zone_rows bigint",
    )


class PipelineFailed(RuntimeError):
    """A step of the monthly run failed; the run log already records it."""

    def __init__(self, run_id: str, steps: list[tuple]):
        self.run_id = run_id
        self.steps = steps
        failed = [s[1] for s in steps if s[2] == "FAILED"]
        super().__init__(f"run {run_id}: step(s) failed: {', '.join(failed)}")


def run_monthly(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    run_id: str,
    scheduled_time: dt.datetime,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> list[tuple]:
    """Rebuild gold, then judge the bad rows counted on the way only if the rebuild succeeded; log both steps.

    Appends one run-log row per step to ``<store>/run_log`` and returns this run's
    rows. The first run also stores the date dimension. Raises :class:`PipelineFailed` after logging when a step failed; a
    failed gate leaves the new gold published.
    """
    steps: list[tuple] = []
    try:
        gold = rebuild_gold_tables(spark, data_dir, store)
        publish_calendar(store, dim_date(spark))
        steps.append((run_id, "rebuild", "SUCCEEDED", scheduled_time, clock(), None, gold["message"]))
        rebuilt = True
    except Exception as err:
        steps.append((run_id, "rebuild", "FAILED", scheduled_time, clock(), None, str(err)))
        rebuilt = False
    if not rebuilt:
        steps.append((run_id, "quality_check", "SKIPPED", scheduled_time, None, None, None))
    else:
        try:
            message = quality_ops.judge(gold["bad_rows"], gold["fact_rows"])
            steps.append((run_id, "quality_check", "SUCCEEDED", scheduled_time, clock(), None, message))
        except Exception as err:
            code = getattr(err, "code", None)
            steps.append((run_id, "quality_check", "FAILED", scheduled_time, clock(), code, str(err)))
    append_rows(spark.createDataFrame(steps, RUN_LOG_SCHEMA), f"{store.root}/{RUN_LOG}")
    if any(s[2] == "FAILED" for s in steps):
        raise PipelineFailed(run_id, steps)
    return steps


DEFAULT_RUN_ID = "monthly-2022-01"
DEFAULT_SCHEDULE = dt.datetime(2022, 1, 1, 6, 0, 0)


def monthly_rebuild_and_gate(
    spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID, scheduled_time: dt.datetime = DEFAULT_SCHEDULE
) -> DataFrame:
    """The monthly entry point; returns this run's two run-log rows, as logged.

    A failed step is reported in the returned rows; the command-line entry
    point (``python -m trip_analytics monthly``) exits non-zero in that case.
    """
    store = _store(spark, "gold")
    try:
        run_monthly(spark, data_dir, store, run_id, scheduled_time)
    except PipelineFailed:
        pass
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{store.root}/{RUN_LOG}")
    return log.filter(F.col("run_id") == run_id)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last seven days of task runs up to the latest scheduled one, newest first, at most 50."""
    return recent_runs(read_task_history(spark, data_dir))


RUN_HISTORY_SQL = """SELECT query_id, name, state, error_code, error_message, scheduled_time, query_start_time,
  completed_time, return_value, run_id
FROM task_history
WHERE scheduled_time >= (SELECT MAX(scheduled_time) FROM task_history) - INTERVAL 7 DAY
ORDER BY scheduled_time DESC, query_id ASC
LIMIT 50"""


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per storage file of a freshly built fact: rows, pickup-time range and overlapping files."""
    store = _store(spark, "gold")
    location = publish_fact(store, load_fact(spark, data_dir))
    stored = spark.read.schema(FACT_SCHEMA).parquet(location)
    return overlap_report(file_key_ranges(stored, "pickup_datetime"))


DASHBOARD_DATASETS = [
    "executive_kpis",
    "provider_market_share",
    "driver_pay_by_provider",
    "monthly_trend",
    "borough_crosstab",
    "top_pickup_zones",
    "top_dropoff_zones",
    "airport_split",
]


def dashboard_datasets(fact: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard dataset, from one fact or its summary."""
    return {
        "executive_kpis": dash_ops.executive_kpis(fact),
        "provider_market_share": provider_market_share(fact),
        "driver_pay_by_provider": dash_ops.driver_pay_by_provider(fact),
        "monthly_trend": dash_ops.monthly_trend(fact),
        "borough_crosstab": dash_ops.borough_crosstab(fact),
        "top_pickup_zones": dash_ops.top_pickup_zones(fact),
        "top_dropoff_zones": dash_ops.top_dropoff_zones(fact),
        "airport_split": dash_ops.airport_split(fact),
    }


def publish_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard datasets, all from one stored fact, and report each one's rows."""
    store = _store(spark, "gold")
    publish_fact(store, load_fact(spark, data_dir))
    # The fact is scanned once; its summary feeds all datasets.
    store.replace("trip_summary", summarise(read_fact(store)))
    counts = publish_datasets(store, dashboard_datasets(store.read("trip_summary")))
    return spark.createDataFrame(counts, "dataset_name string, rows bigint")
