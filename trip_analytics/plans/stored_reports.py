"""The business reports on a stored fact, as analysts and BI clients run them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.operators import reports
from trip_analytics.plans.common import load_fact
from trip_analytics.sources.gold import publish_fact, read_fact
from trip_analytics.sources.storage import TableStore, new_work_dir

REPORTS = {
    "borough_provider_summary": reports.borough_provider_summary,
    "provider_market_share": reports.provider_market_share,
    "driver_pay_ratio": reports.driver_pay_ratio,
    "airport_patterns": reports.airport_patterns,
}
_KEYS = {"pickup_borough": "string", "provider_name": "string", "is_airport_trip": "boolean"}


def publish_reports(store: TableStore) -> dict[str, DataFrame]:
    """Run every report on the store's fact alone, replace its table and return the tables by name."""
    fact = read_fact(store)
    for name, report in REPORTS.items():
        store.replace(name, report(fact))
    return {name: store.read(name) for name in REPORTS}


def _measures(name: str, table: DataFrame) -> DataFrame:
    """One row per report row and numeric column."""
    keys = [(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _KEYS.items()]
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in table.columns if c not in _KEYS]
    return table.select(F.lit(name).alias("report"), *keys, F.inline(F.array(*values)))


def business_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact once, publish the four business reports from it, and return all their figures."""
    store = TableStore(spark, new_work_dir(spark, "reports"))
    publish_fact(store, load_fact(spark, data_dir))
    return reduce(DataFrame.unionByName, [_measures(name, table) for name, table in publish_reports(store).items()])
