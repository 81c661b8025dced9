"""Monitoring of the scheduled rebuild and gate runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions.columns import wall_clock

RUN_HISTORY_COLUMNS = [
    "query_id",
    "name",
    "state",
    "error_code",
    "error_message",
    "scheduled_time",
    "query_start_time",
    "completed_time",
    "return_value",
    "run_id",
]


def run_history(history: DataFrame, now: dt.datetime | None = None, days: int = 7, limit: int = 50) -> DataFrame:
    """Task runs scheduled in the ``days`` days up to ``now``, newest first, at most ``limit``.

    ``now`` defaults to the latest scheduled time in the history. Every state
    is listed; ties are broken by query id so the cut at ``limit`` is stable.
    The limit is the report's purpose (a monitoring page), and Spark runs the
    order-plus-limit as a per-task top-k, so no task holds more than ``limit``
    rows.
    """
    if now is None:
        latest = history.agg(F.max("scheduled_time").alias("_now"))
        since = latest.select(F.timestamp_add("DAY", F.lit(-days), F.col("_now")).alias("_since"))
        recent = history.join(F.broadcast(since), F.col("scheduled_time") >= F.col("_since"))
    else:
        since = F.timestamp_add("DAY", F.lit(-days), wall_clock(now))
        recent = history.filter(F.col("scheduled_time") >= since)
    return recent.orderBy(F.desc("scheduled_time"), F.asc("query_id")).limit(limit).select(*RUN_HISTORY_COLUMNS)
