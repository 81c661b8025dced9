"""Command-line entry for the scheduled monthly run.

    python -m trip_analytics monthly --data DIR --root ROOT --run-id ID [--scheduled-time ISO]

Rebuilds gold from the delivered tables in DIR into the table store at ROOT,
runs the quality gate when the rebuild succeeded, appends both steps to
ROOT/run_log and exits with status 1 when a step failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from trip_analytics.plans.pipeline import PipelineFailed, run_monthly
from trip_analytics.sources.storage import TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trip_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    monthly = sub.add_parser("monthly", help="rebuild gold, then run the quality gate")
    monthly.add_argument("--data", required=True, help="folder holding trips.parquet and zone_lookup.parquet")
    monthly.add_argument("--root", required=True, help="shared folder of the gold table store")
    monthly.add_argument("--run-id", required=True)
    monthly.add_argument("--scheduled-time", default=None, help="ISO time the run was scheduled for")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("trip-analytics-monthly").getOrCreate()
    scheduled = dt.datetime.fromisoformat(args.scheduled_time) if args.scheduled_time else dt.datetime.now()
    try:
        steps = run_monthly(spark, args.data, TableStore(spark, args.root), args.run_id, scheduled)
    except PipelineFailed as failed:
        for step in failed.steps:
            print(step[1], step[2], step[6] or "", file=sys.stderr)
        return 1
    for step in steps:
        print(step[1], step[2], step[6] or "")
    return 0


if __name__ == "__main__":
    sys.exit(main())
