"""Publishing and reading the gold tables through a :class:`TableStore`.

The fact is written range-partitioned on ``pickup_datetime`` and sorted within
each task, then laid out in one folder per ``pickup_date``. Each storage file
therefore covers one contiguous slice of pickup time, and a filter on a single
pickup date lists only that date's folder (partition pruning) instead of
opening every file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

from trip_analytics.operators.quality import gate_measures
from trip_analytics.schemas import (
    DIM_PROVIDERS_SCHEMA,
    DIM_ZONES_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
)
from trip_analytics.sources.storage import TableStore, in_ranges

FACT_TABLE = "fact_trips"
PROVIDERS_TABLE = "dim_providers"
ZONES_TABLE = "dim_zones"
DATE_TABLE = "dim_date"


def publish_fact(store: TableStore, fact: DataFrame, files: int | None = None, observed: dict[Observation, list[Column]] | None = None) -> str:
    """Replace the fact with ``fact``, stored ordered by pickup time and split by pickup date.

    ``observed`` names measures to take of the rows while they are written.
    """
    # Sorting on the date first satisfies the writer's per-folder ordering, so
    # it adds no second sort that could disturb the pickup-time order.
    ranged = in_ranges(fact.select(FACT_COLUMNS), files, "pickup_datetime")
    for observation, measures in (observed or {}).items():
        # Behind the shuffle, where each written row passes once even if an executor is lost.
        ranged = ranged.observe(observation, *measures)
    ordered = ranged.sortWithinPartitions("pickup_date", "pickup_datetime")
    return store.replace(FACT_TABLE, ordered, partition_by=["pickup_date"])


def read_fact(store: TableStore) -> DataFrame:
    """The stored fact with its declared column types and order."""
    return store.read(FACT_TABLE, FACT_SCHEMA).select(FACT_COLUMNS)


def publish_dim(store: TableStore, name: str, df: DataFrame) -> str:
    """Replace a small dimension table; it is written as a single file."""
    return store.replace(name, df.coalesce(1))


def read_dim_zones(store: TableStore) -> DataFrame:
    return store.read(ZONES_TABLE, DIM_ZONES_SCHEMA)


def read_dim_providers(store: TableStore) -> DataFrame:
    return store.read(PROVIDERS_TABLE, DIM_PROVIDERS_SCHEMA)


def publish_calendar(store: TableStore, calendar: DataFrame) -> None:
    """Store the date dimension if there is none yet; rebuilds leave it as it is."""
    if not store.exists(DATE_TABLE):
        publish_dim(store, DATE_TABLE, calendar)


REBUILD_MESSAGE = "Gold layer rebuilt successfully"


def rebuild_gold(store: TableStore, fact: DataFrame, providers: DataFrame, zones: DataFrame) -> dict:
    """Replace the fact, the provider dimension and the zone dimension, in that order.

    Each replacement is published only after its write has committed, so when a
    write fails the job fails and every table not yet replaced keeps its old
    rows readable. The date dimension is not touched. Returns the message, the row
    counts of the three tables, and the fact's bad rows, which the write counts on its way.
    """
    written = Observation()
    publish_fact(store, fact, observed={written: gate_measures()})
    publish_dim(store, PROVIDERS_TABLE, providers)
    publish_dim(store, ZONES_TABLE, zones)
    return {
        "message": REBUILD_MESSAGE,
        "fact_rows": written.get["total_rows"],
        "bad_rows": written.get["bad_rows"],
        "provider_rows": read_dim_providers(store).count(),
        "zone_rows": read_dim_zones(store).count(),
    }


def publish_datasets(store: TableStore, datasets: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Write each dataset as a table named after it and return (name, rows) as stored."""
    counts = []
    for name, df in datasets.items():
        store.replace(name, df.coalesce(1))
        counts.append((name, store.read(name).count()))
    return counts
