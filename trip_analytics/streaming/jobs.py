"""Streaming loaders and per-file monitors over landed monthly trip files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trip_analytics.functions import PROVIDER_NAMES, hour_start, is_valid_trip, source_month, valid_trip_filter
from trip_analytics.functions.columns import wall_clock
from trip_analytics.operators.enrich import int_trips_zoned
from trip_analytics.operators.gold import fact_trips
from trip_analytics.operators.staging import stg_trips, stg_zones
from trip_analytics.schemas import FACT_COLUMNS, TRIP_FILE_COLUMNS, TRIP_FILE_SCHEMA
from trip_analytics.sources.raw import month_file_name_check, raw_trips, write_delivered_files
from trip_analytics.sources.storage import TableStore, in_ranges, path_exists
from trip_analytics.streaming.files import DEFAULT_FILES_PER_BATCH, landed_trip_rows, run_until_caught_up

BATCH_COLUMN = "batch_id"


def _write_batch(df: DataFrame, location: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output to its own ``batch_id=<n>`` folder, replacing a failed attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{location}/{BATCH_COLUMN}={batch_id}")


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    raw_location: str,
    checkpoint: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Load each newly landed file into the raw table once, then stop.

    Rows are stamped with the month in their file's name and the batch's load
    time, and stored by the file that delivered them. A replayed batch replaces
    its own rows only, so a month may come in any number of files.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.select(
            *TRIP_FILE_COLUMNS,
            month_file_name_check(source_month("source_file")).alias("_source_month"),
            wall_clock(dt.datetime.now()).alias("_loaded_at"),
            "_delivery",
        )
        write_delivered_files(stamped, raw_location)

    stream = landed_trip_rows(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))


def zone_hour_counts(rows: DataFrame) -> DataFrame:
    """Valid trips per pickup zone and pickup hour; late rows count in their own hour."""
    return (
        rows.filter(valid_trip_filter())
        .groupBy("PULocationID", hour_start("pickup_datetime").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def stream_zone_hour_counts(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, table: str = "zone_hour_counts",
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Keep running (zone, hour) counts in the streaming state store; publish them after each batch.

    No watermark is set, because no row may be dropped for lateness; the state
    holds one count per (zone, hour) seen, which grows with the calendar and
    the zones, not with the trips. Each batch republishes the full table, so a
    replayed batch simply publishes the same counts again.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        store.replace(table, counts)

    counts = zone_hour_counts(landed_trip_rows(spark, landing, files_per_batch))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)


def file_quality_metrics(rows: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Per source file: rows, rejected rows, and valid rows with an unknown provider or zone.

    A zone counts as matched when the lookup has a row for its id with a
    non-NULL Borough. The matched ids are a small, size-checked broadcast.
    """
    matched = (
        zone_lookup.filter(F.col("Borough").isNotNull()).select(F.col("LocationID").alias("_matched_id")).distinct()
    )
    pu = matched.select(F.col("_matched_id").alias("_pu_matched"))
    do = matched.select(F.col("_matched_id").alias("_do_matched"))
    valid = is_valid_trip()
    flagged = (
        rows.join(pu, rows["PULocationID"] == pu["_pu_matched"], "left")
        .join(do, rows["DOLocationID"] == do["_do_matched"], "left")
    )
    known = F.col("hvfhs_license_num").isin(*PROVIDER_NAMES)
    return flagged.groupBy("source_file").agg(
        F.first(source_month("source_file")).alias("_source_month"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid & ~F.coalesce(known, F.lit(False))).alias("unmapped_provider_rows"),
        F.count_if(valid & F.col("_pu_matched").isNull()).alias("unmatched_pickup_rows"),
        F.count_if(valid & F.col("_do_matched").isNull()).alias("unmatched_dropoff_rows"),
    )


def stream_file_quality_metrics(
    spark: SparkSession, landing: str, zone_lookup: DataFrame, metrics_location: str, checkpoint: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Write the metrics of each batch's files as they arrive, before they reach gold.

    A month's part files can come in several batches; ``read_file_quality_metrics`` adds them up.
    """

    def measure(batch: DataFrame, batch_id: int) -> None:
        _write_batch(file_quality_metrics(batch, zone_lookup), metrics_location, batch_id)

    stream = landed_trip_rows(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(measure).option("checkpointLocation", checkpoint))


def read_file_quality_metrics(spark: SparkSession, metrics_location: str) -> DataFrame:
    """One row per monthly file, over all batches."""
    counts = ["raw_rows", "rejected_rows", "unmapped_provider_rows", "unmatched_pickup_rows", "unmatched_dropoff_rows"]
    rows = read_batches(spark, metrics_location)
    return rows.groupBy("source_file", "_source_month").agg(*(F.sum(c).alias(c) for c in counts))


def stream_dedup_trips(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> None:
    """Stream trip rows keeping each distinct record once.

    Rows that repeat share their ``source_file``. The output is stored by that
    name, so a batch is checked against what earlier batches kept of its own
    files, not against everything seen.
    """
    columns = TRIP_FILE_COLUMNS + ["source_file"]
    schema = StructType([*TRIP_FILE_SCHEMA, StructField("source_file", StringType()), StructField(BATCH_COLUMN, LongType())])

    def dedup(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*columns).dropDuplicates()
        if path_exists(spark, output):
            seen = spark.read.schema(schema).parquet(output).filter(F.col(BATCH_COLUMN) != batch_id)
            # A batch has few files. Their names pick the folders to read, and no shuffle brings a month's rows together.
            files = [row[0] for row in batch.select("source_file").distinct().collect()]
            earlier = seen.filter(F.col("source_file").isin(files)).select(*columns)
            fresh = fresh.subtract(earlier)
        _write_batch(fresh, output, batch_id, partition_by=["source_file"])

    stream = landed_trip_rows(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(dedup).option("checkpointLocation", checkpoint))


def stream_raw_to_fact(
    spark: SparkSession, landing: str, zone_lookup: DataFrame, fact_location: str, checkpoint: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Append each landed file's trips to the fact: validate, decode, attach zones, store.

    The rules are the batch fact's; each batch is stored in its own folder,
    split by pickup date and ordered by pickup time, so a replayed batch
    replaces its first attempt and a restart adds no file twice.
    """
    zones = stg_zones(zone_lookup)

    def append(batch: DataFrame, batch_id: int) -> None:
        fact = fact_trips(int_trips_zoned(stg_trips(raw_trips(batch)), zones)).select(FACT_COLUMNS)
        slices = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        ordered = in_ranges(fact, slices, "pickup_datetime").sortWithinPartitions("pickup_date", "pickup_datetime")
        _write_batch(ordered, fact_location, batch_id, partition_by=["pickup_date"])

    stream = landed_trip_rows(spark, landing, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))


def read_batches(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """Read a batch-keyed output folder, without the batch id column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(location)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df
