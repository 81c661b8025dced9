"""The stream of landed monthly trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.schemas import TRIP_FILE_COLUMNS, TRIP_FILE_SCHEMA

DEFAULT_FILES_PER_BATCH = 64


def landed_trip_rows(spark: SparkSession, landing: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Streaming rows of the landed files: the 24 declared columns plus ``source_file`` and ``_delivery``.

    ``source_file`` is the name of the monthly file that delivered the row, so
    the month comes from it and not from the pickup times. A monthly file may be
    a folder of part files; ``_delivery`` tells the parts apart.
    """
    stream = (
        spark.readStream.schema(TRIP_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    path = F.col("_metadata.file_path")
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    name = F.when(folder.endswith(".parquet"), folder).otherwise(F.col("_metadata.file_name"))
    return stream.select(*TRIP_FILE_COLUMNS, name.alias("source_file"), F.sha1(path).alias("_delivery"))


def run_until_caught_up(writer) -> None:
    """Start a configured stream writer with an availableNow trigger and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
