"""How well a stored table is ordered on a key: per storage file, its rows, key range and overlaps.

Two files overlap when their [min_key, max_key] ranges share more than one
instant. For a file i with min_i < max_i, the files it does *not* overlap are
those ending at or before min_i and those starting at or after max_i, two
disjoint sets. So

    overlaps_i = N - 1 - #{j : max_j <= min_i} - #{j : min_j >= max_i}
               = #{j : min_j < max_i} - 1 - #{j : max_j <= min_i}

where N counts files with a proper range (a file whose keys are all one instant
shares at most one instant with anything). Both counts are ranks in a sorted
list of endpoints; :func:`count_at_most` computes them with a range shuffle and
per-partition running counts, so no step needs all files in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def file_key_ranges(stored: DataFrame, key: str) -> DataFrame:
    """One row per storage file: unit (its path), rows, min_key and max_key (non-NULL keys only).

    ``stored`` must be read straight from files, so that ``_metadata`` is available.
    """
    return stored.groupBy(F.col("_metadata.file_path").alias("unit")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def count_at_most(values: DataFrame, probes: DataFrame, strict: bool = False) -> DataFrame:
    """For each probe (unit, v), how many ``values`` (v) are <= v, or < v when ``strict``.

    Values and probes are range-partitioned together on (v, kind), where kind
    orders values before probes at equal v for ``<=`` and after them for ``<``.
    The answer is then the values in earlier partitions (a running sum over one
    small row per partition) plus the values before the probe in its own
    partition (a running count within the partition).
    """
    value_kind, probe_kind = (1, 0) if strict else (0, 1)
    events = values.select("v", F.lit(value_kind).alias("kind"), F.lit(None).cast("string").alias("unit")).unionByName(
        probes.select("v", F.lit(probe_kind).alias("kind"), "unit")
    )
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = events.repartitionByRange(parts, "v", "kind", "unit").withColumn("_part", F.spark_partition_id())
    is_value = F.col("unit").isNull().cast("bigint")
    within = ranged.withColumn(
        "_before",
        F.sum(is_value).over(
            Window.partitionBy("_part").orderBy("v", "kind", "unit").rowsBetween(Window.unboundedPreceding, 0)
        )
        - is_value,
    )
    per_part = ranged.groupBy("_part").agg(F.sum(is_value).alias("_n"))
    offsets = per_part.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    return (
        within.filter(F.col("unit").isNotNull())
        .join((offsets), "_part")
        .select("unit", (F.col("_offset") + F.col("_before")).cast("bigint").alias("n"))
    )


def clustering_report(ranges: DataFrame) -> DataFrame:
    """Add ``overlaps`` to per-file key ranges (unit, rows, min_key, max_key)."""
    proper = ranges.filter(F.col("min_key") < F.col("max_key"))
    ends_before = count_at_most(
        proper.select(F.col("max_key").alias("v")), proper.select("unit", F.col("min_key").alias("v"))
    ).withColumnRenamed("n", "_ends_before")
    starts_before_max = count_at_most(
        proper.select(F.col("min_key").alias("v")), proper.select("unit", F.col("max_key").alias("v")), strict=True
    ).withColumnRenamed("n", "_starts_before")
    # N - #{starts at or after max_i} = #{starts before max_i}, which counts the file itself.
    overlaps = ends_before.join(starts_before_max, "unit").select(
        "unit", (F.col("_starts_before") - 1 - F.col("_ends_before")).alias("overlaps")
    )
    return ranges.join(overlaps, "unit", "left").select(
        "unit", "rows", "min_key", "max_key", F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps")
    )
