"""Whether a BI client can relate the fact to its dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fact column, dimension and the dimension's key.
RELATIONSHIPS = [
    ("hvfhs_license_num", "dim_providers", "hvfhs_license_num"),
    ("pu_location_id", "dim_zones", "location_id"),
    ("do_location_id", "dim_zones", "location_id"),
    ("pickup_date", "dim_date", "date_key"),
]


def star_relationships(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per relationship: fact rows without a key or a partner, repeated and missing dimension keys, rows after the join.

    The fact is counted by key first, so only one row per key meets the dimension. ``usable``
    says whether the dimension can be the one side: no key repeats and none is missing.
    """
    checks = []
    for column, dimension, key in RELATIONSHIPS:
        keys = dimensions[dimension].groupBy(F.col(key).alias("key")).agg(F.count("*").alias("copies"))
        rows = fact.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
        total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
        met = rows.join(keys.where("key IS NOT NULL"), "key", "left").agg(
            total("n").alias("fact_rows"),
            total(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"),
            total(F.when(F.col("key").isNotNull() & F.col("copies").isNull(), F.col("n"))).alias("orphan_rows"),
            total(F.col("n") * F.coalesce("copies", F.lit(1))).alias("joined_rows"),
        )
        held = keys.agg(
            F.count_if(F.col("key").isNotNull() & (F.col("copies") > 1)).alias("repeated_keys"),
            total(F.when(F.col("key").isNull(), F.col("copies"))).alias("null_keys"),
        )
        # Both sides have one row.
        checks.append(
            met.crossJoin(held).select(
                F.lit(column).alias("fact_column"), F.lit(dimension).alias("dimension"), "fact_rows", "null_rows", "orphan_rows",
                "repeated_keys", "null_keys", "joined_rows", ((F.col("repeated_keys") == 0) & (F.col("null_keys") == 0)).alias("usable"),
            )
        )
    return reduce(DataFrame.unionByName, checks)
