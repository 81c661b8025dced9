"""Applying a revised zone lookup: full replacement, upsert by id, diff and trip impact.

All inputs are DataFrames: the current lookup (LocationID, Borough, Zone,
service_zone) and the parsed lines of the revised file from
:func:`trip_analytics.sources.zone_csv.parse_zone_lines`. Comparisons are exact:
NULL equals NULL, case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trip_analytics.schemas import ZONE_LOOKUP_COLUMNS

_ATTRS = ["Borough", "Zone", "service_zone"]


def parse_counts(parsed: DataFrame) -> DataFrame:
    """One row: rows_parsed (data lines) and errors (lines in error)."""
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(F.col("reason").isNotNull()).alias("errors"),
    )


def latest_line_per_id(valid: DataFrame) -> DataFrame:
    """For each LocationID, the valid line with the highest line number.

    A max-by aggregate combines partially before the shuffle, so an id with
    very many lines still costs one small row per task.
    """
    latest = valid.groupBy("LocationID").agg(F.max_by(F.struct(*_ATTRS), "line_no").alias("_row"))
    return latest.select("LocationID", *[F.col(f"_row.{c}").alias(c) for c in _ATTRS])


def merge_zone_update(current: DataFrame, valid: DataFrame) -> DataFrame:
    """Upsert the revised lines into the current lookup by LocationID.

    Each id in the file contributes its latest line, which replaces every
    current row of that id; ids absent from the file keep all their rows.
    ``change`` is 'inserted', 'updated', 'unchanged' or 'kept'.
    """
    new = latest_line_per_id(valid)
    cur = current.select(*ZONE_LOOKUP_COLUMNS)
    cur_side = cur.select(F.col("LocationID").alias("_cid"), *[F.col(c).alias(f"_c_{c}") for c in _ATTRS])
    differs = None
    for c in _ATTRS:
        d = ~F.col(c).eqNullSafe(F.col(f"_c_{c}"))
        differs = d if differs is None else differs | d
    compared = (
        new.join(cur_side, new["LocationID"] == cur_side["_cid"], "left")
        .groupBy("LocationID", *_ATTRS)
        .agg(F.count("_cid").alias("_current_rows"), F.count_if(F.col("_cid").isNotNull() & differs).alias("_diff"))
    )
    upserted = compared.select(
        *ZONE_LOOKUP_COLUMNS,
        F.when(F.col("_current_rows") == 0, "inserted")
        .when(F.col("_diff") > 0, "updated")
        .otherwise("unchanged")
        .alias("change"),
    )
    kept = cur.join(new.select("LocationID"), "LocationID", "left_anti").select(
        *ZONE_LOOKUP_COLUMNS, F.lit("kept").alias("change")
    )
    return upserted.unionByName(kept)


def zone_lookup_diff(current: DataFrame, valid: DataFrame) -> DataFrame:
    """Ids whose set of (Borough, Zone, service_zone) rows differs between the two sides.

    ``status`` is 'added' (no old rows), 'removed' (no new rows) or 'changed';
    old_rows and new_rows count the id's rows on each side, repeats included.
    """
    old = current.select("LocationID", *_ATTRS)
    new = valid.select("LocationID", *_ATTRS)
    # Set difference treats NULLs as equal, as the comparison requires.
    differing = old.subtract(new).unionByName(new.subtract(old)).select("LocationID").distinct()
    counts = (
        old.select("LocationID", F.lit(1).alias("_old"), F.lit(0).alias("_new"))
        .unionByName(new.select("LocationID", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
        .groupBy("LocationID")
        .agg(F.sum("_old").cast("bigint").alias("old_rows"), F.sum("_new").cast("bigint").alias("new_rows"))
    )
    return differing.join(counts, "LocationID").select(
        "LocationID",
        F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed").alias(
            "status"
        ),
        "old_rows",
        "new_rows",
    )


def trips_per_zone_end(fact: DataFrame) -> DataFrame:
    """Fact rows per zone id at each end: (location_id, pickup_trips, dropoff_trips).

    One scan of the fact: both ids of a trip are emitted and counted in one
    partially combined aggregation.
    """
    ends = fact.select(
        F.explode(
            F.array(
                F.struct(F.col("pu_location_id").alias("id"), F.lit(True).alias("is_pickup")),
                F.struct(F.col("do_location_id").alias("id"), F.lit(False).alias("is_pickup")),
            )
        ).alias("_end")
    )
    return (
        ends.filter(F.col("_end.id").isNotNull())
        .groupBy(F.col("_end.id").alias("location_id"))
        .agg(
            F.count_if(F.col("_end.is_pickup")).alias("pickup_trips"),
            F.count_if(~F.col("_end.is_pickup")).alias("dropoff_trips"),
        )
    )


def zone_change_impact(diff: DataFrame, fact: DataFrame) -> DataFrame:
    """For each changed id, the fact rows picked up and dropped off there as they are now."""
    per_zone = trips_per_zone_end(fact)
    changed = diff.select("LocationID", "status")
    return changed.join(per_zone, changed["LocationID"] == per_zone["location_id"], "left").select(
        "LocationID",
        "status",
        F.coalesce("pickup_trips", F.lit(0)).cast("bigint").alias("pickup_trips"),
        F.coalesce("dropoff_trips", F.lit(0)).cast("bigint").alias("dropoff_trips"),
    )
