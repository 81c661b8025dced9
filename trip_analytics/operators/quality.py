"""Data-quality checks and the post-rebuild gate.

Each check is one aggregation returning a single row, so a check reads the
fact once no matter how many counts it reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trip_analytics.functions import PLACEHOLDER_ZONE_IDS, is_valid_trip, percent, round_half_up

GATE_ERROR_CODE = -20001


class QualityGateError(RuntimeError):
    """Raised by the gate when the fact holds bad rows."""

    def __init__(self, bad_rows: int, total_rows: int):
        self.code = GATE_ERROR_CODE
        self.bad_rows = bad_rows
        self.total_rows = total_rows
        super().__init__(f"Quality check failed: {bad_rows} bad rows out of {total_rows}")


def bad_row_condition() -> Column:
    """A fact row is bad when its times are out of order or a provider or borough is missing."""
    return F.coalesce(F.col("dropoff_datetime") <= F.col("pickup_datetime"), F.lit(False)) | (
        F.col("provider_name").isNull() | F.col("pickup_borough").isNull() | F.col("dropoff_borough").isNull()
    )


def bad_rows(fact: DataFrame) -> DataFrame:
    """The fact rows the gate counts as bad, each once, all columns."""
    return fact.filter(bad_row_condition())


def gate_measures() -> list[Column]:
    """What the gate counts: bad_rows and total_rows. A job that writes the fact can observe them on the way."""
    return [F.count_if(bad_row_condition()).alias("bad_rows"), F.count(F.lit(1)).alias("total_rows")]


def gate_counts(fact: DataFrame) -> DataFrame:
    """One row: bad_rows and total_rows, from a single pass over the fact."""
    return fact.agg(*gate_measures())


def gate_message(total_rows: int) -> str:
    return f"All quality checks passed, 0 bad rows out of {total_rows}"


def quality_gate(fact: DataFrame) -> str:
    """Run the gate: return the success message, or raise :class:`QualityGateError`.

    An empty fact passes, and join fan-out alone never fails it.
    """
    row = gate_counts(fact).first()
    return judge(int(row["bad_rows"]), int(row["total_rows"]))


def judge(bad_rows: int, total_rows: int) -> str:
    """The gate's message for these counts, or its error if any row is bad."""
    if bad_rows > 0:
        raise QualityGateError(bad_rows, total_rows)
    return gate_message(total_rows)


def check_time_order(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows whose dropoff is not after pickup, in the fact and in the raw table."""
    fact_bad = fact.agg(F.count_if(F.col("dropoff_datetime") <= F.col("pickup_datetime")).alias("fact_bad_time_order"))
    raw_bad = raw.agg(F.count_if(F.col("dropoff_datetime") <= F.col("pickup_datetime")).alias("raw_bad_time_order"))
    return _one_row(fact_bad, raw_bad)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row without a join: each becomes a scalar subquery."""
    cols = []
    for frame in frames:
        for name in frame.columns:
            cols.append(frame.select(name).scalar().alias(name))
    return frames[0].sparkSession.range(1).select(cols)


def check_providers(fact: DataFrame) -> DataFrame:
    """Fact rows whose licence maps to no known provider."""
    return fact.agg(F.count_if(F.col("provider_name").isNull()).alias("unmapped_providers"))


def check_zone_integrity(fact: DataFrame) -> DataFrame:
    """Total rows and rows with a missing pickup or dropoff borough; (0, NULL, NULL) when empty."""

    def missing(c: str) -> Column:
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")

    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        missing("pickup_borough").alias("unmatched_pickup_zone"),
        missing("dropoff_borough").alias("unmatched_dropoff_zone"),
    )


def reconcile_rows(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows, gold rows and their difference (fan-out can make it negative)."""
    counts = _one_row(raw.agg(F.count(F.lit(1)).alias("raw_rows")), fact.agg(F.count(F.lit(1)).alias("gold_rows")))
    return counts.withColumn("rows_filtered", F.col("raw_rows") - F.col("gold_rows"))


def reject_rate(raw: DataFrame) -> DataFrame:
    """How many raw rows the validity filter removes; rows with NULLs count as rejected."""
    return (
        raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_valid_trip()).alias("passed_rows"))
        .withColumn("rejected_rows", F.col("raw_rows") - F.col("passed_rows"))
        .withColumn("reject_pct", percent("rejected_rows", "raw_rows", 6))
    )


def zone_match_rate(fact: DataFrame) -> DataFrame:
    """Percent of fact rows with a pickup borough and with a dropoff borough."""
    return fact.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("pickup_borough").alias("_pu"),
        F.count("dropoff_borough").alias("_do"),
    ).select(
        percent("_pu", "_n", 6).alias("pickup_match_pct"),
        percent("_do", "_n", 6).alias("dropoff_match_pct"),
    )


def placeholder_share(fact: DataFrame) -> DataFrame:
    """Share of fact trips that start or end in a placeholder zone."""
    at_placeholder = F.col("pu_location_id").isin(*PLACEHOLDER_ZONE_IDS) | F.col("do_location_id").isin(
        *PLACEHOLDER_ZONE_IDS
    )
    return fact.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(at_placeholder, F.lit(False))).alias("placeholder_trips"),
    ).withColumn("placeholder_pct", percent("placeholder_trips", "trips", 6))


__all__ = [
    "GATE_ERROR_CODE",
    "QualityGateError",
    "bad_row_condition",
    "bad_rows",
    "check_providers",
    "check_time_order",
    "check_zone_integrity",
    "gate_counts",
    "gate_measures",
    "gate_message",
    "judge",
    "placeholder_share",
    "quality_gate",
    "reconcile_rows",
    "reject_rate",
    "round_half_up",
    "zone_match_rate",
]
