"""A uniform shuffle into shards of exact sizes.

How many rows of each input block go to each shard is drawn first, from the
distribution that a uniform shuffle has. Each block then permutes its own rows
and deals them by those counts, and each shard permutes what it gets. No step
orders all rows, and only the matrix of counts is made on the driver.
"""

from __future__ import annotations

import json

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W

from trip_analytics.sources.storage import cut_lineage

#: Input partitions are folded into so many blocks at most, which bounds the matrix.
MAX_BLOCKS = 4096


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken from good and bad ones without putting back, are good.

    Works for totals beyond those numpy takes: the weights around the mode follow
    from the ratios of neighbours; those 12 deviations away are too small for a double.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    spread = 20 + int(12 * np.sqrt(drawn * (good / total) * (bad / total)))
    x = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    ratio = np.log(good - x[:-1]) + np.log(drawn - x[:-1]) - np.log(x[1:]) - np.log(bad - drawn + x[1:])
    weight = np.concatenate([[0], np.cumsum(ratio)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(x[np.searchsorted(chance, rng.random() * chance[-1], "right")])


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Counts from each block to each shard; shards' totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(blocks)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in blocks:
        row, left, others = [], size, sum(room)
        for s in range(shards):
            others -= room[s]
            row.append(draw_hypergeometric(rng, room[s], others, left))
            left -= row[-1]
        room = [have - take for have, take in zip(room, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its place there from 0; columns of those names are replaced.

    Repeated rows and nulls are rows like any other. An empty table stays empty.
    The rows are written once to the shared checkpoint folder, so a row keeps its
    number even if an executor is lost and its tasks run again.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    numbered = cut_lineage(
        rows.select(
            F.struct(*kept).alias("row"),
            F.monotonically_increasing_id().alias("id"),
            (F.spark_partition_id() % MAX_BLOCKS).alias("block"),
        )
    )
    sizes = {r.block: r["count"] for r in numbered.groupBy("block").count().collect()}
    matrix = communication_matrix(list(sizes.values()), shards, seed)
    ends = [{"block": b, "ends": np.cumsum(row).tolist()} for b, row in zip(sizes, matrix, strict=True)]
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ends)), "array<struct<block:int,ends:array<bigint>>>")))

    place = F.row_number().over(W.partitionBy("block").orderBy(F.xxhash64("id", F.lit(seed)), "id"))
    dealt = numbered.withColumn("place", place).join(plan, "block")
    dealt = dealt.select(
        "row",
        "id",
        F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
        # Each shard is permuted in parts of about a block's size, in their order.
        F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(max(1, len(sizes) // shards))).alias("part"),
    )
    counts = dealt.groupBy("shard", "part").count()
    before = F.sum("count").over(W.partitionBy("shard").orderBy("part")) - F.col("count")
    order = F.row_number().over(W.partitionBy("shard", "part").orderBy(F.xxhash64("id", F.lit(seed + 2)), "id"))
    slots = dealt.withColumn("order", order).join(counts.select("shard", "part", before.alias("before")), ["shard", "part"])
    return slots.select("row.*", "shard", (F.col("before") + F.col("order") - 1).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """All documents dealt evenly by count, with their size in bytes and a checksum of the text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
