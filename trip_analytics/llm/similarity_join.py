"""Exact near-duplicate classes: texts whose word shingles overlap by a given share.

Each text's shingles are dealt into parts by their hash. Two similar texts differ
in few shingles, so with more parts than that, some part is the same in both.
Only texts that share a part are compared, in a tree of bitmaps that leaves out
pairs that can't overlap enough.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W

from trip_analytics.llm.components import connected_components
from trip_analytics.llm.signature_tree import classes, signature, undecided
from trip_analytics.llm.words import LOWER, mix, packed, releasing, rows_of, slices, split_words, windows
from trip_analytics.sources.storage import cut_lineage

#: Shingles that a group may hold when its texts are compared; larger groups are compared in blocks.
GROUP_SHINGLES = 2_000_000
#: Text whose shingles are made at once; they take about 30 times its size.
_SLICE_BYTES = 1 << 20


def _sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row in order, and where each row starts. A shorter text is one shingle."""
    words = split_words(text, LOWER)
    count, row = np.diff(words.first), rows_of(words.first)
    start, value = windows(words.hash, words.first, size)
    found = [(row[start], value)]
    for n in range(1, min(size, int(count.max(initial=0)) + 1)):
        start, value = windows(words.hash, words.first, n)
        start, value = start[short := count[row[start]] == n], value[short]
        found.append((row[start], mix(value + np.uint64(n))))
    row, value = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(text) + 1))


def _set_ids(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal ones."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def size_classes(percent: int, top: int) -> np.ndarray:
    """Bounds of size classes up to beyond ``top``; similar sets lie in the same class or in neighbours."""
    bounds = [1]
    while len(bounds) < 3 or bounds[-3] <= top:
        bounds.append(max(bounds[-1] + 1, -(-100 * bounds[-1] // percent)))
    return np.array(bounds)


def _part_keys(value: np.ndarray, first: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and keys such that any two similar rows have a key in common.

    Sets a and b of enough similarity differ in at most
    ``(a + b) * (100 - percent) / (100 + percent)`` elements. With more parts than
    this, and twice ``spare`` in addition, over ``2 * spare`` parts are equal, so each
    side may leave out its ``spare`` smallest parts, which say the least.
    """
    size, row = np.diff(first), rows_of(first)
    bounds = size_classes(percent, int(size.max(initial=0)))
    for shift in (0, 1):
        # A set meets those of its own class and the next, then those of the class before.
        group = np.searchsorted(bounds, size, "right") - 1 - shift
        used = (size > 0) & (group >= 0)
        group = np.maximum(group, 0)
        differ = (bounds[group + 1] + bounds[group + 2] - 2) * (100 - percent) // (100 + percent)
        spare = np.where(differ < 3, 0, -(-8 * differ // 100))
        parts = np.where(used, differ + 1 + 2 * spare, 0)
        base = np.concatenate([[0], np.cumsum(parts)])
        inside = used[row]
        r, v = row[inside], value[inside]
        at = base[r] + (v % parts[r].astype(np.uint64)).astype(np.int64)
        filled = np.bincount(at, minlength=base[-1])
        content = np.zeros(base[-1], np.uint64)
        np.add.at(content, at, mix(v))
        owner = np.repeat(np.arange(len(size)), parts)
        order = np.lexsort((filled, owner))
        kept = order[np.arange(len(order)) - base[owner] >= spare[owner]]
        owner = owner[kept]
        place = (kept - base[owner]).astype(np.uint64)
        yield owner, mix(content[kept] + mix(place + (group[owner].astype(np.uint64) << np.uint64(40)))).view(np.int64)


def _describe(size: int):
    @releasing
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for text in slices(batch.column("text"), _SLICE_BYTES):
                value, first = _sets(text, size)
                ids = batch.column("id").slice(at, len(text))
                at += len(text)
                yield pa.record_batch([ids, pa.array(np.diff(first)), pa.array(_set_ids(value, first))], ["id", "n", "set"])

    return work


def _emit_keys(size: int, percent: int):
    @releasing
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in slices(batch.column("text"), _SLICE_BYTES):
                value, first = _sets(text, size)
                ids = _set_ids(value, first)
                for owner, key in _part_keys(value, first, percent):
                    yield pa.record_batch([pa.array(key), pa.array(ids[owner])], ["key", "set"])

    return work


def _shingles(size: int):
    @releasing
    def work(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            done = []
            for text in slices(batch, _SLICE_BYTES):
                value, first = _sets(text, size)
                done += packed(np.arange(len(value)), first, value)
            yield pa.concat_arrays([pa.array([], pa.binary()), *done])

    return work


def _compare(percent: int):
    @releasing
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join the similar sets of each group; rows come ordered by group."""

        def settle(members: dict[int, np.ndarray]) -> pa.RecordBatch:
            ids = np.array([*members], np.int64)
            found = classes([*members.values()], percent) if len(ids) > 1 else np.arange(len(ids))
            linked = found != np.arange(len(ids))
            return pa.record_batch([pa.array(ids[found[linked]]), pa.array(ids[linked])], ["a", "b"])

        now, members = None, {}
        for batch in batches:
            for group, member, elements in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group != now and members:
                    yield settle(members)
                    members = {}
                now = group
                members[member] = np.frombuffer(elements, np.uint64)
        if members:
            yield settle(members)

    return work


@releasing
def _signatures(sets: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in sets:
        yield pa.array([signature(np.frombuffer(s, np.uint64)).tobytes() for s in batch.to_pylist()], pa.binary())


def _leave_out(percent: int):
    @releasing
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Smaller groups of those sets that may be similar to one of another class; rows come ordered by group."""

        def settle(rows: list[tuple]) -> pa.RecordBatch:
            ids, known, size = (np.array(c, np.int64) for c in list(zip(*rows, strict=True))[:3])
            part = undecided(size, [np.frombuffer(r[3], np.uint8) for r in rows], known, percent)
            # Equal groups, found by different keys, get equal names.
            name = np.zeros(len(rows), np.uint64)
            np.add.at(name, part[part >= 0], mix(ids[part >= 0].view(np.uint64)))
            return pa.record_batch([pa.array(name[part[part >= 0]].view(np.int64)), pa.array(ids[part >= 0])], ["group", "set"])

        now, rows = None, []
        for batch in batches:
            for group, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group != now and rows:
                    yield settle(rows)
                    rows = []
                now = group
                rows.append(row)
        if rows:
            yield settle(rows)

    return work


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each group (``group``: long, ``set``)."""
    filled = groups.join(sets, "set").select("group", "set", "elements")
    return filled.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(percent), "a long, b long")


def _blocks(size: Column) -> Column:
    return F.greatest(F.ceil(size / GROUP_SHINGLES), F.lit(1)).cast("int")


def _upto(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1)


def _star_groups(shared: DataFrame) -> DataFrame:
    """Each set with the smallest one that it shares a key with, in blocks that all hold that smallest one."""
    pairs = shared.select("first", "set", "n").where("first != set").distinct()
    blocks = pairs.groupBy("first").agg(_blocks(F.sum("n")).alias("blocks"))
    dealt = pairs.join(blocks, "first").select("first", "set", F.pmod(F.xxhash64("set"), "blocks").alias("block"))
    heads = blocks.select("first", F.col("first").alias("set"), F.explode(_upto("blocks")).alias("block"))
    return dealt.unionAll(heads).select(F.xxhash64("first", "block").alias("group"), "set")


def _open_groups(shared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups that hold every pair of sets which share a key but aren't linked yet.

    Sets in the class of a key's smallest set are linked already, so their blocks
    meet only the blocks of the key's other sets, never each other.
    """
    by_key = W.partitionBy("key")
    placed = shared.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    placed = placed.withColumn("main", F.min(F.when(F.col("set") == F.col("first"), F.col("root"))).over(by_key) == F.col("root"))
    keys = placed.groupBy("key").agg(
        F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("members"),
        F.count("*").alias("count"),
        _blocks(F.sum(F.when(F.col("main"), F.col("n")))).alias("mains"),
        _blocks(F.sum(F.when(~F.col("main"), F.col("n")))).alias("others"),
        F.count(F.when(~F.col("main"), 1)).alias("open"),
    )
    # Near copies share many keys with the same members; one of these keys is enough.
    keys = keys.where("open > 0").groupBy("members", "count", "mains", "others").agg(F.min("key").alias("key"))
    dealt = placed.join(keys, "key").withColumn("block", F.pmod(F.xxhash64("set"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))))
    pair = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.cast("long").alias("a"), b.cast("long").alias("b"))
    meets = F.when(F.col("main"), F.transform(_upto("others"), lambda b: pair(0, F.col("block"), b))).otherwise(
        F.concat(
            F.transform(_upto("mains"), lambda a: pair(0, a, F.col("block"))),
            F.transform(F.filter(_upto("others"), lambda b: b != F.col("block")), lambda b: pair(1, F.least(b, "block"), F.greatest(b, "block"))),
        )
    )
    signed = sets.select("set", F.arrow_udf(_signatures, "binary")("elements").alias("bitmap"))
    met = dealt.select("key", "set", "root", "n", F.explode(meets).alias("meet")).join(signed, "set")
    met = met.select(F.xxhash64("key", "meet").alias("group"), "set", "root", "n", "bitmap")
    return met.repartition("group").sortWithinPartitions("group").mapInArrow(_leave_out(percent), "group long, set long").distinct()


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles that nothing needs any more; it does so when the driver collects garbage.

    One round frees the plans, the next the shuffles that they held. Two more leave time for what still held
    a plan when the first one ran, and for the files to go before the next step writes its own.
    """
    for _ in range(4):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for each row of ``docs`` with an id.

    Words are compared without the case of A-Z. Two texts are linked if their sets of
    ``shingle``-word shingles have an intersection of ``percent`` of their union or more; a
    component holds all texts that links connect, and its id is the smallest one. A text
    with fewer words is one shingle; one without words, or null, is linked with nothing.
    Ids must be unique integers. No pair is left out, whatever the sizes of the groups.
    """
    source = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    described = cut_lineage(source.mapInArrow(_describe(shingle), "id long, n long, set long"))
    keys = source.mapInArrow(_emit_keys(shingle, percent), "key long, set long")
    by_key = W.partitionBy("key")
    shared = keys.select("*", F.min("set").over(by_key).alias("first"), F.max("set").over(by_key).alias("last"))
    shared = shared.where("first < last").select("key", "first", "set").distinct()

    one_each = described.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    shared = cut_lineage(shared.join(one_each.select("set", "n"), "set"))
    _release_shuffles(docs.sparkSession)
    wanted = shared.select("set").distinct().join(one_each, "set")
    elements = F.arrow_udf(_shingles(shingle), "binary")
    sets = cut_lineage(source.join(wanted.select("id", "set"), "id").select("set", elements("text").alias("elements")))
    _release_shuffles(docs.sparkSession)

    links = cut_lineage(_links(_star_groups(shared), sets, percent))
    _release_shuffles(docs.sparkSession)
    roots = connected_components(links)
    rest = cut_lineage(_links(_open_groups(shared, roots, sets, percent), sets, percent))
    if not rest.isEmpty():
        roots = connected_components(links.unionAll(rest))
    _release_shuffles(docs.sparkSession)

    placed = described.join(roots, described.set == roots.node, "left")
    placed = placed.select("id", "n", F.when(F.col("n") > 0, F.coalesce("root", "set")).alias("root"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest ``doc_id`` stays."""
    copies = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents by three-word shingles that overlap by nine tenths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, shingle=3, percent=90)
