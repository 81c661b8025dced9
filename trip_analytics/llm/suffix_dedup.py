"""Finds passages that several documents share, by digests of word runs around minimisers.

A minimiser is the least of the word runs in its neighbourhood. Equal passages have
equal minimisers, wherever they stand, so every shared passage of the wanted length
holds one, and only runs around minimisers of several documents are compared. Of each
digest, a slice of text sends just the smallest and largest document that have it, so
a passage that most documents hold gathers no more rows than there are slices. The
digests that are shared go to files, in which every document then looks up its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from trip_analytics.llm.hash_files import gathered, map_bytes, search, store_of, write_arrays
from trip_analytics.llm.words import Words, packed, runs, slices, split_words, windows
from trip_analytics.sources.storage import new_work_dir

#: Bytes of text to a group of digests.
GROUP_BYTES = 8 << 20
#: Bytes of text whose digests are brought together before they are shuffled.
_SLICE_BYTES = 8 << 20
#: Words of the runs that minimisers are chosen from.
_RUN = 10


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` over each ``size`` neighbours, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def minimisers(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and run hashes such that any ``length`` words of a row hold one, chosen by these words alone."""
    at, value = windows(hashes, first, _RUN)
    near = length - _RUN + 1
    if len(at) < near:
        return at[:0], value[:0]
    least = _sliding(value, near, np.minimum)
    # Runs are numbered without gaps within a row, so a stretch that spans two rows shows in its ends.
    least[at[near - 1 :] - at[: len(least)] != near - 1] = 0
    pad = np.zeros(near - 1, np.uint64)
    chosen = (_sliding(np.concatenate([pad, least, pad]), near, np.maximum) == value) & (value > 0)
    return at[chosen], value[chosen]


def _owners(digest: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct digests in order, with the smallest and largest id of each."""
    order = np.argsort(digest)
    cuts = runs(digest[order])[:-1]
    return digest[order][cuts], np.minimum.reduceat(low[order], cuts), np.maximum.reduceat(high[order], cuts)


def _open(folder: str, kind: str, groups: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each group's shared digests and the first document of each."""
    files = [map_bytes(f"{folder}/{kind}-{part}") for part in range(groups)]
    return [(data[: len(data) // 2].view(np.uint64), data[len(data) // 2 :].view(np.int64)) for data in files]


def _candidates(words: Words, length: int, anchors: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Start and digest of each run of ``length`` words around a minimiser that several documents have."""
    at, value = minimisers(words.hash, words.first, length)
    shared = np.zeros(len(at), bool)
    for _, found, _ in search(anchors, value, value):
        shared[found] = True
    at, n = at[shared], len(words.hash) + 1
    near = np.cumsum(np.bincount(np.maximum(at - length + _RUN, 0), minlength=n) - np.bincount(at + 1, minlength=n)) > 0
    start, digest = windows(words.hash, words.first, length)
    return start[near[start]], digest[near[start]]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words]]:
    for batch in batches:
        done = 0
        for text in slices(batch.column("text"), _SLICE_BYTES):
            yield batch.column("id").slice(done, len(text)).to_numpy(), split_words(text)
            done += len(text)


def _digests(length: int, groups: int, folder: str, kind: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each digest once per slice of text, however many documents have it there."""
        anchors = _open(folder, "anchors", groups) if kind == "passages" else []
        for ids, words in _texts(batches):
            at, digest = _candidates(words, length, anchors) if anchors else minimisers(words.hash, words.first, length)
            if len(at):
                id = ids[np.searchsorted(words.first, at, "right") - 1]
                digest, low, high = _owners(digest, id, id)
                part = (digest % np.uint64(groups)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = runs(part[order])
                yield pa.record_batch([pa.array(part[order][cuts[:-1]]), *packed(order, cuts, digest, low, high)], ["part", "digest", "low", "high"])

    return work


def _write_shared(folder: str, kind: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, owned in gathered(batches, np.uint64, np.int64, np.int64):
            digest, low, high = _owners(*owned)
            write_arrays(f"{folder}/{kind}-{part}", digest[low < high], low[low < high])
            yield pa.record_batch([pa.array([part])], ["part"])

    return work


def _stretches(length: int, groups: int, folder: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, passages = (_open(folder, kind, groups) for kind in ("anchors", "passages"))
        for ids, words in _texts(batches):
            start, digest = _candidates(words, length, anchors)
            first, shared = np.zeros(len(start), np.int64), np.zeros(len(start), bool)
            for file, at, place in search(passages, digest, digest):
                first[at], shared[at] = file[1][place], True
            start, first = start[shared], first[shared]
            row = np.searchsorted(words.first, start, "right") - 1
            order = np.lexsort((start, first, row))
            start, first, row = start[order], first[order], row[order]
            # Starts that are no further apart than a run is long make one stretch.
            new = np.arange(len(start)) == 0
            new[1:] = (np.diff(row) != 0) | (np.diff(first) != 0) | (np.diff(start) > length)
            begin = np.flatnonzero(new)
            last = np.append(begin, len(start))[1:] - 1
            row, base = row[begin], words.first[row[begin]]
            columns = ids[row], (start[begin] - base).astype(np.int32), (start[last] - base + length).astype(np.int32), first[begin]
            yield pa.record_batch([pa.array(c) for c in columns], ["id", "start_word", "end_word", "first_doc_id"])

    return work


def shared_passages(docs: DataFrame, length: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, start_word, end_word, first_doc_id``: each stretch of each document that another document has too.

    Every word of it lies in ``length`` consecutive words that both have, and ``first_doc_id`` is
    the smallest id of a document with these words. Stretches with different first documents stay
    apart and may overlap; the first document has rows of its own. Words stand between blanks and must be equal. Ids must be unique integers; rows
    without id or text, and texts that are shorter, share nothing.
    """
    source = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    folder = new_work_dir(docs.sparkSession, "shared-passages")
    store, name = store_of(folder)
    store.create_dir(name)
    for kind in ("anchors", "passages"):
        for part in range(groups):
            write_arrays(f"{folder}/{kind}-{part}")
        owned = source.mapInArrow(_digests(length, groups, folder, kind), "part long, digest binary, low binary, high binary")
        owned.repartition("part").sortWithinPartitions("part").mapInArrow(_write_shared(folder, kind), "part long").count()
    found = source.mapInArrow(_stretches(length, groups, folder), "id long, start_word int, end_word int, first_doc_id long")
    return found.withColumnRenamed("id", id)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All passages of 50 words or more that documents share."""
    return shared_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
