"""Removal of word runs that an earlier document already has.

Every run of ``window`` words is hashed. The digests are dealt into groups, as many
as the size of the text asks for, by a landmark that neighbouring runs share, so a
repeated passage meets few groups. Sorting a group shows which runs an earlier document has.
What a group finds goes on in shelves that hold many documents each, where the places of
a document come together. Longer repeats need no search of their own: each is a chain of such runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from trip_analytics.llm.words import mix, packed, releasing, rows_of, runs, slices, split_words, windows

#: Bytes of text whose suffixes make a group; a suffix takes about three times its share while sorted.
GROUP_BYTES = 8 << 20
#: Words of the short runs that serve as landmarks.
_LANDMARK = 3
_NODES = "part long, digests binary, ids binary, steps binary"
_FOUND = "shelf long, ids binary, places binary"


def _landmarks(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` words the smallest hash of the short runs in it. Neighbouring runs mostly share theirs."""
    short = min(_LANDMARK, window)
    value = np.zeros(max(len(hashes) - short + 1, 0), np.uint64)
    for k in range(short):
        value = mix(value + hashes[k : k + len(value)])
    covered, wanted = 1, window - short + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        value = np.minimum(value[:-step], value[step:])
        covered += step
    return value


def _later_owners(digest: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by digest and id, and for each in that order whether a smaller id has the digest too."""
    order = np.lexsort((ids, digest))
    d, i = digest[order], ids[order]
    start = runs(d)
    return order, np.repeat(i[start[:-1]], np.diff(start)) < i


def _shelf(ids: np.ndarray, shelves: int) -> np.ndarray:
    """The shelf on which the places of each document are gathered."""
    return (mix(ids.astype(np.uint64)) % np.uint64(shelves)).astype(np.int64)


def _file_suffixes(window: int, groups: int):
    @releasing
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for text in slices(batch.column("text")):
                ids = batch.column("id").slice(at, len(text)).to_numpy()
                at += len(text)
                words = split_words(text)
                start, digest = windows(words.hash, words.first, window)
                landmark = _landmarks(words.hash, window)[start]
                row = rows_of(words.first)[start]
                place = (start - words.first[row]).astype(np.uint32)
                # What is repeated within the slice is settled here, so a passage that most
                # documents have reaches its group once per slice, not once per document.
                order, later = _later_owners(digest, ids[row])
                part = np.where(later, -1 - _shelf(ids[row][order], groups), (landmark[order] % np.uint64(groups)).astype(np.int64))
                keep = np.lexsort((place[order], row[order], part))
                order, part = order[keep], part[keep]
                cuts = runs(part)
                # Steps between places are mostly one, which compresses well.
                step = np.diff(place[order], prepend=np.uint32(0))
                step[cuts[:-1]] = place[order][cuts[:-1]]
                columns = *packed(order, cuts, digest, ids[row]), *packed(np.arange(len(order)), cuts, step)
                yield pa.record_batch([pa.array(part[cuts[:-1]]), *columns], ["part", "digests", "ids", "steps"])

    return work


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each part, without its number; they come ordered by part."""
    now, rows = None, []
    for batch in batches:
        for part, *columns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            # Settled places, in parts below zero, need no partner, so they never gather.
            if rows and (part != now or part < 0):
                yield now, rows
                rows = []
            now = part
            rows.append(columns)
    if rows:
        yield now, rows


def _find_repeats(shelves: int):
    @releasing
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places that an earlier document has too, group by group, in one row for each shelf."""
        for part, rows in _by_part(batches):
            digests, owners, steps = zip(*rows, strict=True)
            ids = np.frombuffer(b"".join(owners), np.int64)
            place = np.concatenate([np.cumsum(np.frombuffer(s, np.uint32), dtype=np.uint32) for s in steps])
            if part >= 0:
                order, later = _later_owners(np.frombuffer(b"".join(digests), np.uint64), ids)
                order = order[later]
                shelf = _shelf(ids[order], shelves)
            else:
                order, shelf = np.arange(len(ids)), np.full(len(ids), -1 - part)
            put = np.lexsort((place[order], ids[order], shelf))
            order, shelf = order[put], shelf[put]
            cuts = runs(shelf)
            yield pa.record_batch([pa.array(shelf[cuts[:-1]]), *packed(order, cuts, ids, place)], ["shelf", "ids", "places"])

    return work


@releasing
def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of each document in one row; rows come ordered by shelf."""
    for _, rows in _by_part(batches):
        owners, places = zip(*rows, strict=True)
        ids, place = np.frombuffer(b"".join(owners), np.int64), np.frombuffer(b"".join(places), np.uint32)
        order = np.argsort(ids, kind="stable")
        cuts = runs(ids[order])
        yield pa.record_batch([pa.array(ids[order][cuts[:-1]]), *packed(order, cuts, place)], ["_id", "_places"])


@releasing
def _pack(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts as zstd frames, each after its size; they cross the network at half the size of Spark's own blocks."""
    codec = pa.Codec("zstd", compression_level=1)
    for batch in texts:
        raw = (None if text is None else text.encode() for text in batch.to_pylist())
        yield pa.array([None if t is None else len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) for t in raw], pa.binary())


def _cut(window: int):
    @releasing
    def work(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = pa.Codec("zstd")
        for frames, places in columns:
            done = []
            for frame, found in zip(frames, places, strict=True):
                if not frame.is_valid:
                    done.append({"text": None, "n_words": 0, "n_removed": 0})
                    continue
                frame = frame.as_buffer()
                text = codec.decompress(frame[8:], int.from_bytes(frame[:8], "little"), asbytes=True).decode()
                words = split_words(pa.array([text]))
                gone = np.zeros(len(words.hash) + 1, np.int64)
                if found.is_valid:
                    at = np.frombuffer(found.as_buffer(), np.uint32).astype(np.int64)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                if gone.any():
                    raw, end = text.encode(), np.append(words.start[1:], len(words.data))
                    text = b"".join(raw[a:b] for a, b in zip(words.start[~gone].tolist(), end[~gone].tolist(), strict=True)).decode()
                done.append({"text": text, "n_words": len(gone), "n_removed": int(gone.sum())})
            yield pa.array(done, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return work


def remove_repeats(docs: DataFrame, window: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the repeated runs of ``text``, with ``n_words`` it had and ``n_removed``.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller id. All documents are judged as they came in, so the
    order of work doesn't matter. Ids must be unique integers; a row without an id
    is neither compared nor cut. A null text has no words and stays null. What is kept
    keeps its spacing. Columns ``n_words`` and ``n_removed`` of ``docs`` are replaced.
    """
    source = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    filed = source.mapInArrow(_file_suffixes(window, groups), _NODES)
    found = filed.repartition("part").sortWithinPartitions("part").mapInArrow(_find_repeats(groups), _FOUND)
    places = found.repartition("shelf").sortWithinPartitions("shelf").mapInArrow(_gather, "_id long, _places binary")
    framed = docs.withColumn(text, F.arrow_udf(_pack, "binary")(text))
    cut = F.arrow_udf(_cut(window), "text string, n_words long, n_removed long")
    joined = framed.join(places, framed[id] == places["_id"], "left").withColumn("_cut", cut(text, "_places"))
    columns = [F.col("_cut.text").alias(text) if c == text else c for c in docs.columns if c not in ("n_words", "n_removed")]
    return joined.select(*columns, "_cut.n_words", "_cut.n_removed")


def drop_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a document of which nothing is left goes."""
    cut = remove_repeats(docs, window).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long"))
    return cut.select(*docs.columns)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
