"""Finds benchmark items in training documents although some words were changed.

An item may differ by a tenth of its words. If it is split into one piece more
than the errors allowed, at least one piece must stand in the document
unchanged. Exact piece hits are cheap to find in all documents; only around them
is the edit distance computed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from trip_analytics.llm.words import Alphabet, rows_of, slices, split_words, windows

#: Items are searched in blocks of about so many bytes, so a benchmark of any size can be sent to the workers.
BLOCK_BYTES = 8 << 20
#: Letters, digits and everything beyond ASCII make words; case and punctuation don't count.
_TERMS = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class Pieces(NamedTuple):
    """Pieces of one length: sorted digests, each one's item and place there, and which upper 16 bits occur."""

    digest: np.ndarray
    item: np.ndarray
    place: np.ndarray
    hint: np.ndarray


def edit_distance(pattern: dict[int, int], length: int, text: list[int]) -> tuple[int, int]:
    """The least edits that turn ``text``'s best part into the pattern, and where that part ends.

    ``pattern`` maps each word to the bits of its places. One column of the edit
    matrix is two integers, updated with a few bit operations per word of text.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = full, 0, length
    best, end = length, 0
    for k, word in enumerate(text, 1):
        same = pattern.get(word, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same
        rise, fall = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(rise & top) - bool(fall & top)
        vertical = same | minus
        rise, fall = (rise << 1) & full, (fall << 1) & full
        plus, minus = fall | (full & ~(vertical | rise)), rise & vertical
        if score < best:
            best, end = score, k
    return best, end


def split_items(texts: list[str], error_rate: float) -> tuple[dict[int, Pieces], list[dict[int, int]], list[int], list[int]]:
    """Pieces by length, and each item's word bits, length and allowed errors. Items without words have no piece."""
    words = split_words(pa.array(texts, pa.string()), _TERMS)
    found = defaultdict(list)
    bits, lengths, allowed = [], [], []
    for item in range(len(texts)):
        own = words.hash[words.first[item] : words.first[item + 1]]
        errors = math.floor(len(own) * error_rate)
        places: dict[int, int] = defaultdict(int)
        for k, word in enumerate(own.tolist()):
            places[word] |= 1 << k
        bits.append(dict(places))
        lengths.append(len(own))
        allowed.append(errors)
        size = len(own) // (errors + 1)
        if size:
            _, digest = windows(own, np.array([0, len(own)]), size)
            found[size] += [(digest[p], item, p) for p in range(0, size * (errors + 1), size)]
    pieces = {}
    for size, rows in found.items():
        digest, item, place = (np.array(c, kind) for c, kind in zip(zip(*sorted(rows), strict=True), (np.uint64, np.int64, np.int64), strict=True))
        hint = np.zeros(1 << 16, bool)
        hint[digest >> np.uint64(48)] = True
        pieces[size] = Pieces(digest, item, place, hint)
    return pieces, bits, lengths, allowed


def _search(shared, error_rate: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, texts = shared.value
        pieces, bits, lengths, allowed = split_items(texts, error_rate)

        def leaks(text: pa.Array) -> Iterator[tuple[int, int, int, int]]:
            """Row, item, edits and last word of each item's closest passage in each text."""
            words = split_words(text, _TERMS)
            row = rows_of(words.first)
            tried = set()
            for size, known in pieces.items():
                start, digest = windows(words.hash, words.first, size)
                maybe = known.hint[digest >> np.uint64(48)]
                start, digest = start[maybe], digest[maybe]
                low, high = np.searchsorted(known.digest, digest, "left"), np.searchsorted(known.digest, digest, "right")
                hit = high > low
                for at, a, b in zip(start[hit].tolist(), low[hit].tolist(), high[hit].tolist(), strict=True):
                    tried.update((int(row[at]), int(known.item[k]), at - int(known.place[k])) for k in range(a, b))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for r, item, begin in tried:
                first, last = int(words.first[r]), int(words.first[r + 1])
                low = max(begin - allowed[item], first)
                high = min(begin + lengths[item] + allowed[item], last)
                edits, end = edit_distance(bits[item], lengths[item], words.hash[low:high].tolist())
                if edits <= allowed[item]:
                    found = (edits, low - first + end)
                    best[r, item] = min(best.get((r, item), found), found)
            for (r, item), (edits, end) in sorted(best.items()):
                yield r, item, edits, end

        for batch in batches:
            at, rows = 0, []
            for text in slices(batch.column("text")):
                rows += [(at + r, items[item], edits, end) for r, item, edits, end in leaks(text)]
                at += len(text)
            found, item, edits, end = zip(*rows, strict=True) if rows else [[]] * 4
            ids = batch.column("id").take(pa.array(found, pa.int64()))
            yield pa.record_batch([ids, *(pa.array(c, pa.int64()) for c in (item, edits, end))], ["id", "item_id", "edits", "end_word"])

    return work


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, item_id, edits, end_word``: each benchmark item in each document that holds it.

    Words are compared without case and punctuation. An item matches with up to
    ``error_rate`` of its words added, dropped or changed; of several passages in a
    document the closest counts, and ``end_word`` is the number of words up to its end.
    Items and texts that are null or have no words match nothing; equal items are each
    reported. ``benchmark`` has an integer ``item_id`` and a ``text``.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))
        part = source.mapInArrow(_search(shared, error_rate), "id long, item_id long, edits long, end_word long")
        found = part if found is None else found.unionAll(part)
    return found.withColumnRenamed("id", id)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item. Rows without a ``doc_id`` stay."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in any document, with the words that differ."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
