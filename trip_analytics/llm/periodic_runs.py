"""Stretches of words that repeat with a fixed period, such as looping text, and their removal.

A run is a stretch in which each word equals the one a period before it, at least
three periods and 24 words long, that no neighbouring word extends. Periods are
searched octave by octave. For each octave a document is laid out in overlapping
tiles, each around one boundary, and Z-functions from that boundary in both
directions give the part of a run that lies in the tile. Parts are then brought
together by document and period, and stitched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from trip_analytics.llm.words import rows_of, slices, split_words

MIN_LENGTH = 24
MIN_PERIODS = 3
#: Words that must match a period later before a tile is solved. The first octave has the periods up to it, each later one
#: twice as long ones. A boundary in the first third of a run always has more such words than this.
_GLIMPSE = 8


def z_function(word: list[int], upto: int) -> list[int]:
    """How many words from each place before ``upto`` on equal those from the start on."""
    z, left, right = [0] * upto, 0, 0
    for at in range(1, upto):
        same = z[at - left] if at < right else 0
        if at + same >= right:
            same = max(right - at, 0)
            while at + same < len(word) and word[same] == word[at + same]:
                same += 1
            left, right = at, at + same
        z[at] = same
    return z


def solve_tile(word: list[int], boundary: int, shortest: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """``period, start, end`` of the repeating stretches around ``boundary`` whose periods lie in the octave.

    A period that is a multiple of a shorter one of the same words is left out.
    """
    ahead = word[boundary:]
    longest = min(longest, len(ahead) - _GLIMPSE)
    if longest < shortest:
        return
    after = z_function(ahead, longest + 1)
    multiple = set()
    for period in range(1, longest // 2 + 1):
        if after[period] >= period:
            multiple.update(range(2 * period, min(longest, period + after[period]) + 1, period))
    found = [p for p in range(shortest, longest + 1) if after[p] >= _GLIMPSE and p not in multiple]
    if found:
        # The words before the boundary, backwards, and then those before each place a period later. None equals no word.
        behind = [*word[:boundary][::-1], None, *word[: boundary + longest][::-1]]
        before = z_function(behind, boundary + 1 + longest)
        for period in found:
            yield period, boundary - before[boundary + 1 + longest - period], boundary + period + after[period]


def _tiles(glimpse: np.ndarray, row: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``row, start, boundary, end, shortest, longest`` of each tile in which a period of the octave may be found."""
    below, step = 0, _GLIMPSE
    size = int(np.diff(first).max(initial=0))
    while MIN_PERIODS * (below + 1) <= size:
        count = -(-len(row) // step)
        ahead = np.zeros((count + 1) * step + below + 1, np.uint64)
        ahead[: len(glimpse)] = glimpse
        like = ahead[below + 1 : below + 1 + count * step].reshape(count, step) == ahead[: count * step : step, None]
        boundary = np.flatnonzero(like.any(1)) * step
        begin, end = first[row[boundary]], first[row[boundary] + 1]
        longest = below + step
        inside = boundary + below + 1 + _GLIMPSE <= end
        start = np.maximum(begin, boundary - step)
        stop = np.minimum(end, boundary + step + longest + _GLIMPSE)
        for tile in zip(*(x[inside].tolist() for x in (row[boundary], start, boundary, stop)), strict=True):
            yield *tile, below + 1, longest
        below, step = longest, longest


def _find_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of runs in each tile of each text, numbered by words of the text."""
    for batch in batches:
        at = 0
        for text in slices(batch.column("text")):
            words = split_words(text)
            glimpse = np.zeros(max(len(words.hash) - _GLIMPSE + 1, 0), np.uint64)
            for k in range(_GLIMPSE):
                glimpse = glimpse * np.uint64(0x9E3779B97F4A7C15) + words.hash[k : k + len(glimpse)]
            parts = []
            for row, start, boundary, end, shortest, longest in _tiles(glimpse, rows_of(words.first), words.first):
                shift = start - int(words.first[row])
                for period, a, b in solve_tile(words.hash[start:end].tolist(), boundary - start, shortest, longest):
                    parts.append((at + row, period, shift + a, shift + b))
            if parts:
                row, *columns = (pa.array(c, pa.int64()) for c in zip(*parts, strict=True))
                yield pa.record_batch([*(batch.column(c).take(row) for c in ("id", "digest")), *columns], ["id", "digest", "period", "start", "end"])
            at += len(text)


def find_runs(texts: DataFrame) -> DataFrame:
    """``id, digest, start, length, period`` of every run in ``texts`` (``id, digest, text``), each once.

    ``start`` counts the words before the run, ``period`` is its smallest one.
    """
    parts = texts.mapInArrow(_find_parts, "id long, digest long, period long, start long, end long")
    order = Window.partitionBy("id", "digest", "period").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Parts belong together if they share a whole period; different runs of one period share less.
    opens = F.when(F.col("start") + F.col("period") <= reach, 0).otherwise(1)
    run = parts.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    whole = run.groupBy("id", "digest", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    long_enough = F.col("length") >= F.greatest(F.lit(MIN_LENGTH), MIN_PERIODS * F.col("period"))
    return whole.where(long_enough).select("id", "digest", "start", "length", "period")


def _collapse(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the words that lie in a run after its first period."""
    for texts, runs in columns:
        done = []
        for text, found in zip(texts.to_pylist(), runs, strict=True):
            if text is not None:
                words = split_words(pa.array([text]))
                gone = np.zeros(len(words.hash) + 1, np.int64)
                start, length, period = (found.values.field(name).to_numpy() for name in ("start", "length", "period"))
                np.add.at(gone, start + period, 1)
                np.add.at(gone, start + length, -1)
                kept = np.cumsum(gone)[:-1] == 0
                raw, end = text.encode(), np.append(words.start[1:], len(words.data))
                text = b"".join(raw[a:b] for a, b in zip(words.start[kept].tolist(), end[kept].tolist(), strict=True)).decode()
            done.append(text)
        yield pa.array(done, pa.string())


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each run of ``text`` cut to its first period, and ``runs``: their ``start, length, period`` in order.

    Every row is judged by its own text, also where ids repeat or are null. A text
    without runs, an empty one or a null stays as it is, with no runs. What is kept keeps its spacing.
    A column ``runs`` of ``docs`` is replaced. Words are compared by 64-bit digests, within one text only.
    """
    columns = [c for c in docs.columns if c != "runs"]
    keyed = docs.select(*columns, F.col(id).cast("long").alias("_id"), F.xxhash64(text).alias("_digest"))
    texts = keyed.select(F.col("_id").alias("id"), F.col("_digest").alias("digest"), F.coalesce(text, F.lit("")).alias("text"))
    order = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    named = F.transform(order, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    runs = find_runs(texts).groupBy(F.col("id").alias("_run_id"), F.col("digest").alias("_run_digest")).agg(named.alias("_runs"))
    joined = keyed.join(runs, F.col("_id").eqNullSafe(F.col("_run_id")) & (F.col("_digest") == F.col("_run_digest")), "left")
    # Only texts with runs travel to Python.
    cut = F.arrow_udf(_collapse, "string")(F.when(F.col("_runs").isNotNull(), F.col(text)), F.col("_runs"))
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    return joined.select(
        *(F.coalesce(cut, F.col(text)).alias(text) if c == text else F.col(c) for c in columns),
        F.coalesce("_runs", none).alias("runs"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Runs of every document of ``docs`` (``doc_id, text``): how many, the one with most periods, and digests of all and of the text without them."""
    collapsed = collapse_runs(docs.select("doc_id", "text"))
    # The larger quotient of two whole numbers is found without rounding; the earlier run wins a tie.
    top = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.col("runs")[0],
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    found = collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, top).alias("top"), lines.alias("lines"), kept.alias("kept"))
    return found.select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )
