"""Packing of tokenised documents into sequences of one length, with little padding.

Documents are encoded once and cut at the sequence length. Only the histogram of the
pieces' lengths is packed: longest first, each into the emptiest sequence so far,
with whole groups of alike sequences filled at once. The packing patterns are then
joined back to the pieces by their rank among pieces of their length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.taskcontext import TaskContext

from trip_analytics.llm.tokenizer import default_tokenizer, load_tokenizer, pieces, read_tokenizer
from trip_analytics.llm.words import slices
from trip_analytics.sources.storage import new_work_dir

SEQUENCE = 2048
#: The token put after each document.
END = 1
#: Words whose ids a task remembers; beyond that it starts to remember anew.
_REMEMBERED = 400_000
#: Characters of a text that are encoded at once.
_CHUNK = 1 << 20

#: Letters, digits and signs that need no normalisation but lower case: ASCII, Latin-1 letters, dashes and quotes.
_PLAIN = re.compile("[\x00-\x1b\x20-\x7fÀ-ÖØ-öø-ÿ‐-‧]*")
#: The words of such a text in lower case.
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\s0-9a-zß-öø-ÿ]+")
#: The tokenizer steps for which the two patterns above hold.
_STEPS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class _Ids(dict):
    """Ids of words, merged when first asked for."""

    def __init__(self, tokenizer):
        self.merge = tokenizer.model.tokenize
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        plain = [chr(c) for c in range(0x2028) if _PLAIN.fullmatch(chr(c))]
        self.bytes = {ord(c): word for c in plain for word, _ in split(c)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self[word] = np.array([t.id for t in self.merge(word.translate(self.bytes))], "<u4").tobytes()
        return ids


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers, for tokenizers whose tokens span no blank."""

    def __init__(self, model: str):
        self.tokenizer = load_tokenizer(model)
        spec = json.loads(model)
        steps = spec["pre_tokenizer"] or {}
        known = (spec["normalizer"] or {}).get("normalizers") == _STEPS
        known = known and steps.get("pretokenizers", [{}])[0].get("pattern") == {"Regex": _SPLIT}
        self.words = _Ids(self.tokenizer) if known else None
        self.special = [token["content"] for token in spec["added_tokens"]]

    def _is_plain(self, text: str) -> bool:
        return self.words is not None and _PLAIN.fullmatch(text) is not None and not any(s in text for s in self.special)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, _WORD.findall(text.lower())))

    def _part(self, text: str) -> bytes:
        if self._is_plain(text):
            return self._plain(text)
        found = pieces(text)
        other = [p for p in found if p and not self._is_plain(p)]
        ids = dict(zip(other, (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)), strict=True))
        return b"".join(ids[p] if p in ids else self._plain(p) for p in found if p)

    def encode(self, text: str) -> bytes:
        done, at = [], 0
        while at < len(text):
            cut = text.find(" ", at + _CHUNK) if len(text) - at > _CHUNK else -1
            to = cut if cut >= 0 else len(text)
            done.append(self._part(text[at:to]))
            at = to
        return b"".join(done)


def encode_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE, end: int = END, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids with ``end`` after them, cut into pieces of ``size``: ``id, start, length, ids, doc_tokens``.

    ``ids`` holds little-endian 32-bit numbers. A null or empty text has the end token
    only. ``part`` and ``rank`` number the pieces of one length within a task.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    names = ["id", "start", "length", "ids", "doc_tokens", "part", "rank"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stop = Encoder(model.value), end.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            at = 0
            for some in slices(batch.column("text")):
                rows = []
                for row, content in enumerate(some.to_pylist(), at):
                    ids = encoder.encode(content) + stop
                    for start in range(0, len(ids) // 4, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        length = len(piece) // 4
                        rows.append((row, start, length, piece, len(ids) // 4, part, seen[length]))
                        seen[length] += 1
                at += len(some)
                row, *columns = zip(*rows, strict=True)
                yield pa.record_batch([batch.column("id").take(pa.array(row)), *map(pa.array, columns)], names)

    source = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return source.mapInArrow(work, "id long, start long, length long, ids binary, doc_tokens long, part long, rank long")


class Pattern(NamedTuple):
    """``count`` sequences that hold the same lengths: pairs of a length and how many pieces have it."""

    count: int
    lengths: tuple[tuple[int, int], ...]


def pack_lengths(histogram: dict[int, int], size: int = SEQUENCE) -> list[Pattern]:
    """Patterns that hold every length of ``histogram`` as often as it says.

    The longest go first, each into the emptiest sequence that has room. There are at most a few
    patterns for each length, whatever the counts are.
    """
    room: dict[int, list[Pattern]] = {}

    def put(pattern: Pattern, left: int, length: int, copies: int) -> None:
        if pattern.count:
            lengths = pattern.lengths
            if copies and lengths and lengths[-1][0] == length:
                lengths, copies = lengths[:-1], copies + lengths[-1][1]
            added = ((length, copies),) if copies else ()
            room.setdefault(left, []).append(Pattern(pattern.count, lengths + added))

    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        while n:
            spaces = sorted(room, reverse=True)[:2]
            if not spaces or spaces[0] < length:
                most = size // length
                put(Pattern(n // most, ()), size - most * length, length, most)
                if n % most:
                    put(Pattern(1, ()), size - n % most * length, length, n % most)
                break
            space = spaces[0]
            pattern = room[space].pop()
            if not room[space]:
                del room[space]
            # Until the next emptiest ones are as empty, or there is no room.
            next_space = max(room, default=0)
            copies = max(1, min(space // length, (space - next_space) // length))
            if n < pattern.count * copies:
                copies, more = divmod(n, pattern.count)
                put(Pattern(more, pattern.lengths), space - (copies + 1) * length, length, copies + 1)
                put(Pattern(pattern.count - more, pattern.lengths), space - copies * length, length, copies)
                break
            put(pattern, space - copies * length, length, copies)
            n -= pattern.count * copies
    return [pattern for patterns in room.values() for pattern in patterns]


def _places(patterns: list[Pattern]) -> np.ndarray:
    """One column for each length of each pattern: length, first rank, first sequence, offset there and pieces in each; by length and rank."""
    ranks: dict[int, int] = {}
    found, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length, copies in lengths:
            rank = ranks.get(length, 0)
            found.append((length, rank, sequence, offset, copies))
            ranks[length] = rank + count * copies
            offset += length * copies
        sequence += count
    return np.array(sorted(found), np.int64).reshape(-1, 5).T


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE, end: int = END, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` packed into sequences of at most ``size`` tokens: the columns of ``encode_pieces``, ``sequence_id`` and ``offset``.

    Every row of ``docs`` is a document, also if its id is null or repeats. The encoded
    pieces are kept in the shared folder, so each text is encoded once.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")
    encode_pieces(docs, tokenizer_file, size, end, id, text).write.parquet(path)
    encoded = spark.read.parquet(path)
    counts = encoded.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most one row for each length.
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(pack_lengths(histogram, size)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        length, first, sequence, offset, copies = places.value
        # Lengths stay below 2 ** 20 and ranks below 2 ** 43.
        keys = (length << 43) + first
        for lengths, ranks in columns:
            lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
            at = np.searchsorted(keys, (lengths << 43) + ranks, "right") - 1
            after = ranks - first[at]
            found = sequence[at] + after // copies[at], offset[at] + after % copies[at] * lengths
            yield pa.StructArray.from_arrays([pa.array(c) for c in found], ["sequence_id", "offset"])

    place = F.arrow_udf(find, "sequence_id long, offset long")("length", F.col("before") + F.col("rank"))
    placed = encoded.join(before, ["length", "part"]).withColumn("place", place)
    return placed.select("id", "start", "length", "ids", "doc_tokens", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies among the packed sequences, and a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack(docs, tokenizer_file or default_tokenizer()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
