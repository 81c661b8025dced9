"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizers cut a text's bytes. Where both cut at the same place, a group ends:
its tokens on one side spell the same bytes as those on the other. Within a group,
tokens whose bytes overlap are linked. Counts of linked id pairs over all texts show
which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from trip_analytics.llm.bpe import _gather
from trip_analytics.llm.hash_files import map_bytes, search, store_of, write_arrays
from trip_analytics.llm.tokenizer import load_tokenizer, read_tokenizer
from trip_analytics.llm.words import release_memory, slices
from trip_analytics.sources.storage import new_work_dir

#: Characters of words that a task remembers, with 20 more for each word; beyond that it starts to remember anew.
_REMEMBERED = 2_500_000
#: Bytes of text that are aligned at once.
_AT_ONCE = 1 << 20
#: A single blank between words. A token of either kind may start with it, but none spans it.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
#: Pairs that a task counts before it hands them on, and files that hold all counted pairs.
_COUNTED = 4_000_000
FILES = 64

#: Bits of an id in a pair, and texts whose links are in memory at once; a row's number must fit beside a pair.
_BITS = 24
_ROWS = 200
#: Rows that Spark hands to a worker at once. Rows hold whole texts or all their ids, so its default takes much memory.
_HANDED = 1000

#: How the byte-level tokenizer cuts texts into words, and the tokenizer step for which this holds.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_STEP = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
#: Blanks in a row that are left to the slower library.
_BLANKS = re.compile(r"\s{1000}")

_ALIGNED = "id long, ids_a array<int>, ids_b array<int>"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves, the others follow from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def split_words(text: str) -> list[str]:
    """Cut ``text`` at each single blank between words; other white space stays in the words."""
    if text[:1] == " " or text[-1:] == " " or any(f" {c}" in text or f"{c} " in text for c in _SPACES if c in text):
        return _BETWEEN.split(text)
    # Every blank is such a one, and this is several times as fast.
    return text.split(" ") if text else []


class ByteTokenizer:
    """A byte-level BPE of the ``tokenizers`` library; special tokens within texts are plain text."""

    def __init__(self, model: str):
        self.model = model
        spec = json.loads(model)
        letters = _byte_letters()
        vocabulary = {id: bytes(map(letters.__getitem__, token)) for token, id in spec["model"]["vocab"].items() if letters.keys() >= set(token)}
        self.bytes = [vocabulary.get(id, b"") for id in range(max(vocabulary) + 1)]
        self.fast = None
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        ids = [spec["model"]["vocab"][m] for m in merged]
        if spec["pre_tokenizer"] == _STEP and not spec["normalizer"] and ids == list(range(256, 256 + len(ids))):
            import tiktoken

            # Merges come in order of their ids, so the ids rank them.
            special = {token["id"] for token in spec["added_tokens"]}
            ranks = {word: id for id, word in vocabulary.items() if id not in special}
            self.fast = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def library(self):
        """The library's own tokenizer, which few texts need."""
        library = load_tokenizer(self.model)
        library.encode_special_tokens = True
        return library

    def encode(self, words: list[str]) -> np.ndarray:
        """Ids of all words, each with a blank before it."""
        text = f" {' '.join(words)}"
        if self.fast is None or _BLANKS.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
        return self.fast.encode_to_numpy(text).astype(np.int32)


class PieceTokenizer:
    """A ``sentencepiece`` model that puts a blank before each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(id) for id in range(library.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if library.is_byte(id) else p.replace("▁", " ").encode() for id, p in enumerate(pieces)]

    def encode(self, words: list[str]) -> np.ndarray:
        """Ids of all words, each with a blank before it."""
        # A few words at a time: long texts take the library much longer.
        parts = self.library.encode([" ".join(words[at : at + 50]) for at in range(0, len(words), 50)])
        return np.fromiter(chain.from_iterable(parts), np.int32, sum(map(len, parts)))


def group_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Where both sides end a token: the number of bytes, of tokens of the first and of the second side up to there, from the tokens' sizes in bytes."""
    ends = [np.cumsum(sizes) for sizes in (sizes_a, sizes_b)]
    is_end = np.zeros((2, max(end[-1] for end in ends) + 1), bool)
    for side, end in zip(is_end, ends, strict=True):
        side[end] = True
    common = np.flatnonzero(is_end[0] & is_end[1])
    return np.array([common, *(np.searchsorted(end, common, "right") for end in ends)])


class Aligner:
    """Aligns texts word by word; words that it has met are looked up. A word has the blank before it."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        #: The bytes of all tokens of each side, and where each token starts.
        self.spelling = [(np.frombuffer(b"".join(t.bytes), np.uint8), np.cumsum([0, *map(len, t.bytes)])) for t in (a, b)]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.size = 0
        #: Ids by ``a`` and by ``b`` of all words, and where each word starts.
        self.values, self.first = [np.zeros(0, np.int32)] * 2, [np.zeros(1, np.int64)] * 2

    def _learn(self, words: list[str]) -> None:
        text, ids = f" {' '.join(words)}".encode(), (self.a.encode(words), self.b.encode(words))
        spelt = [_gather(*spelling, found) for spelling, found in zip(self.spelling, ids, strict=True)]
        if not all(letters.tobytes() == text for letters, _ in spelt):
            if len(words) == 1:
                # The tokens of one side don't spell it.
                self.number[words[0]] = -1
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        end, *upto = group_ends(*(np.diff(starts) for _, starts in spelt))
        # Every word ends a group.
        last = np.searchsorted(end, np.cumsum(pc.binary_length(pa.array(words)).to_numpy() + 1))
        start = len(self.first[0]) - 1
        self.number.update(zip(words, range(start, start + len(words)), strict=True))
        for side, (found, ends) in enumerate(zip(ids, upto, strict=True)):
            found[ends - 1] = ~found[ends - 1]
            self.values[side] = np.concatenate([self.values[side], found])
            self.first[side] = np.concatenate([self.first[side], self.first[side][-1] + ends[last]])

    def align(self, texts: list[str]) -> list[pa.ListArray]:
        """The ids of each text by both sides, the last of each group marked; none if it is empty or isn't spelt."""
        split = list(map(split_words, texts))
        words = list(chain.from_iterable(split))
        if self.size > _REMEMBERED:
            self._forget()
        numbers = np.fromiter(map(self.number.get, words, repeat(-2)), np.int64, len(words))
        unknown = np.flatnonzero(numbers == -2)
        met = list(map(words.__getitem__, unknown.tolist()))
        new = set(met)
        self.size += sum(map(len, new)) + 20 * len(new)
        # At the edges of a text, a word may have further blanks, which must not meet those of other words.
        outer = {word for found in split for word in (*found[:1], *found[-1:]) if word.strip() != word} & new
        inner = list(new - outer)
        for some in ([inner] if inner else []) + [[word] for word in outer]:
            self._learn(some)
        numbers[unknown] = np.fromiter(map(self.number.__getitem__, met), np.int64, len(met))
        row = np.repeat(np.arange(len(texts)), list(map(len, split)))
        spelt = np.bincount(row[numbers < 0], minlength=len(texts)) == 0
        numbers, row = numbers[spelt[row]], row[spelt[row]]
        rows = np.searchsorted(row, np.arange(len(texts) + 1))
        columns = (_gather(values, first, numbers) for values, first in zip(self.values, self.first, strict=True))
        return [pa.ListArray.from_arrays(start[rows].astype(np.int32), values) for values, start in columns]


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, ids_a, ids_b``: each text's ids by both tokenizers. The last id of each group is marked: in place of n stands -1 - n.

    ``byte_tokenizer`` is a ``tokenizers`` JSON file, ``piece_tokenizer`` a ``sentencepiece`` model.
    A text that is null or empty, or that the tokens of either don't spell, has no tokens and no groups.
    """
    context = docs.sparkSession.sparkContext
    with open(piece_tokenizer, "rb") as file:
        models = context.broadcast((read_tokenizer(byte_tokenizer), file.read()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(models.value[0]), PieceTokenizer(models.value[1]))
        for batch in batches:
            at = 0
            for some in slices(batch.column("text"), _AT_ONCE):
                yield pa.record_batch([batch.column("id").slice(at, len(some)), *aligner.align(some.to_pylist())], ["id", "ids_a", "ids_b"])
                at += len(some)
        # Spark keeps the worker for later stages, so the words that it knows must go.
        del aligner
        release_memory()

    return docs.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(work, _ALIGNED)


def _marked(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column, and which of them end a group."""
    ids = ids.flatten().to_numpy().astype(np.int64)
    return np.where(ids < 0, ~ids, ids), ids < 0


class TokenSizes:
    """Bytes of each token of both vocabularies, for finding links."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = (np.array(list(map(len, t.bytes)), np.int64) for t in (a, b))

    def links(self, ids_a: pa.ListArray, ids_b: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The row and the id pair of every link: of all tokens that share bytes. A pair is one number."""
        a, b = _marked(ids_a)[0], _marked(ids_b)[0]
        # Both sides of a text have the same size, so the texts can follow one another.
        end_a, end_b = np.cumsum(self.a[a]), np.cumsum(self.b[b])
        is_end = np.zeros((2, end_a[-1] + 1 if len(a) else 0), bool)
        is_end[0, end_a] = is_end[1, end_b] = True
        # Between two neighbouring ends, of whichever side, lies what one pair of tokens shares.
        ends = np.flatnonzero(is_end[0] | is_end[1])
        at_a, at_b = (np.cumsum(ends_here) - ends_here for ends_here in is_end[:, ends])
        row = np.repeat(np.arange(len(ids_a)), ids_a.value_lengths().to_numpy())
        return row[at_a], a[at_a] << _BITS | b[at_b]


def _parts(batch: pa.RecordBatch, rows: int = _ROWS) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)
    release_memory()


def count_pairs(aligned: DataFrame, sizes) -> DataFrame:
    """``pair, n``: in how many rows of ``aligned`` each id pair is linked."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in _parts(batch):
                row, links = sizes.value.links(part.column(0), part.column(1))
                # A pair counts once for each row.
                new, times = np.unique(np.unique(row << 2 * _BITS | links) & (1 << 2 * _BITS) - 1, return_counts=True)
                both, at = np.unique(np.concatenate([pair, new]), return_inverse=True)
                pair, n = both, np.bincount(at, np.concatenate([n, times])).astype(np.int64)
                if len(pair) > _COUNTED:
                    yield pa.record_batch([pair, n], ["pair", "n"])
                    pair, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield pa.record_batch([pair, n], ["pair", "n"])

    return aligned.select("ids_a", "ids_b").mapInArrow(work, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def store_pairs(counts: DataFrame, folder: str) -> list[str | None]:
    """Write ``counts`` as sorted arrays, dealt over ``FILES`` files by the first id; returns each one's path.

    A file holds pairs, their counts, and whether a count is the highest of its first id.
    The pairs are bounded by the vocabularies, not by the texts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema) if (batches := list(batches)) else schema.empty_table()
        part, pair, n = (c.to_numpy() for c in table.columns)
        for number in np.unique(part).tolist():
            order = np.flatnonzero(part == number)
            order = order[np.argsort(pair[order])]
            first = np.unique(pair[order] >> _BITS, return_inverse=True)[1]
            highest = np.zeros(first[-1] + 1, np.int64)
            np.maximum.at(highest, first, n[order])
            # Only names that come back from finished tasks are read, so a repeated task does no harm.
            path = f"{folder}/pairs-{number}-{uuid.uuid4().hex}"
            write_arrays(path, pair[order], n[order], (n[order] == highest[first]).astype(np.int64))
            yield pa.record_batch([pa.array([number], pa.int64()), pa.array([path])], ["part", "path"])

    schema = pa.schema([("part", pa.int64()), ("pair", pa.int64()), ("n", pa.int64())])
    store, name = store_of(folder)
    store.create_dir(name)
    dealt = counts.select((F.shiftright("pair", _BITS) % FILES).alias("part"), "pair", "n").repartition("part")
    paths = {row.part: row.path for row in dealt.mapInArrow(work, "part long, path string").collect()}
    return [paths.get(part) for part in range(FILES)]


class Speller:
    """Writes groups as text: ids of one side, a bar, ids of the other; semicolons between groups."""

    def __init__(self, tokens: int):
        self.tokens = tokens
        # Of one width, filled up with zero bytes.
        self.words = np.array([f"{id}{mark}".encode() for mark in ",|;" for id in range(tokens)])

    def spell(self, ids_a: pa.ListArray, ids_b: pa.ListArray) -> Iterator[bytes]:
        (a, last_a), (b, last_b) = _marked(ids_a), _marked(ids_b)
        # Tokens of one side come after those of the other in all groups before theirs, and for the second side in its own too.
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        word = np.zeros(len(a) + len(b), np.int64)
        word[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = a + self.tokens * last_a
        word[np.arange(len(b)) + upto_a[group_b]] = b + 2 * self.tokens * last_b
        ends = np.cumsum(ids_a.value_lengths().to_numpy() + ids_b.value_lengths().to_numpy()).tolist()
        for start, end in zip([0, *ends], ends, strict=False):
            yield self.words[word[start:end]].tobytes().translate(None, b"\0")[:-1]


def describe_links(aligned: DataFrame, sizes, paths: list[str | None]) -> DataFrame:
    """``aligned`` with ``links``: how many there are (``n``), how many have the highest count of their first id (``best``),
    the sum of their counts (``count_sum``), the number of ``groups``, and ``sha256`` of these as text, to compare alignments by."""
    names = ["n", "best", "count_sum", "groups", "sha256"]

    def work(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        files = []
        for path in paths:
            files.append(tuple(map_bytes(path).view(np.int64).reshape(3, -1) if path else np.zeros((3, 0), np.int64)))
        speller = Speller(max(len(sizes.value.a), len(sizes.value.b)))
        for lists in columns:
            part, done = None, [pa.StructArray.from_arrays([*[pa.array([], pa.int64())] * 4, pa.array([], pa.string())], names)]
            for part in _parts(pa.record_batch(list(lists), ["a", "b"])):
                row, links = sizes.value.links(part.column(0), part.column(1))
                different = pa.array(links).dictionary_encode()
                pair, back = different.dictionary.to_numpy(), different.indices.to_numpy()
                n, best = np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
                for file, at, place in search(files, pair, (pair >> _BITS).astype(np.uint64)):
                    n[at], best[at] = file[1][place], file[2][place]
                total = np.zeros((3, len(part)), np.int64)
                for k, values in enumerate((np.ones(len(row), np.int64), best[back], n[back])):
                    np.add.at(total[k], row, values)
                texts = list(speller.spell(*part.columns))
                groups = [text.count(b"|") for text in texts]
                digests = [hashlib.sha256(text).hexdigest() for text in texts]
                done.append(pa.StructArray.from_arrays([*map(pa.array, total), pa.array(groups, pa.int64()), pa.array(digests, pa.string())], names))
            # The next rows come in while these are still held otherwise.
            del lists, part
            yield pa.concat_arrays(done)

    found = F.arrow_udf(work, "n long, best long, count_sum long, groups long, sha256 string")
    return aligned.withColumn("links", found("ids_a", "ids_b"))


@contextmanager
def _few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, _HANDED)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def token_alignment(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """``align`` with the ``links`` of each row, counted over all rows. The alignment is kept in the shared folder, so texts are encoded once."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "alignment")
    with _few_rows_at_once(spark):
        align(docs, byte_tokenizer, piece_tokenizer).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    with open(piece_tokenizer, "rb") as file:
        sizes = spark.sparkContext.broadcast(TokenSizes(ByteTokenizer(read_tokenizer(byte_tokenizer)), PieceTokenizer(file.read())))
    with _few_rows_at_once(spark):
        paths = store_pairs(count_pairs(aligned, sizes), f"{folder}/pairs")
    return describe_links(aligned, sizes, paths)


def document_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document."""
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    aligned = token_alignment(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    described = aligned.select(
        F.col("id").alias("doc_id"),
        *(F.size(c).cast("long").alias(name) for c, name in (("ids_a", "n_a"), ("ids_b", "n_b"))),
        F.col("links.groups").alias("n_groups"),
        F.col("links.n").alias("n_links"), F.col("links.best").alias("n_best"), "links.count_sum",
        F.when(F.size("ids_a") > 0, F.col("links.sha256")).otherwise("").alias("groups_sha256"),
    )
    path = f"{new_work_dir(spark, 'alignment')}/documents"
    with _few_rows_at_once(spark):
        described.write.parquet(path)
    return spark.read.parquet(path)
