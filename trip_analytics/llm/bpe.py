"""Exact BPE encoding and decoding with a shared-suffix lexicon of the corpus's frequent words."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from trip_analytics.llm.lexicon import Lexicon, build
from trip_analytics.llm.tokenizer import default_tokenizer, load_tokenizer, read_tokenizer
from trip_analytics.llm.words import release_memory, slices, then_release
from trip_analytics.sources.storage import cut_lineage

#: A piece of text gets into the lexicon if it makes up one in so many of all pieces, so there are never more than that.
#: Others are merged when they are met: this sets the speed, never the result.
LEXICON_SHARE = 500_000
#: Bytes of text that are encoded, and counted, at once.
_PART_BYTES = 3 << 20
_COUNTED_BYTES = 8 << 20
#: Pieces that are Python objects at once.
_MERGED = 10_000


def _pieces(text: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces between blanks and line ends, which no token spans, and where each row's pieces start."""
    split = pc.split_pattern(pc.replace_substring(text, "\n", " "), " ")
    return split.flatten().dictionary_encode(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])


def frequent_pieces(texts: DataFrame, share: int = LEXICON_SHARE) -> list[str]:
    """The pieces that make up one in ``share`` of all or more, over all rows of the one string column.

    A piece that common is so in some part of the texts too. Parts in which it is
    rarer don't count towards it, so the many rare pieces are never shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), _COUNTED_BYTES):
                found, _ = _pieces(part)
                n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                common = np.flatnonzero(n * share >= len(found))
                piece = pa.concat_arrays([found.dictionary.take(pa.array(common)), pa.nulls(1, pa.string())])
                yield pa.record_batch([piece, pa.array([*n[common], len(found)], pa.int64())], ["piece", "n"])

    source = texts.select(F.coalesce(texts[0], F.lit("")).alias("text"))
    # The row without a piece holds the number of all pieces.
    counts = source.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts)
    total = counts.where("piece IS NULL").agg(F.sum("n")).first()[0] or 0
    return [row.piece for row in counts.where(F.col("piece").isNotNull() & (F.col("n") * share >= total)).select("piece").collect()]


class Merger:
    """Token ids of pieces of text by the model's merges."""

    def __init__(self, model: str):
        self.tokenizer = load_tokenizer(model)
        self.special = {token["content"][0] for token in json.loads(model)["added_tokens"]}

    def merge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has."""
        parts = [self._merge(texts.slice(at, _MERGED).to_pylist()) for at in range(0, len(texts), _MERGED)]
        ids, count = zip(*parts, strict=True) if parts else ([np.zeros(0, np.int32)], [np.zeros(0, np.int64)])
        return np.concatenate(ids), np.concatenate(count)

    def _merge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for pieces that fit into memory as Python objects.

        Pieces go through the tokenizer's normalisation and word splitting
        together, which saves most of the time. Those that may hold a special
        token or a blank of another kind are left to the tokenizer itself.
        """
        odd = [not text or text.split() != [text] or not self.special.isdisjoint(text) for text in texts]
        plain = [k for k, is_odd in enumerate(odd) if not is_odd]
        normal = self.tokenizer.normalizer.normalize_str(" ".join([texts[k] for k in plain]))
        ends = np.cumsum([len(part) + 1 for part in normal.split(" ")])
        if len(ends) != max(len(plain), 1):
            odd, plain, normal = [True] * len(texts), [], ""
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) if normal else []
        tokenize = self.tokenizer.model.tokenize
        ids = [[token.id for token in tokenize(word)] for word, _ in words]
        owner = np.array(plain, np.int64)[np.searchsorted(ends, [start for _, (start, _) in words], "right")]
        left = np.flatnonzero(odd)
        ids += [self.tokenizer.encode(texts[k], add_special_tokens=False).ids for k in left]
        owner = np.concatenate([owner, left])
        order = np.argsort(owner, kind="stable")
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, size.sum())
        count = np.bincount(owner, size, len(texts)).astype(np.int64)
        return _gather(flat, np.concatenate([[0], np.cumsum(size)]), order)[0], count


def publish_lexicon(spark: SparkSession, model: str, frequent: list[str]) -> str:
    """Compile ``frequent`` pieces with their ids and hand the file to all executors; returns its name there."""
    ids, count = Merger(model).merge(pa.array(frequent, pa.string()))
    runs = np.split(ids, np.cumsum(count)[:-1]) if frequent else []
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"{uuid.uuid4().hex}.npy")
    np.save(path, build({piece.encode(): run.tolist() for piece, run in zip(frequent, runs, strict=True)}))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _gather(flat: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``which`` of ``flat``, one after the other, and where each starts; run i is first[i] to first[i + 1]."""
    size = first[which + 1] - first[which]
    start = np.concatenate([[0], np.cumsum(size)])
    return flat[np.repeat(first[which] - start[:-1], size) + np.arange(start[-1])], start


def encoder(texts: DataFrame, tokenizer_file: str, lexicon_share: int = LEXICON_SHARE):
    """A column function from text to token ids, with a lexicon of the frequent words of ``texts``.

    The ids are those of the ``tokenizers`` library without added special
    tokens, truncation or padding, for models that split texts into words, mark
    word ends and take their special tokens literally. A null or empty text has none.
    """
    spark = texts.sparkSession
    source = read_tokenizer(tokenizer_file)
    name = publish_lexicon(spark, source, frequent_pieces(texts, lexicon_share))
    model = spark.sparkContext.broadcast(source)

    def encoded(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger, lexicon = Merger(model.value), Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
        for batch in column:
            done = []
            for part in slices(batch, _PART_BYTES):
                found, rows = _pieces(part)
                rank = lexicon.find(found.dictionary)
                known, new = np.flatnonzero(rank >= 0), np.flatnonzero(rank < 0)
                listed, start = _gather(lexicon.ids, lexicon.first, rank[known])
                merged, count = merger.merge(found.dictionary.take(pa.array(new)))
                place = np.empty(len(rank), np.int64)
                place[np.concatenate([known, new])] = np.arange(len(rank))
                first = np.concatenate([start, start[-1] + np.cumsum(count)])
                tokens, start = _gather(np.concatenate([listed.astype(np.int32), merged]), first, place[found.indices.to_numpy()])
                done.append(pa.ListArray.from_arrays(pa.array(start[rows], pa.int32()), pa.array(tokens)))
            yield pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def encode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The tokenizer is gone by the time the memory is released.
        return then_release(encoded(column))

    return lambda text: encode(F.coalesce(text, F.lit("")))


def decoder(spark: SparkSession, tokenizer_file: str):
    """A column function from token ids to text as a tokenizer without a decoder gives it: its tokens, blanks between."""
    tokenizer = load_tokenizer(read_tokenizer(tokenizer_file))
    if tokenizer.decoder is not None:
        raise ValueError("only tokenizers without a decoder step are supported")
    tokens = spark.sparkContext.broadcast([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])

    @F.arrow_udf("string")
    def decode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(tokens.value, pa.string())
        for ids in column:
            parts = []
            for at in range(0, len(ids), 500):
                part = ids.slice(at, 500)
                start = part.offsets.to_numpy() - part.offsets[0].as_py()
                parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(start, pa.int32()), table.take(part.flatten())), " "))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())
            release_memory()

    return lambda ids: decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, tokenizer_file: str, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``ids``, its texts' token ids. Replaces a column of that name."""
    column = docs[text] if isinstance(text, str) else text
    return docs.withColumn("ids", encoder(docs.select(column), tokenizer_file)(column))


def document_token_digests(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests to compare with another tokenizer's output."""
    file = tokenizer_file or default_tokenizer()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, file).select("doc_id", "ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoder(spark, file)(F.col("ids")), 256).alias("decoded_sha256"),
    )
