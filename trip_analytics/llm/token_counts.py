"""Exact token counts of whole texts, for budgeting and for finding texts over a context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from trip_analytics.llm.tokenizer import load_tokenizer, pieces, read_tokenizer
from trip_analytics.llm.words import slices

#: Pieces whose length a task remembers; beyond that it starts to remember anew.
_REMEMBERED = 400_000
_BATCH_BYTES = 1 << 18


def _encode_lengths(tokenizer, texts: list[str]) -> Iterator[int]:
    """Token counts of ``texts``, encoded in batches of about equal bytes."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= _BATCH_BYTES:
            yield from map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
            batch, size = [], 0
    yield from map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))


def token_counter(spark: SparkSession, tokenizer_file: str):
    """A column function that counts a text's tokens under a ``tokenizers`` JSON file.

    Texts are split at blanks and line ends, which no token of such a tokenizer
    spans, so a text of any length is encoded in small pieces, and a piece that
    a task has met before isn't encoded again. Only counts leave the workers.
    """
    model = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(model.value)
        known: dict[str, int] = {}
        for batch in texts:
            counts: list[int] = []
            for part in slices(batch):
                split = [pieces(text) for text in part.to_pylist()]
                if len(known) > _REMEMBERED:
                    known = {}
                new = list(set().union(*split).difference(known))
                known.update(zip(new, _encode_lengths(tokenizer, new), strict=True))
                counts += [sum(map(known.__getitem__, words)) for words in split]
            yield pa.array(counts, pa.int64())

    return lambda text: count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``; a null or empty text has none. Replaces a column of that name."""
    counter = token_counter(docs.sparkSession, tokenizer_file)
    return docs.withColumn("n_tokens", counter(F.col(text) if isinstance(text, str) else text))


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    from trip_analytics.llm.tokenizer import default_tokenizer

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file or default_tokenizer())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
