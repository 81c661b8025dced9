"""Document quality rules, with a verdict on each host from its documents' failures.

A host's failure rate is shrunk towards that of all hosts by a beta prior that
is fitted to the hosts themselves, so a host with three documents isn't judged
by them alone, while one with a million documents is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from trip_analytics.llm.words import PLAIN, Alphabet, mix, releasing, rows_of, slices, split_words, windows
from trip_analytics.sources.storage import cut_lineage

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES = Alphabet(separators=b"\n")
#: Text measured at once; its words and windows take about 40 times its size.
_SLICE_BYTES = 1 << 20


def _per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring edges."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[edges[1:]] - total[edges[:-1]]


def _measure(text: pa.Array) -> pa.StructArray:
    words = split_words(text)
    in_word = ~PLAIN.is_separator[words.data]
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    lines = split_words(text, _LINES)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    filled = filled[lines.end] > filled[lines.start]
    row = rows_of(lines.first)
    _, earliest = np.unique(mix(lines.hash + mix(row.astype(np.uint64))), return_index=True)
    repeated = filled.copy()
    repeated[earliest] = False

    at, value = windows(words.hash, words.first, 3)
    _, which, times = np.unique(mix(value + mix(rows_of(words.first)[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.hash), bool)
    for k in range(3):
        covered[at[times[which] > 1] + k] = True

    found = (
        np.diff(words.first),
        _per_row(in_word & ((words.data & 0xC0) != 0x80), words.row_start),
        _per_row(symbol[words.data], words.row_start),
        _per_row(repeated, lines.first),
        _per_row(covered, words.first),
    )
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found], MEASURES)


@releasing
def _measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    empty = _measure(pa.array([], pa.string()))
    for batch in texts:
        yield pa.concat_arrays([empty, *map(_measure, slices(batch, _SLICE_BYTES))])


def measures(text: Column) -> Column:
    """A struct of the measures of a text; a null text counts as empty.

    ``word_chars`` counts the characters in words, ``n_symbols`` those of ``SYMBOLS``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word runs that the text holds more than once.
    """
    measure = F.arrow_udf(_measures, ", ".join(f"{name} long" for name in MEASURES))
    return measure(F.coalesce(text, F.lit("")))


def rule_failures(m: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether a document with measures ``m`` fails a rule of its own: too short or mostly repetition."""
    return (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)


def host_verdicts(judged: DataFrame, host: str, failed: str, max_rate: float = 0.5) -> DataFrame:
    """``host, shrunk_rate, host_rejected`` for each host of ``judged``, from the boolean column ``failed``.

    The prior's mean is the rate over all documents. Its weight comes from how far
    the hosts' rates differ beyond what chance explains: the less, the heavier.
    Rows without a host are left out.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col(failed).cast("double")).alias("f")
    )
    # The totals and the verdicts both need this one row per host, and the documents must not be judged for each.
    hosts = cut_lineage(hosts)
    total = hosts.agg(F.sum("n").alias("n"), F.sum("f").alias("f"), F.count("*").alias("hosts"), F.sum(F.col("f") ** 2 / F.col("n")).alias("s"), F.sum(F.col("n") ** 2).alias("n2")).first()
    if not total.n or total.f in (0, total.n):
        alpha = beta = 1.0
    else:
        mean = total.f / total.n
        chance = mean * (1 - mean)
        # The moment estimate of the variance between groups of unequal size.
        spread = (total.s - total.n * mean**2 - (total.hosts - 1) * chance) / max(total.n - total.n2 / total.n, 1.0)
        weight = max(chance / max(spread, chance / total.n) - 1, 1.0)
        alpha, beta = mean * weight, (1 - mean) * weight
    rate = (F.col("f") + alpha) / (F.col("n") + alpha + beta)
    return hosts.select(host, rate.alias("shrunk_rate"), (rate > max_rate).alias("host_rejected"))


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with a struct ``quality``: the measures, ``base_failed``, ``shrunk_rate`` of the host, and ``kept``.

    A document stays if it passes its own rules and its host isn't rejected. One
    without a host is judged on its own. The text is read twice, which is cheaper than
    moving it: only a row per host is shuffled.
    """
    measured = docs.select("*", measures(F.col(text)).alias("_m"))
    failed = measured.select(F.col(host).alias("_host"), rule_failures(F.col("_m")).alias("_failed"))
    verdicts = host_verdicts(failed, "_host", "_failed")
    joined = measured.join(verdicts, measured[host] == verdicts["_host"], "left")
    base = rule_failures(F.col("_m"))
    kept = ~base & ~F.coalesce("host_rejected", F.lit(False))
    quality = F.struct("_m.*", base.alias("base_failed"), "shrunk_rate", kept.alias("kept"))
    return joined.select(*(docs[c] for c in docs.columns if c != "quality"), quality.alias("quality"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    return judge(docs).where("quality.kept").select(*docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", "quality.*")
