"""An interpolated modified Kneser-Ney model, counted in Spark and scored from mapped files.

One shuffle brings the counts of equal runs of words together, a second one those of
each word and each context. Runs are dealt into groups by their last word, in large
corpora by more and more of the words before it too, so a frequent word's runs fill no group.
Both write sorted hash arrays to the folder that the cluster shares, and scoring
workers map these files, so the model never passes through the driver and its
size isn't bound by memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from trip_analytics.llm.hash_files import gathered, map_bytes, search, store_of, write_arrays
from trip_analytics.llm.words import LOWER, mix, packed, rows_of, runs, slices, split_words
from trip_analytics.sources.storage import new_work_dir

#: Bytes of training text to a group of words.
GROUP_BYTES = 16 << 20
#: Bytes of text whose runs of words are counted before they are shuffled.
_COUNTED_BYTES = 12 << 20
#: A word's runs are split into one part more for so many groups.
_GROUPS_TO_A_PART = 16
_START, _END = mix(np.array([1, 2], np.uint64))


def _grams(text: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The last ``order`` words at each place of each text, its end included, and the row of each; zeros stand before a start."""
    words = split_words(text, LOWER)
    at = words.first[1:]
    token = np.insert(words.hash, at, _END)
    row = np.insert(rows_of(words.first), at, np.arange(len(text)))
    place = np.arange(len(token)) - (words.first[:-1] + np.arange(len(text)))[row]
    grams = [token]
    for back in range(1, order):
        word = np.roll(token, back)
        word[place < back] = 0
        word[place == back - 1] = _START
        grams.insert(0, word)
    return grams, row


def _keys(words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the last word, the last two, and so on."""
    keys = [words[-1]]
    for word in reversed(words[:-1]):
        keys.append(mix(keys[-1] * np.uint64(3) + word))
    return keys


def _dealt_by(words: Sequence[np.ndarray], groups: int) -> np.ndarray:
    """What deals runs of words into groups. Runs that end in the same two words stay together, which counting them needs."""
    return mix(words[-1] * np.uint64(3) + words[-2] % np.uint64(1 + groups // _GROUPS_TO_A_PART))


def _sums(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each of ``values`` for each."""
    order = np.argsort(key, kind="stable")
    cuts = runs(key[order])[:-1]
    return (key[order][cuts], *(np.add.reduceat(v[order], cuts) if len(cuts) else v[:0] for v in values))


def _distinct(words: list[np.ndarray]) -> list[np.ndarray]:
    """For sorted rows: where the last word differs from the row before, where one of the last two does, and so on."""
    new = np.arange(len(words[-1])) == 0
    found = []
    for word in reversed(words):
        new = new.copy()
        new[1:] |= word[1:] != word[:-1]
        found.append(new)
    return found


def _count(groups: int, order: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in slices(batch.column(0), _COUNTED_BYTES):
                words, _ = _grams(text, order)
                words.append(_dealt_by(words, groups) % np.uint64(groups))
                by = np.lexsort(words)
                words = [w[by] for w in words]
                new = np.flatnonzero(_distinct(words)[-1])
                times = np.diff(np.append(new, len(by))).astype(np.uint32)
                *words, group = (w[new] for w in words)
                cuts = runs(group)
                columns = packed(np.arange(len(new)), cuts, *words, times)
                yield pa.record_batch([pa.array(group[cuts[:-1]].astype(np.int64)), *columns], ["part", *(f"word{k}" for k in range(order)), "times"])

    return work


#: Of a word: times and distinct words before it. Of a context: the sum of its counts, how many there are, and how many are one to four.
_STATS = 8


def _write_grams(folder: str, groups: int, order: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of all runs of two words and more go to the group's file, statistics of words and contexts go on."""
        for part, (*words, times) in gathered(batches, *[np.uint64] * order, np.uint32):
            by = np.lexsort(words)
            words = [w[by] for w in words]
            new = _distinct(words)
            begin = np.flatnonzero(new[-1])
            times = np.add.reduceat(times[by].astype(np.int64), begin)
            words, new = [w[begin] for w in words], [n[begin] for n in new]
            keys, contexts = _keys(words), _keys(words[:-1])
            stored = []
            for size in range(1, order + 1):
                begin = np.flatnonzero(new[size - 1])
                n = np.add.reduceat(times, begin)
                if size < order:
                    # Shorter runs count by the words before them; at a text's start there are none, so these count as they are.
                    n = np.where(words[-size][begin] == _START, n, np.add.reduceat(new[size].astype(np.int64), begin))
                if size == 1:
                    word = words[-1][begin]
                    stats = np.zeros((len(word), _STATS), np.int64)
                    stats[:, 0], stats[:, 1] = np.add.reduceat(times, begin), n
                    yield _dealt(word, stats, groups, 0)
                    continue
                real = words[-size][begin] != 0
                begin, n = begin[real], n[real]
                stored.append((keys[size - 1][begin], n.astype(np.float32)))
                context, *sums = _sums(contexts[size - 2][begin], n, *(np.asarray(k, np.int64) for k in (n > 0, n == 1, n == 2, n == 3, n == 4)))
                yield _dealt(context, np.stack([np.zeros_like(sums[0])] * 2 + sums, 1), groups, size - 2)
            key, n = (np.concatenate(c) for c in zip(*stored, strict=True))
            by = np.argsort(key)
            write_arrays(f"{folder}/grams-{part}", key[by], n[by])

    return work


def _dealt(key: np.ndarray, stats: np.ndarray, groups: int, level: int) -> pa.RecordBatch:
    """Rows of statistics by group; each length of context has groups of its own."""
    group = (key % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    cuts = runs(group[order])
    rows = [stats[order[a:b]].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    return pa.record_batch([pa.array(group[order][cuts[:-1]] + level * groups), *packed(order, cuts, key), pa.array(rows, pa.binary())], ["part", "word", "stats"])


def _write_contexts(folder: str, groups: int, order: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Totals over each group's words and contexts; what scoring needs of each goes to the group's files."""
        for part, (key, stats) in gathered(batches, np.uint64, np.int64):
            level, group = divmod(part, groups)
            key, times, before, total, distinct, *counts = _sums(key, *stats.reshape(-1, _STATS).T)
            seen = times > 0
            if level == 0:
                write_arrays(f"{folder}/words-{group}", key[seen], times[seen].astype(np.uint64), before[seen].astype(np.float32))
            more = distinct - counts[0] - counts[1]
            write_arrays(f"{folder}/contexts{level}-{group}", key[total > 0], *(c[total > 0].astype(np.float32) for c in (total, counts[0], counts[1], more)))
            totals = [seen.sum(), times.sum(), before.sum(), *((before == k).sum() for k in (1, 2, 3, 4)), (before > 2).sum()]
            totals += [0] * 4 * level + [c.sum() for c in counts] + [0] * 4 * (order - 2 - level)
            yield pa.record_batch([pa.array([[int(t) for t in totals]], pa.list_(pa.int64()))], ["totals"])

    return work


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken from counts of one, two and more; half of one where too few counts are there to tell."""
    if not (n1 and n2 and n3):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))


class Model(NamedTuple):
    """A trained model: where its files are, and the totals that its probabilities need."""

    folder: str
    groups: int
    order: int
    vocabulary: int
    tokens: int
    pairs: int
    #: For runs of two words, of three, and so on.
    discounts: list[tuple[float, float, float]]
    word_discounts: tuple[float, float, float]
    #: What all words give up, to be shared evenly by all words, an unknown one included.
    shared: float


def train(texts: DataFrame, folder: str | None = None, order: int = 2) -> Model:
    """A model of the one string column of ``texts``, stored in ``folder``: by default a new one in the shared folder.

    A word's probability depends on the ``order - 1`` words before it; ``order`` is two or more.
    Words are those between blanks, without the case of A-Z, and every text ends in a
    token of its own. Null texts count as empty ones. Without any text, all words are equally likely.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    spark = texts.sparkSession
    source = texts.select(F.coalesce(texts[0], F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size * order / 2 / GROUP_BYTES))
    folder = folder or new_work_dir(spark, "language-model")
    store, name = store_of(folder)
    store.create_dir(name)
    for part in range(groups):
        for kind in ("grams", "words", *(f"contexts{level}" for level in range(order - 1))):
            write_arrays(f"{folder}/{kind}-{part}")
    columns = "".join(f"word{k} binary, " for k in range(order))
    counted = source.mapInArrow(_count(groups, order), f"part long, {columns}times binary")
    stats = counted.repartition("part").sortWithinPartitions("part").mapInArrow(_write_grams(folder, groups, order), "part long, word binary, stats binary")
    totals = stats.repartition("part").sortWithinPartitions("part").mapInArrow(_write_contexts(folder, groups, order), "totals array<long>")
    total = totals.agg(*(F.coalesce(F.sum(F.col("totals")[k]), F.lit(0)) for k in range(8 + 4 * (order - 1)))).first()
    vocabulary, tokens, pairs, *counts = total
    word_discounts = _discounts(*counts[:4])
    given = word_discounts[0] * counts[0] + word_discounts[1] * counts[1] + word_discounts[2] * counts[4]
    discounts = [_discounts(*counts[k : k + 4]) for k in range(5, len(counts), 4)]
    return Model(folder, groups, order, vocabulary, tokens, pairs, discounts, word_discounts, given / pairs if pairs else 1.0)


def _taken(n: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    """What each count gives up."""
    return np.array([0, *discounts])[np.minimum(n, 3).astype(np.int64)]


class Scorer:
    """Looks up a model's mapped files."""

    def __init__(self, model: Model):
        self.model = model
        self.words, self.grams = [], []
        self.contexts: list[list[tuple]] = [[] for _ in model.discounts]
        for part in range(model.groups):
            data = map_bytes(f"{model.folder}/words-{part}")
            n = len(data) // 20
            self.words.append((data[: 8 * n].view(np.uint64), data[8 * n : 16 * n].view(np.uint64), data[16 * n :].view(np.float32)))
            data = map_bytes(f"{model.folder}/grams-{part}")
            n = len(data) // 12
            self.grams.append((data[: 8 * n].view(np.uint64), data[8 * n :].view(np.float32)))
            for level, files in enumerate(self.contexts):
                data = map_bytes(f"{model.folder}/contexts{level}-{part}")
                n = len(data) // 24
                files.append((data[: 8 * n].view(np.uint64), data[8 * n :].view(np.float32).reshape(4, n)))

    def chances(self, *words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each of the last words was seen in training, and its log10 probability after the words before it."""
        model, token = self.model, words[-1]
        # Each distinct word, context and run is looked up once.
        word, here = np.unique(token, return_inverse=True)
        count, before = np.zeros(len(word)), np.zeros(len(word))
        for file, at, place in search(self.words, word, word):
            count[at], before[at] = file[1][place], file[2][place]
        chance = ((before - _taken(before, model.word_discounts)) / max(model.pairs, 1) + model.shared / (model.vocabulary + 1))[here]
        for key, context, files, discounts in zip(_keys(words)[1:], _keys(words[:-1]), self.contexts, model.discounts, strict=False):
            context, after = np.unique(context, return_inverse=True)
            stats = np.zeros((4, len(context)))
            for file, at, place in search(files, context, context):
                stats[:, at] = file[1][:, place]
            total = np.maximum(stats[0], 1)
            # A context that was never seen leaves all to the shorter one.
            spare = np.where(stats[0] > 0, discounts @ stats[1:] / total, 1)
            key, first, back = np.unique(key, return_index=True, return_inverse=True)
            n = np.zeros(len(key))
            for file, at, place in search(self.grams, key, _dealt_by([w[first] for w in words], model.groups)):
                n[at] = file[1][place]
            chance = ((n - _taken(n, discounts)) / total[after[first]])[back] + spare[after] * chance
        return count[here], np.log10(chance)

    def score(self, text: pa.Array) -> pa.StructArray:
        words, row = _grams(text, self.model.order)
        count, logs = self.chances(*words)
        base = np.log10((count + 1) / (self.model.tokens + self.model.vocabulary + 1))
        size = len(text)
        columns = {
            "n_tokens": np.bincount(row, minlength=size),
            "n_known": np.bincount(row[count > 0], minlength=size),
            "base_score": np.bincount(row, base, size).astype(np.float64),
            "score": np.bincount(row, logs, size).astype(np.float64),
        }
        return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], [*columns])


def scorer(model: Model):
    """A column function from text to ``n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the text and its end, ``base_score`` that of a
    model of single words with one added to each count. Perplexity is
    ``10 ** (-score / n_tokens)``. A null text counts as empty.
    """

    def work(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        files = Scorer(model)
        empty = files.score(pa.array([], pa.string()))
        for batch in texts:
            yield pa.concat_arrays([empty, *map(files.score, slices(batch))])

    score = F.arrow_udf(work, "n_tokens long, n_known long, base_score double, score double")
    return lambda text: score(F.coalesce(text, F.lit("")))


def held_out(key: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a row is kept from training, by a checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a model of the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    model = train(docs.where(~F.col("held_out")).select("text"))
    scored = docs.select("doc_id", "held_out", scorer(model)(F.col("text")).alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"
    )
