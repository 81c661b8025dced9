"""Periodic runs, packing and token alignment against plain Python over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trip_analytics.llm import alignment, packing, periodic_runs
from trip_analytics.llm.tokenizer import default_tokenizer, read_tokenizer

SCHEMA = "doc_id long, text string, id string, runs string, length long"


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: null, empty, blank, loops of many periods, text that no piece spells, repeated and missing ids."""
    rng = random.Random(7)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "x " * 3000), (5, "a b c " * 9 + "\n" + "a b c " * 9), (None, "y " * 30), (None, None)]
    rows += [(6, "y " * 40), (6, "z " * 50), (6, "z " * 50), (7, "a▁b"), (8, f"gap{' ' * 3000}end \n don't <|endoftext|> été ½ 漢字"), (9, "w" * 5000)]
    for i in range(10, 130):
        words = [str(rng.randrange(rng.choice([2, 3, 900]))) for _ in range(rng.choice([23, 24, 25, 60, 300, 900]))]
        for _ in range(rng.randrange(4)):
            a = rng.randrange(len(words))
            b = rng.randrange(a, len(words))
            period = rng.randrange(1, (b - a) // 3 + 2)
            for k in range(a + period, b):
                words[k] = words[k - period]
        rows.append((i, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying each period on the whole text, shortest first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + period
                if at > start and length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period(docs, texts, nothing):
    want = Counter()
    for i, text in texts:
        words = (text or "").split()
        runs = _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want[i, tuple(runs), text is None, tuple(w for k, w in enumerate(words) if k not in gone)] += 1
    got = periodic_runs.collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "id", "length", "runs"]
    rows = [(r.doc_id, tuple(tuple(run) for run in r.runs), r.text is None, tuple((r.text or "").split())) for r in got.collect()]
    assert Counter(rows) == want
    assert sum(bool(row[1]) for row in rows) > 30
    assert periodic_runs.collapse_runs(nothing).count() == 0


def test_run_digests_name_the_run_with_most_periods(spark):
    # Both runs of the first text have eight periods, so the earlier one counts.
    rows = [(1, "a b c " * 8 + "- " + "d e f " * 8), (2, "a b c " * 8 + "d " * 25), (3, None)]
    got = {r.doc_id: r for r in periodic_runs.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 24, 3, 8000]
    assert [got[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 24, 25, 1, 25000]
    assert [got[3][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    assert got[3].runs_sha256 == got[3].collapsed_sha256


def test_packed_pieces_hold_every_id_once(docs, texts, nothing):
    library = Tokenizer.from_file(default_tokenizer())
    want = Counter((i, *library.encode(t or "", add_special_tokens=False).ids, packing.END) for i, t in texts)
    size = 64
    rows = packing.pack(docs, default_tokenizer(), size).collect()
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    # Texts that share an id and a length are told apart by their order of starts only, so compare all ids of such rows.
    got, expected = Counter(), Counter()
    for (i, _), parts in pieces.items():
        got.update((i, start, *ids) for start, ids in parts)
    for (i, *ids), n in want.items():
        for start in range(0, len(ids), size):
            expected[(i, start, *ids[start : start + size])] += n
    assert got == expected
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [0, *accumulate(length for _, length in parts)][:-1]
        assert sum(length for _, length in parts) <= size
    assert sorted(sequences) == list(range(len(sequences)))
    assert packing.pack(nothing, default_tokenizer()).count() == 0


@pytest.mark.parametrize("histogram", [{}, {100: 1_000_003}, {1: 5, 2: 10**12}, {n: n * n % 97 + 1 for n in range(1, 2049)}])
def test_patterns_hold_the_histogram(histogram):
    patterns = packing.pack_lengths(histogram)
    held = Counter()
    for count, lengths in patterns:
        assert sum(length * copies for length, copies in lengths) <= packing.SEQUENCE
        for length, copies in lengths:
            held[length] += count * copies
    assert held == histogram
    tokens = sum(length * n for length, n in histogram.items())
    assert sum(p.count for p in patterns) * packing.SEQUENCE <= tokens * 1.03 + packing.SEQUENCE
    assert len(patterns) <= 3 * len(histogram)


def test_plain_words_are_encoded_as_the_library_does():
    library, encoder = Tokenizer.from_file(default_tokenizer()), packing.Encoder(read_tokenizer(default_tokenizer()))
    rng = random.Random(1)
    parts = [*"abXYZ019'’\"-–…<|>éÉßöÖİǅ\x1c\x85\xa0​́ \n\t漢ªµΣς½٣\x00", "'s", "'LL", "<|endoftext|>", "n't", " the "]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def _aligned(ids_a, ids_b, size_a, size_b):
    """Groups and links by comparing byte ranges of all token pairs."""
    spans = [[(end - size[i], end) for i, end in zip(ids, accumulate(size[i] for i in ids), strict=True)] for ids, size in ((ids_a, size_a), (ids_b, size_b))]
    common = {end for _, end in spans[0]} & {end for _, end in spans[1]}
    groups, at = [], 0
    for end in sorted(common):
        groups.append(tuple([i for i, (a, b) in zip(ids, side, strict=True) if a >= at and b <= end] for ids, side in zip((ids_a, ids_b), spans, strict=True)))
        at = end
    links, first = [], 0
    for i, (a, b) in zip(ids_a, spans[0], strict=True):
        while first < len(spans[1]) and spans[1][first][1] <= a:
            first += 1
        k = first
        while k < len(spans[1]) and spans[1][k][0] < b:
            links.append((i, ids_b[k]))
            k += 1
    return groups, links


def test_texts_are_cut_only_at_single_blanks_between_words():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices(["a", "é", "漢", " ", " ", "\n", "\t", "\x1f", "\x85", "\xa0", "\u2003", "\u3000", "\u200b"], k=rng.randrange(9)))
        cuts = [k for k in range(1, len(text) - 1) if text[k] == " " and not text[k - 1].isspace() and not text[k + 1].isspace()]
        want = [text[a + 1 : b] for a, b in pairwise([-1, *cuts, len(text)])] if text else []
        assert alignment.split_words(text) == want, repr(text)


def test_tokens_are_grouped_where_both_sides_end_one():
    # Ends at 2, 3, 6, 7 and at 1, 3, 4, 7.
    assert alignment.group_ends(np.array([2, 1, 3, 1]), np.array([1, 2, 1, 3])).tolist() == [[3, 7], [2, 4], [2, 4]]


def test_alignment_equals_comparing_all_tokens(docs, texts, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    library_a, library_b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    library_a.encode_special_tokens = True
    with open(files[1], "rb") as file:
        a, b = alignment.ByteTokenizer(read_tokenizer(files[0])), alignment.PieceTokenizer(file.read())
    sizes = [list(map(len, t.bytes)) for t in (a, b)]
    rows = []
    for i, text in texts:
        ids = ([], []) if not text or "▁" in text else (library_a.encode(f" {text}", add_special_tokens=False).ids, library_b.encode(text))
        rows.append((i, *ids, *_aligned(*ids, *sizes)))
    counts = Counter(pair for row in rows for pair in set(row[4]))
    best = defaultdict(int)
    for (first, _), n in counts.items():
        best[first] = max(best[first], n)
    want = Counter(
        (
            i, *(tuple(n for g in groups for n in (*g[side][:-1], -1 - g[side][-1])) for side in (0, 1)), len(links), sum(counts[p] == best[p[0]] for p in links),
            sum(counts[p] for p in links), len(groups), hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest(),
        )
        for i, ids_a, ids_b, groups, links in rows
    )
    found = alignment.token_alignment(docs, *files).collect()
    got = Counter((r.id, tuple(r.ids_a), tuple(r.ids_b), *r.links) for r in found)
    assert got == want
    assert alignment.token_alignment(nothing, *files).count() == 0
