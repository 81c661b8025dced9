"""What workers keep between tasks."""

from __future__ import annotations

import weakref

import pyarrow as pa

from trip_analytics.llm import similarity_join, words


class _Tokenizer:
    pass


def test_memory_is_released_after_its_owner_is_gone(monkeypatch):
    alive, seen = [], []
    monkeypatch.setattr(words, "release_memory", lambda: seen.append([ref() is not None for ref in alive]))

    def encoded():
        tokenizer = _Tokenizer()
        alive.append(weakref.ref(tokenizer))
        yield from (1, 2)

    assert list(words.then_release(encoded())) == [1, 2]
    assert seen == [[False]]


def test_text_steps_release_memory_after_their_last_batch(monkeypatch):
    calls = []
    monkeypatch.setattr(words, "release_memory", lambda: calls.append(len(calls)))
    shingles = similarity_join._shingles(5)(iter([pa.array(["a b c d e f", ""])]))
    assert [len(next(shingles)), len(calls)] == [2, 1]
    assert list(shingles) == []
    assert len(calls) == 2
