"""Vectorised words, hashes and word windows over Arrow text columns.

A word is a run of bytes that are not separators. Its 64-bit hash is a
polynomial in an odd base, so the words of a whole batch are hashed with a few
numpy passes over the text's UTF-8 buffer and no Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet:
    """Which bytes separate words, and which count as equal."""

    def __init__(self, separators: bytes = SPACES, lower: bool = False):
        self.is_separator = np.zeros(256, bool)
        self.is_separator[list(separators)] = True
        weight = mix(np.arange(1, 257, dtype=np.uint64))
        if lower:
            weight[ord("A") : ord("Z") + 1] = weight[ord("a") : ord("z") + 1]
        weight[self.is_separator] = 0
        self.weight = weight


PLAIN = Alphabet()
LOWER = Alphabet(lower=True)

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, _CHUNK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Words(NamedTuple):
    """Words of a text array: hash, first byte and end in ``data``; row r has words first[r] to first[r + 1]."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    row_start: np.ndarray


def utf8(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each row starts in them, without copying."""
    if pa.types.is_large_string(text.type):
        kind = np.int64
    else:
        text, kind = text.cast(pa.string()), np.int32
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(text.buffers()[1], kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(text: pa.Array, alphabet: Alphabet = PLAIN) -> Words:
    """All words of all rows. Rows must not be null; coalesce them to empty texts first."""
    data, rows = utf8(text)
    gap = alphabet.is_separator[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    ends = ~gap
    ends[:-1] &= gap[1:]
    edge = rows[:-1][rows[:-1] < len(data)]
    begins[edge] = ~gap[edge]
    edge = rows[1:][rows[1:] > 0] - 1
    ends[edge] = ~gap[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        # A chunk holds whole words, so memory stays bounded for texts of any length.
        to = max(at + 1, int(np.searchsorted(end, start[at] + _CHUNK, "right")))
        low, high = start[at], end[to - 1]
        weighted = alphabet.weight[data[low:high]] * _power(_BASE, high - low)
        local = start[at:to] - low
        hashes[at:to] = np.add.reduceat(weighted, local) * _power(pow(_BASE, -1, 1 << 64), high - low)[local]
        at = to
    return Words(mix(hashes), start, end, np.searchsorted(start, rows), data, rows)


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row number of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of ``size`` words that lies within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value *= np.uint64(_BASE)
        value += hashes[k : k + n]
    inside = np.repeat(first[1:], np.diff(first))[:n] >= np.arange(n) + size
    at = np.flatnonzero(inside)
    return at, mix(value[at])


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers, and idle ones would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def then_release(results: Iterator) -> Iterator:
    """All ``results``; the memory that making them took then goes back to the system."""
    yield from results
    release_memory()


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, after which its memory goes back to the system."""

    @wraps(work)
    def released(batches: Iterator) -> Iterator:
        return then_release(work(batches))

    return released


def slices(array: pa.Array, limit: int = 4 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes of text; a longer text is a slice of its own."""
    _, rows = utf8(array)
    at = 0
    while at < len(array):
        to = max(at + 1, int(np.searchsorted(rows, rows[at] + limit, "right")) - 1)
        yield array.slice(at, to - at)
        at = to
    release_memory()


def packed(order: np.ndarray, cuts: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Each column, put in ``order`` and cut into binary values at ``cuts``."""
    return [
        pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c[order]))])
        for c in columns
    ]


def runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.concatenate([np.flatnonzero(np.diff(values, prepend=~values[:1])), [len(values)]]) if len(values) else np.zeros(1, np.int64)
