"""Finds similar sets in a group with a tree of bitmaps.

A leaf holds one set: its size and a bitmap of its elements. An inner node holds
the range of sizes and the union of the bitmaps below it. Two nodes are compared
only while some pair of sets below them could still be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN = 8


class Level(NamedTuple):
    """The nodes of one level, in order; children of node i are 8i to 8i + 7 of the level below."""

    bitmap: np.ndarray
    fewest_bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def signature(elements: np.ndarray) -> np.ndarray:
    """The bitmap of a set's elements, eight bits to a byte, with four to eight bits for each element."""
    bits = np.zeros(max(64, 4 << int(len(elements)).bit_length()), bool)
    bits[elements % np.uint64(len(bits))] = True
    return np.packbits(bits)


def _alike(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of the shortest one's length; longer ones are folded, which joins their halves."""
    length = min(map(len, bitmaps))
    return np.stack([np.bitwise_or.reduce(b.reshape(-1, length)) for b in bitmaps])


def _levels(bitmap: np.ndarray, size: np.ndarray) -> list[Level]:
    """The tree over leaves in the given order, leaves first."""
    levels = [Level(bitmap, np.bitwise_count(bitmap).sum(1, dtype=np.int64), size, size)]
    while len(levels[-1].smallest) > 1:
        low = levels[-1]
        at = np.arange(0, len(low.smallest), _FAN)
        merged = (np.bitwise_or.reduceat(low.bitmap, at), np.minimum.reduceat(low.fewest_bits, at))
        levels.append(Level(*merged, np.minimum.reduceat(low.smallest, at), np.maximum.reduceat(low.largest, at)))
    return levels


def _possible(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes a and b can have an intersection of ``percent`` of their union.

    A set has at least as many elements outside the other side as it has bits there.
    """
    shared = np.bitwise_count(level.bitmap[a] & level.bitmap[b]).sum(1, dtype=np.int64)
    most = np.minimum(
        level.largest[a] - np.maximum(level.fewest_bits[a] - shared, 0), level.largest[b] - np.maximum(level.fewest_bits[b] - shared, 0)
    )
    # The union has at least the elements of the larger set, and those of both less the shared ones.
    union = np.maximum(np.maximum(level.smallest[a], level.smallest[b]), level.smallest[a] + level.smallest[b] - most)
    return 100 * most >= percent * union


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct elements are similar enough."""
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int((b[at] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _candidates(levels: list[Level], percent: int) -> Iterator[tuple[list[int], list[int]]]:
    """All pairs of different leaves that may be similar, some at a time, by descending from the root against itself."""
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        keep = _possible(levels[depth], a, b, percent)
        a, b = a[keep], b[keep]
        if not depth:
            yield a[a != b].tolist(), b[a != b].tolist()
            continue
        n = len(levels[depth - 1].smallest)
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            i, j = np.meshgrid(np.arange(x * _FAN, min(n, (x + 1) * _FAN)), np.arange(y * _FAN, min(n, (y + 1) * _FAN)), indexing="ij")
            stack.append((depth - 1, i[i <= j], j[i <= j]))


class _Union:
    """Which of n members are joined."""

    def __init__(self, n: int):
        self.parent, self.left = list(range(n)), n

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.left -= i != j
        self.parent[j] = i


def classes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of a representative of those it is linked with, directly or not.

    Sets are sorted arrays of distinct uint64 and not empty. Pairs that are
    linked already through others aren't compared.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    joined = _Union(len(sets))
    levels = _levels(_alike([signature(sets[i]) for i in order]), size[order])
    for a, b in _candidates(levels, percent):
        for x, y in zip(order[a].tolist(), order[b].tolist(), strict=True):
            if joined.root(x) != joined.root(y) and similar(sets[x], sets[y], percent):
                joined.join(x, y)
        if joined.left == 1:
            break
    return np.array([joined.root(i) for i in range(len(sets))])


def undecided(size: np.ndarray, bitmaps: list[np.ndarray], known: np.ndarray, percent: int) -> np.ndarray:
    """A number for each set that may be similar to one with another value of ``known``, else -1.

    Sets that may be similar have the same number. Only sizes and bitmaps are
    needed, so the sets themselves move for the few that are left.
    """
    order = np.argsort(size, kind="stable")
    joined = _Union(len(size))
    for a, b in _candidates(_levels(_alike(bitmaps)[order], size[order]), percent):
        for x, y in zip(order[a].tolist(), order[b].tolist(), strict=True):
            if known[x] != known[y]:
                joined.join(x, y)
    roots = np.array([joined.root(i) for i in range(len(size))])
    return np.where(np.bincount(roots, minlength=len(size))[roots] > 1, roots, -1)
