"""A read-only word lexicon: a minimal acyclic automaton in flat, memory-mapped arrays.

Words with equal endings share their states. Every edge carries how many words
sort before those behind it, so the sum along a word's path is the word's rank,
and the rank addresses the word's output: a run of token ids.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa

from trip_analytics.llm.words import utf8


def build(entries: dict[bytes, list[int]]) -> np.ndarray:
    """One int64 array that holds the automaton and the outputs of ``entries``; ``Lexicon`` reads it."""
    words = sorted(entries)
    known: dict[tuple, int] = {}
    edges: list[tuple] = []
    below: list[int] = []
    final: list[bool] = []

    def freeze(node: list) -> int:
        """The state that equals ``node``, a new one only if there is none yet."""
        key = (node[0], *node[1:])
        if key not in known:
            known[key] = len(edges)
            edges.append(key[1:])
            final.append(key[0])
            below.append(key[0] + sum(below[to] for _, to in key[1:]))
        return known[key]

    # The states along the last word that may still get edges; each is [is_final, (byte, state), ...].
    path: list[list] = [[False]]
    last = b""

    def close(depth: int) -> None:
        while len(path) - 1 > depth:
            state = freeze(path.pop())
            path[-1].append((last[len(path) - 1], state))

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path += [[False] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0)
    root = freeze(path[0])

    keys, targets, skips = [], [], []
    for state, out in enumerate(edges):
        before = int(final[state])
        for byte, to in out:
            keys.append(state << 8 | byte)
            targets.append(to)
            skips.append(before)
            before += below[to]
    ids = [entries[word] for word in words]
    parts = [keys, targets, skips, final, [0, *accumulate(map(len, ids))], [i for run in ids for i in run]]
    return np.concatenate([np.array([root, *map(len, parts)], np.int64), *(np.array(p, np.int64) for p in parts)])


class Lexicon:
    """Looks up many words at once in the array that ``build`` made."""

    def __init__(self, data: np.ndarray):
        self.root = int(data[0])
        cuts = np.cumsum(data[1:7]) + 7
        self.keys, self.targets, self.skips, self.final, self.first, self.ids = np.split(data[: cuts[-1]], [7, *cuts[:-1]])[1:]

    def find(self, words: pa.Array) -> np.ndarray:
        """The rank of each word, or -1 for a word that the lexicon lacks."""
        data, start = utf8(words)
        length = np.diff(start)
        rank = np.full(len(words), -1)
        at = np.arange(len(words))
        state, total = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        depth = 0
        while len(at):
            over = length[at] == depth
            done = over & (self.final[state] == 1)
            rank[at[done]] = total[done]
            at, state, total = at[~over], state[~over], total[~over]
            key = state << 8 | data[start[at] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
            hit = self.keys[edge] == key if len(self.keys) else np.zeros(len(at), bool)
            at, edge = at[hit], edge[hit]
            state, total = self.targets[edge], total[hit] + self.skips[edge]
            depth += 1
        return rank
