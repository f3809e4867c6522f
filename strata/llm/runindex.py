"""Matches within a repetitive text, from the runs of its Burrows-Wheeler transform.

Suffixes next to each other in sorted order, with equal characters before them, match one
character longer than the suffixes that start there do.  So match lengths need to be worked
out only where a run of the transform ends and the next begins; from these samples a single
pass along the text gives the match length of every position.  In a repetitive text there
are far fewer runs than characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class RunIndex:
    """Sorted suffixes of a text, and the samples at the run boundaries of its transform."""

    suffixes: np.ndarray
    sampled: np.ndarray
    sampled_length: np.ndarray

    def match_lengths(self) -> np.ndarray:
        """For each text position, how far it matches its neighbour before it in sorted order."""
        reach = np.zeros(len(self.suffixes), np.int64)
        reach[self.sampled] = self.sampled_length + self.sampled
        # Between samples a match shrinks by one per position, so its end stays where it is.
        return np.maximum.accumulate(reach) - np.arange(len(reach))


def build(text: np.ndarray) -> RunIndex:
    """Index ``text`` (integers from 0 to 256) by prefix doubling, with its run boundaries sampled."""
    n = len(text)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(6, np.int64)])
    first = np.zeros(n, np.int64)
    for i in range(6):
        first = first * 258 + padded[i:i + n]
    levels, width, keys = [], 6, first
    while True:
        order = np.argsort(keys, kind="stable")
        in_order = keys[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.concatenate([[0], in_order[1:] != in_order[:-1]]))
        levels.append((width, rank))
        if rank[order[-1]] == n - 1:
            break
        following = np.zeros(n, np.int64)
        following[:max(n - width, 0)] = rank[width:].astype(np.int64) + 1
        keys = rank.astype(np.int64) * (n + 1) + following
        width *= 2
    before = text[order - 1].astype(np.int64)
    before[order == 0] = -1
    starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
    a, b = order[starts[1:]], order[starts[1:] - 1]
    return RunIndex(order, np.concatenate([order[:1], a]), np.concatenate([[0], _common_length(text, levels, a, b)]))


def _common_length(text: np.ndarray, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How far the suffixes at ``a`` and ``b`` agree, by equal ranks of shrinking width."""
    n, length = len(text), np.zeros(len(a), np.int64)
    for width, rank in reversed(levels):
        x, y = a + length, b + length
        inside = np.maximum(x, y) + width <= n
        length += width * (inside & (rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)]))
    for _ in range(levels[0][0] - 1):
        x, y = a + length, b + length
        inside = np.maximum(x, y) < n
        length += inside & (text[np.minimum(x, n - 1)] == text[np.minimum(y, n - 1)])
    return length


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """True where the next ``length`` characters also start at an earlier position."""
    repeated = np.zeros(len(text), bool)
    if len(text):
        index = build(text)
        alike = index.match_lengths()[index.suffixes] >= length
        groups = np.flatnonzero(~alike)
        earliest = np.minimum.reduceat(index.suffixes, groups)[np.cumsum(~alike) - 1]
        repeated[index.suffixes] = index.suffixes > earliest
    return repeated
