"""Acyclic automata over words whose accepted phrases carry counts.

All phrases of an automaton have the same number of words.  States are prefixes; the arcs of each
depth are arrays of (state they leave, word), in sorted order, so phrases that begin alike share
their first arcs.  The weight of a phrase sits on its last arc.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def phrase_keys(columns: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    """One integer per phrase (a row of word numbers); they sort as the phrases do."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        if len(keys) and int(keys.max()) >= (1 << 62) // n_words:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * n_words + column
    return keys


@dataclass
class CountTransducer:
    """``words`` names the numbers on the arcs; ``arcs`` holds (states, words) by depth; ``weights`` the counts."""

    words: list[bytes]
    arcs: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray

    @classmethod
    def build(cls, words: list[bytes], columns: Sequence[np.ndarray], weights: np.ndarray) -> "CountTransducer":
        """From sorted, distinct phrases: an arc is added wherever a phrase leaves the path of the one before it."""
        arcs, changed = [], np.zeros(len(weights), bool)
        changed[:1] = True
        state = np.zeros(len(weights), np.int64)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
            arcs.append((state[changed].astype(np.uint32), column[changed].astype(np.uint32)))
            state = np.cumsum(changed) - 1
        return cls(words, arcs, weights)

    def columns(self) -> list[np.ndarray]:
        """The phrases as one array of word numbers per place."""
        out, state = [], np.arange(len(self.weights))
        for left, word in reversed(self.arcs):
            out.append(word[state])
            state = left[state]
        return out[::-1]

    def parts(self, part: np.ndarray) -> dict[int, "CountTransducer"]:
        """Split by a number per phrase; each part names only the words that it uses."""
        order, columns = np.argsort(part, kind="stable"), self.columns()
        numbers, starts = np.unique(part[order], return_index=True)
        out = {}
        for number, chosen in zip(numbers.tolist(), np.split(order, starts[1:])):
            used, placed = np.unique(np.concatenate([c[chosen] for c in columns]), return_inverse=True)
            words = [self.words[i] for i in used.tolist()]
            out[number] = CountTransducer.build(words, placed.reshape(len(columns), -1), self.weights[chosen])
        return out

    def pack(self) -> tuple[bytes, list[bytes], bytes]:
        """As (words, arcs, weights) in bytes; words hold no space."""
        return b" ".join(self.words), [a.tobytes() for arc in self.arcs for a in arc], self.weights.astype("<i8").tobytes()

    @classmethod
    def unpack(cls, words: bytes, arcs: Sequence[bytes], weights: bytes) -> "CountTransducer":
        arrays = [np.frombuffer(a, np.uint32) for a in arcs]
        return cls(words.split(b" "), list(zip(arrays[::2], arrays[1::2])), np.frombuffer(weights, "<i8"))

    @classmethod
    def union(cls, automata: Sequence["CountTransducer"]) -> "CountTransducer":
        """One automaton that accepts what any of them does, with the sum of their counts."""
        words = sorted(set().union(*[a.words for a in automata]))
        number = {w: i for i, w in enumerate(words)}
        placed = [np.fromiter(map(number.__getitem__, a.words), np.int64, len(a.words)) for a in automata]
        columns = [np.concatenate(c) for c in zip(*[[p[c] for c in a.columns()] for a, p in zip(automata, placed)])]
        _, first, same = np.unique(phrase_keys(columns, len(words)), return_index=True, return_inverse=True)
        weights = np.zeros(len(first), np.int64)
        np.add.at(weights, same, np.concatenate([a.weights for a in automata]))
        return cls.build(words, [c[first] for c in columns], weights)
