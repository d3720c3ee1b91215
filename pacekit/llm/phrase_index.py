"""A compressed full-text index over numbered words, with counting and locating of phrases.

The index is the Burrows-Wheeler transform of a text, held in a wavelet matrix.  Backward search
reads a phrase from its last word to its first and keeps the range of suffixes that begin with
what it has read; every eighth suffix position is stored, and the others are found by stepping
back to one that is.  All searches run for many phrases at once.
"""

from __future__ import annotations

import numpy as np

from pacekit.llm import text_arrays as A

STOP = 0
SAMPLED = 8


class WaveletMatrix:
    """A sequence of numbers that tells how often a number occurs before a position."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32))).astype(np.int32)
            zeros = len(values) - int(before[-1])
            self._levels.append((bit, before, zeros))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value stands before its end."""
        begin = np.zeros_like(end)
        for bit, before, zeros in self._levels:
            one = ((value >> bit) & 1).astype(bool)
            begin, end = (np.where(one, zeros + before[x], x - before[x]) for x in (begin, end))
        return end - begin

    def at(self, place: np.ndarray) -> np.ndarray:
        value = np.zeros_like(place)
        for bit, before, zeros in self._levels:
            one = before[place + 1] - before[place]
            value |= one.astype(value.dtype) << bit
            place = np.where(one == 1, zeros + before[place], place - before[place])
        return value


class PhraseIndex:
    """Index of ``text``: word numbers from 1, with STOP after every piece of text."""

    def __init__(self, text: np.ndarray):
        text = text.astype(np.int64)
        stops = np.flatnonzero(text == STOP)
        # each stop counts as a word of its own, so no order depends on what follows a piece
        keys = text + len(stops)
        keys[stops] = np.arange(len(stops))
        order, rank = A.ranked(keys.astype(np.uint64))
        size = 1
        while rank[order[-1]] < len(text):
            after = np.zeros(len(text), dtype=np.uint64)
            after[:-size] = rank[size:]
            order, rank = A.ranked((rank << np.uint64(32)) | after)
            size *= 2
        before = text[order - 1]
        self._rows = len(text)
        self._first = np.searchsorted(np.sort(text), np.arange(text.max(initial=0) + 2))
        self._words = WaveletMatrix(before)
        self._stored = (order % SAMPLED == 0) | (before == STOP)
        self._number = np.cumsum(self._stored) - 1
        self._positions = order[self._stored]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length (a row each), the range of suffixes that begin with each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self._rows, np.int64)
        for word in phrases.T[::-1]:
            known = np.minimum(word, len(self._first) - 2)
            low, high = (self._first[known] + self._words.rank(known, x) for x in (low, high))
            high = np.where(known == word, high, low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position in the text of each suffix."""
        rows, steps, found = rows.copy(), np.zeros_like(rows), np.zeros_like(rows)
        going = np.arange(len(rows))
        while len(going):
            here = rows[going]
            done = self._stored[here]
            found[going[done]] = self._positions[self._number[here[done]]] + steps[going[done]]
            going, here = going[~done], here[~done]
            word = self._words.at(here)
            rows[going] = self._first[word] + self._words.rank(word, here)
            steps[going] += 1
        return found
