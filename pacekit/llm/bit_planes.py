"""Hamming distances between many 64-bit fingerprints at once, on vertical bit planes.

Plane p holds bit p of every fingerprint, 64 fingerprints to a machine word.  One exclusive-or of
a plane's word with a fingerprint's own bit then tells for 64 others whether they differ there,
and a carry-save counter (one word for each binary digit of the count) adds this to 64 distances
in a few instructions.  A word whose 64 distances have all passed the radius is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pacekit.llm.text_arrays import ranges

_ALL = ~np.uint64(0)
#: Words with the lowest 0 to 64 bits set.
_LOWEST = np.concatenate(((np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1), [_ALL]))
#: Pairs of a fingerprint and a word of 64 others that are worked on at once.
_CELLS = 1 << 14
#: Planes between two looks for words to abandon.
_PLANES_AT_ONCE = 8


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """(64, words) array: bit k of word w in row p is bit p of fingerprint 64 w + k."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, dtype=np.uint64)
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_pairs(fingerprints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays (i, j) of all pairs i < j < ends[i] that differ in at most ``radius`` bits.

    ``ends`` does not fall; rows of one group have the group's end.
    """
    planes = bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first = (rows + 1) // 64
    count = (ends[rows] - 1) // 64 - first + 1
    cells = np.concatenate(([0], np.cumsum(count)))
    begin = 0
    while begin < len(rows):
        end = max(begin + 1, int(np.searchsorted(cells, cells[begin] + _CELLS, side="right")) - 1)
        part = slice(begin, end)
        yield from _near_cells(fingerprints, planes, ends, np.repeat(rows[part], count[part]), ranges(first[part], count[part]), radius)
        begin = end


def _near_cells(fingerprints, planes, ends, row, word, radius):
    inside = _LOWEST[np.clip(ends[row] - 64 * word, 0, 64)] & ~_LOWEST[np.clip(row + 1 - 64 * word, 0, 64)]
    over = ~inside  # lanes beyond the radius, or outside the row's group
    digits = max(1, int(radius).bit_length())
    spare = (1 << digits) - 1 - radius  # counting starts here, so that one more than the radius overflows
    counter = [np.full(len(row), _ALL if spare >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
    own = fingerprints[row]
    for plane in range(64):
        carry = planes[plane][word] ^ (np.uint64(0) - (own >> np.uint64(plane) & np.uint64(1)))
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        over |= carry
        if plane % _PLANES_AT_ONCE == _PLANES_AT_ONCE - 1:
            alive = np.flatnonzero(over != _ALL)
            if len(alive) < len(over):
                row, word, own, over = row[alive], word[alive], own[alive], over[alive]
                counter = [c[alive] for c in counter]
            if not len(row):
                return
    cell, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    yield row[cell], 64 * word[cell] + lane


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each row's smallest known relative) after the links (a, b) have joined theirs."""
    while True:
        low, high = labels[a], labels[b]
        apart = low != high
        if not apart.any():
            return labels
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(labels, np.maximum(low, high), np.minimum(low, high))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
