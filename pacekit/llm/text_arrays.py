"""Words and hashes of whole text columns, as NumPy arrays.

An Arrow string column is one run of UTF-8 bytes with the offset at which each text starts.
The functions here find the words of all texts in such a run at once and hash words, or windows
of consecutive words or bytes, from running sums, so the cost per byte does not depend on how
long a window is.  NULL texts count as empty.  All hashes are 64 bits wide and equal on every
machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so that the arrays stay in the processor's
#: cache; a longer text is a slice of its own.
SLICE_BYTES = 1 << 15

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive ranges."""
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Bytes of words that end at blanks: everything but space, tab, line feed, VT, FF and CR.
BLANK_SEPARATED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_SAME = np.arange(256, dtype=np.uint8)
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.where(byte_class((0x41, 0x5A)), _SAME + 32, _SAME).astype(np.uint8)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n - 1."""
    size = 1 << max(20, (n - 1).bit_length())
    up, down = _powers(size)
    return up[:n], down[:n]


class RunningHash:
    """Hashes of any span of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        up, self._down = powers(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` codes from each position at which so many are left."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return scramble((self._sums[width:] - self._sums[:n]) * self._down[:n])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its n + 1 offsets into them."""
    if column.null_count:
        column = column.fill_null(pa.scalar(b"").cast(column.type))
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, dtype=np.uint8) if data is None else np.frombuffer(data, dtype=np.uint8)
    return data, offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, bytes, offsets from 0) of slices of about ``limit`` bytes."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 offsets of each text's words in that list."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    first = np.zeros(len(data) + 1, dtype=bool)  # where a text starts, a word cannot go on
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunningHash(byte_codes(data)).spans(starts, ends)


def owner(offsets: np.ndarray) -> np.ndarray:
    """For every element of a list cut at ``offsets``, the number of its piece."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def window_fits(offsets: np.ndarray, width: int) -> np.ndarray:
    """For every position with ``width`` elements left overall, whether they lie in one text."""
    n = int(offsets[-1])
    if n < width:
        return np.zeros(0, dtype=bool)
    last = np.repeat(offsets[1:], np.diff(offsets))[: n - width + 1]
    return np.arange(n - width + 1) + width <= last


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every window of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each length, one range after the other."""
    total = np.cumsum(lengths)
    if not len(total):
        return np.zeros(0, dtype=np.int64)
    return np.arange(total[-1]) + np.repeat(starts - total + lengths, lengths)


def binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose values, ``lengths`` bytes each, lie one after the other in data."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as disjoint spans that do not touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
    return starts[new], ends[np.concatenate((new[1:], [len(ends)])) - 1]


def as_longs(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` and each one's rank from 1; equal keys have equal ranks."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), dtype=np.uint64)
    rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
    return order, rank
