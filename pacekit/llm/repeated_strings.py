"""Removing byte strings that stand more than once in a corpus, found with suffix arrays.

Every byte that lies in a string of ``length`` bytes which also starts anywhere else (in another
document or the same one) is removed, at all of its places.  Documents are searched as UTF-8.

``passages.repeated_texts`` finds the stretches of text that can hold such strings and deals
them to shards.  Each shard sorts the suffixes of its stretches, takes the common prefix lengths
of neighbours, and scans these with a stack.  That visits the tree of common-prefix intervals;
an interval whose suffixes have different bytes on their left is a maximal repeat, reported with
all its occurrences.  Intervals with one and the same byte on the left are parts of longer
repeats, which the scan reports by themselves.

NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.cutting import list_values
from pacekit.llm.passages import PassageUnits, repeated_texts, spans_by_document
from pacekit.llm.steps import read_table, store

REPEAT_BYTES = 200
#: Bytes of text that are sorted at once.
SHARD_BYTES = 1_000_000


def enhanced_suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the suffixes there, and each one's common prefix with the next.

    Prefixes are compared to ``depth`` bytes at least; each round doubles the bytes that ranks
    stand for, and sorts only the suffixes that still share their rank with others.
    """
    padded = np.concatenate((text, np.zeros(8, dtype=np.uint8)))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)]
    keys = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys)
    keys, slots = keys[order], np.arange(len(text))  # slots: places in the order that are not settled
    rank = np.zeros(len(text) + 1, dtype=np.uint32)  # equal suffixes: the first of their slots, from 1; the end of the text: 0
    levels, size = [], 8
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        first = np.flatnonzero(new)
        rank[order[slots]] = np.repeat(slots[first[:-1]] + 1, np.diff(first))
        levels.append((size, rank.copy()))
        slots = slots[~(new[:-1] & new[1:])]
        if size >= depth or not len(slots):
            break
        tied = order[slots]
        keys = (rank[tied].astype(np.uint64) << np.uint64(32)) | rank[np.minimum(tied + size, len(text))]
        by = np.argsort(keys)
        keys, order[slots] = keys[by], tied[by]
        size *= 2
    chosen = np.zeros(len(text), dtype=bool)
    chosen[starts] = True
    order = order[chosen[order]]
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), dtype=np.int64)
    for size, rank in reversed(levels):
        same = np.flatnonzero((a < len(text)) & (b < len(text)))
        same = same[rank[a[same]] == rank[b[same]]]
        for x in (a, b, common):
            x[same] += size
    going = np.arange(len(a))
    for _ in range(7):
        going = going[(a[going] < len(text)) & (b[going] < len(text))]
        going = going[text[a[going]] == text[b[going]]]
        for x in (a, b, common):
            x[going] += 1
    return order, common


def maximal_repeats(common: np.ndarray, left: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last): suffixes first..last share ``length`` bytes and extend neither way.

    common: shared bytes of neighbouring suffixes; left: the byte before each suffix, or a
    number of its own where there is none.  Stretches of suffixes that share ``least`` bytes and
    have one byte on the left throughout hold no maximal repeat and are passed over.
    """
    if not len(common):
        return
    differs = np.flatnonzero(left[1:] != left[:-1]) + 1
    following = np.searchsorted(differs, np.arange(len(left)), side="right")
    next_other = np.append(differs, len(left) + 1)[following]  # first later suffix with another left byte
    long = np.concatenate(([False], common >= least, [False]))
    firsts, lasts = np.flatnonzero(~long[:-1] & long[1:]), np.flatnonzero(long[:-1] & ~long[1:])
    diverse = next_other[firsts] <= lasts
    for first, last in zip(firsts[diverse].tolist(), lasts[diverse].tolist()):
        stack: list[tuple[int, int]] = []  # (shared bytes, first suffix) of the open intervals
        for i, shared in enumerate([*common[first:last].tolist(), 0], first):
            begin = i
            while stack and stack[-1][0] > shared:
                length, begin = stack.pop()
                if next_other[begin] <= i:
                    yield length, begin, i
            if shared and (not stack or stack[-1][0] < shared):
                stack.append((shared, begin))


def longest_repeats(common: np.ndarray, left: np.ndarray, least: int) -> np.ndarray:
    """For each suffix, the length of the longest maximal repeat that it begins with (0: none).

    A repeat comes after all longer ones among its suffixes, so it fills only the gaps between
    them, and a run of one character takes no longer than other text.
    """
    reach = np.zeros(len(left), dtype=np.int64)
    filled: list[tuple[int, int]] = []  # disjoint ranges of suffixes, in order
    for shared, first, last in maximal_repeats(common, left, least):
        end = last + 1
        while filled and filled[-1][0] >= first:
            begin, after = filled.pop()
            reach[after:end] = shared
            end = begin
        reach[first:end] = shared
        filled.append((first, last + 1))
    return reach


def _find(length: int):
    def find(table: pa.Table) -> pa.Table:
        column = table.column("units").combine_chunks()
        data, offsets = A.text_buffers(column)
        sizes = np.diff(offsets)
        begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        text = np.full(sizes.sum() + len(sizes), 0xFF, dtype=np.uint8)  # a stop that is never a byte of UTF-8
        text[A.ranges(begins, sizes)] = data[offsets[0] : offsets[-1]]
        starts = A.ranges(begins, sizes - length + 1)
        order, common = enhanced_suffix_array(text, starts, int(sizes.max()))
        piece = np.searchsorted(begins, order, side="right") - 1
        rest = (begins + sizes)[piece] - order
        common = np.minimum(common, np.minimum(rest[:-1], rest[1:]))
        left = np.where(order == begins[piece], 256 + piece, text[order - 1])
        reach = longest_repeats(common, left, length)
        several = table.column("places").to_numpy() > 1
        found = np.flatnonzero(reach)
        spans = np.concatenate((order[found], begins[several])), np.concatenate((order[found] + reach[found], (begins + sizes)[several]))
        a, b = A.merge_spans(*spans)
        piece = np.searchsorted(begins, a, side="right") - 1
        return pa.table({
            "segment": table.column("segment").to_numpy()[piece],
            "from_unit": (a - begins[piece]).astype(np.int32),
            "to_unit": (b - begins[piece]).astype(np.int32),
        })

    return find


def repeated_string_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """(doc_id, starts, ends): byte spans of each text that stand somewhere else as well."""
    units = PassageUnits("bytes", length, anchor=max(1, length // 4))
    places, shards = repeated_texts(docs, units, False, SHARD_BYTES, "string")
    found = shards.groupBy("shard").applyInArrow(_find(length), "segment long, from_unit int, to_unit int")
    spans = places.join(found, "segment").selectExpr(
        "doc_id", "start + from_unit AS from_unit", "start + to_unit AS to_unit"
    )
    return store(spans_by_document(spans), "string_spans")


def _cut(batches):
    for batch in batches:
        data, offsets = A.text_buffers(batch.column("text"))
        starts, bounds = list_values(batch.column("starts"))
        ends, _ = list_values(batch.column("ends"))
        kept, counts = [], np.zeros((3, len(offsets) - 1), dtype=np.int64)
        for i in range(len(offsets) - 1):
            text = data[offsets[i] : offsets[i + 1]].tobytes()
            a, b = A.merge_spans(starts[bounds[i] : bounds[i + 1]], ends[bounds[i] : bounds[i + 1]])
            counts[:, i] = len(text), (b - a).sum(), len(a)
            kept.append(b"".join([text[x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(text)])]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *map(pa.array, counts)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs``.

    kept holds bytes, because a repeat can begin or end inside a character.
    """
    spans = repeated_string_spans(docs, length).withColumnRenamed("doc_id", "_doc")
    rows = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    return rows.mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_strings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it stands elsewhere too, and a digest of the bytes that remain."""
    cut = remove_repeated_strings(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
