"""Finding and removing passages of benchmark items in documents.

A benchmark item gives phrases of ten consecutive words; a shorter item is one phrase.  Words
are runs of ASCII letters, digits and non-ASCII characters, and A-Z counts as a-z.

Each task indexes its share of the documents (``phrase_index``) and looks up all phrases there.
A stretch of text can only hold a phrase if all its words occur in benchmark items, so words
that do not cut the text into pieces, and pieces shorter than the shortest phrase are left out
of the index.  The items are read in parts of bounded size, each of which every task can hold.

NULL texts have no words; items without words have no phrases.  An item with a NULL id has the
id "null".
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.cutting import cut_words
from pacekit.llm.phrase_index import PhraseIndex
from pacekit.llm.steps import read_table, store

PHRASE_WORDS = 10
#: Text of benchmark items that one pass over the documents looks for.
PART_BYTES = 8_000_000


def _word_hashes(column: pa.Array):
    for first, end, data, offsets in A.text_slices(column):
        data = A.LOWER[data]
        starts, stops, words = A.word_bounds(data, offsets, A.LETTERS_AND_DIGITS)
        yield first, end, A.word_hashes(data, starts, stops), words


class Phrases:
    """All different phrases of a list of items, by length, over one numbered vocabulary."""

    def __init__(self, items: list[tuple[str, str | None]], length: int):
        found: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        self.items = np.array([i for i, _ in items], dtype=object)
        for first, _, hashes, words in _word_hashes(pa.array([t for _, t in items], pa.string())):
            for i in range(len(words) - 1):
                own = hashes[words[i] : words[i + 1]]
                if len(own):
                    size = min(length, len(own))
                    found.setdefault(size, []).append(np.lib.stride_tricks.sliding_window_view(own, size))
                    owners.setdefault(size, []).append(np.full(len(own) - size + 1, first + i))
        self.words = np.unique(np.concatenate([x.ravel() for v in found.values() for x in v])) if found else np.zeros(0, np.uint64)
        self.by_length = []  # (phrases as word numbers, their items, where each phrase's items begin)
        for size, parts in sorted(found.items()):
            phrases, which = np.unique(np.searchsorted(self.words, np.concatenate(parts)) + 1, axis=0, return_inverse=True)
            pairs = np.unique(np.stack((which.ravel(), np.concatenate(owners[size]))), axis=1)
            self.by_length.append((phrases, pairs[1], np.searchsorted(pairs[0], np.arange(len(phrases) + 1))))
        self.shortest = min(found, default=0)


def _pieces(hashes: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of known words begin and end that are long enough for a phrase."""
    place = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    known = np.concatenate(([False], phrases.words[place] == hashes, [False]))
    first = np.zeros(len(hashes) + 1, dtype=bool)
    first[offsets] = True
    begins = np.flatnonzero(known[1:] & (~known[:-1] | first))
    ends = np.flatnonzero(known[:-1] & (~known[1:] | first))
    long = ends - begins >= phrases.shortest
    return begins[long], ends[long]


def _search(phrases: Phrases):
    def search(batches):
        for batch in batches:
            column = batch.column("text")
            n_words = np.zeros(len(column), np.int64)
            text, docs, places = [], [], []  # of each indexed word, and of the stop after each piece
            for first, end, hashes, offsets in _word_hashes(column):
                n_words[first:end] = np.diff(offsets)
                if not len(phrases.words) or not len(hashes):
                    continue
                begins, ends = _pieces(hashes, offsets, phrases)
                if not len(begins):
                    continue
                at = A.ranges(begins, ends - begins + 1)
                stop = np.cumsum(ends - begins + 1) - 1
                words = np.searchsorted(phrases.words, hashes[np.minimum(at, len(hashes) - 1)]) + 1
                words[stop] = 0
                doc = np.repeat(np.searchsorted(offsets, begins, side="right") - 1, ends - begins + 1)
                text.append(words), docs.append(first + doc), places.append(at - offsets[doc])
            spans: list[tuple] = [(np.zeros(0, np.int64),) * 3]
            owned: set[tuple[int, int]] = set()
            if text:
                docs, places = np.concatenate(docs), np.concatenate(places)
                index = PhraseIndex(np.concatenate(text))
                for rows, items, begins in phrases.by_length:
                    low, high = index.search(rows)
                    at = index.locate(A.ranges(low, high - low))
                    which = np.repeat(np.arange(len(rows)), high - low)
                    spans.append((docs[at], places[at], places[at] + rows.shape[1]))
                    pairs = np.unique(np.stack((docs[at], which)), axis=1)
                    for doc, phrase in pairs.T.tolist():
                        owned.update((doc, item) for item in items[begins[phrase] : begins[phrase + 1]].tolist())
            yield _rows(batch.column("doc_id"), n_words, *map(np.concatenate, zip(*spans)), owned, phrases)

    return search


def _rows(ids, n_words, docs, starts, ends, owned, phrases) -> pa.RecordBatch:
    spans: list[tuple] = [([], [])] * len(ids)
    order = np.argsort(docs, kind="stable")
    docs, starts, ends = docs[order], starts[order], ends[order]
    hit = np.unique(docs)
    for doc, i, j in zip(hit.tolist(), np.searchsorted(docs, hit), np.searchsorted(docs, hit, side="right")):
        spans[doc] = A.merge_spans(starts[i:j], ends[i:j])
    items: list[list[str]] = [[] for _ in range(len(ids))]
    for doc, item in owned:
        items[doc].append(phrases.items[item])
    lists = lambda k: pa.array([x[k] for x in spans], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_words), lists(0), lists(1), pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "starts", "ends", "items"]
    )


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, starts, ends, items) for every row (doc_id, text) of ``docs``.

    starts and ends are the spans of words, counted from 0, that phrases cover; with several
    parts of the benchmark they can overlap.  items are the ids of the items found.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // PART_BYTES) + 1
    found, texts, key = None, docs.select("doc_id", "text"), "long"
    if parts > 1:  # a key for each row, by which what the parts find in it comes together
        keyed = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id")
        texts, key = store(docs.select(keyed, "text"), "benchmark_rows"), "struct<row:long,doc_id:long>"
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        spans = texts.mapInArrow(
            _search(Phrases([tuple(r) for r in rows], length)),
            f"doc_id {key}, n_words long, starts array<long>, ends array<long>, items array<string>",
        )
        found = spans if found is None else found.union(spans)
    if parts == 1:
        return found
    joined = lambda c: F.flatten(F.collect_list(c)).alias(c)
    rows = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), joined("starts"), joined("ends"), joined("items"))
    return rows.withColumn("doc_id", F.col("doc_id.doc_id"))


def words_covered(starts: str, ends: str):
    """How many words lie in at least one of the spans in two list columns."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    step = lambda s, x: F.struct(
        F.greatest(s["upto"], x[ends]).alias("upto"), (s["n"] + F.greatest(F.lit(0), x[ends] - F.greatest(s["upto"], x[starts]))).alias("n")
    )
    return F.aggregate(F.array_sort(F.arrays_zip(starts, ends)), start, step)["n"]


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` without the words that benchmark phrases cover, plus n_words and n_removed."""
    spans = benchmark_spans(docs, benchmark, length).where("size(starts) > 0 AND doc_id IS NOT NULL")
    together = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends")]  # of rows that share a doc_id
    return cut_words(docs, store(spans.groupBy("doc_id").agg(*together), "benchmark_spans"), A.LETTERS_AND_DIGITS)


def benchmark_leaks_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words benchmark items cover, and a digest of these items."""
    found = benchmark_spans(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    n_hit = words_covered("starts", "ends")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
