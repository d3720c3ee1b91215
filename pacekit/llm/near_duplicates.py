"""Near-duplicate documents, found by a multi-index join of MinHash signatures.

Two documents are linked if the sets of their five-word shingles have a Jaccard similarity of
0.75 or more.  Components of links are groups of copies, known by their smallest doc_id.

1. Each set gets a signature of 60 16-bit symbols, of which two sets share about as large a part
   as they share shingles.  Documents with equal sets are one class from here on.
2. Signatures are cut into 12 chunks of 5 symbols.  Two signatures that differ in fewer than 24
   symbols have, by the pigeonhole principle, a chunk with at most one difference; each chunk is
   therefore indexed five times, each time without one of its symbols.  Sets at a similarity of
   0.75 meet in at least one index entry with a probability above 0.99999.
3. In each entry every class is held against the smallest one only.  What is alike is confirmed on
   the full sets.  Entries whose classes are then in one component need no more comparisons.
4. The others are compared in blocks, to which classes bring their full sets.  Where signatures of
   two components look alike, in the first entry that they share, their sets are compared at once,
   and what they link is one component from there on.  So a block puts out fewer links than it has
   classes, however many pairs of a large family look alike.

Words end at blanks; A-Z counts as a-z.  A text with fewer than five words is one shingle.  NULL
texts and texts without words are linked with nothing, and so are rows with a NULL doc_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.bit_planes import join_labels
from pacekit.llm.components import connected_components
from pacekit.llm.steps import read_table, store, whole_groups

SHINGLE_WORDS = 5
PERCENT_ALIKE = 75
CHUNKS, CHUNK_SYMBOLS = 12, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Sets that are alike share 45 symbols on average; fewer than this has a chance of 1 in 100,000.
LEAST_SHARED = 30
#: Classes of one index entry that are compared with each other at once.
BLOCK_ROWS = 4_000

_FACTORS = A.scramble(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, shingle: int = SHINGLE_WORDS):
    """(first text, hashes, offsets) for slices of texts: each text's different shingles, sorted."""
    for first, end, data, offsets in A.text_slices(column):
        data = A.LOWER[data]
        starts, stops, words = A.word_bounds(data, offsets, A.BLANK_SEPARATED)
        running = A.RunningHash(A.word_hashes(data, starts, stops))
        windows = running.windows(shingle)[A.window_fits(words, shingle)]
        n_words = np.diff(words)
        counts = np.where(n_words >= shingle, n_words - shingle + 1, 0)
        short = np.flatnonzero((n_words > 0) & (n_words < shingle))
        hashes = np.concatenate((windows, running.spans(words[short], words[short + 1])))
        text = np.concatenate((np.repeat(np.arange(end - first), counts), short))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: len(hashes)]
        yield first, hashes[new], np.searchsorted(text[new], np.arange(end - first + 1))


def _signatures(batches):
    for batch in batches:
        column = batch.column("text")
        sizes, keys = np.zeros(len(column), np.int64), np.zeros(len(column), np.uint64)
        symbols = np.zeros((len(column), SYMBOLS), np.uint16)
        for first, hashes, offsets in shingle_sets(column):
            n = np.diff(offsets)
            some = np.flatnonzero(n)
            sizes[first : first + len(n)] = n
            if not len(some):
                continue
            begin = offsets[some]
            keys[first + some] = np.add.reduceat(A.scramble(hashes), begin)
            for k, factor in enumerate(_FACTORS):
                symbols[first + some, k] = np.minimum.reduceat(hashes * factor, begin) >> np.uint64(20)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), A.as_longs(keys), A.binary_column(symbols.view(np.uint8).ravel(), np.full(len(column), 2 * SYMBOLS))],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _index_entries(batches):
    """(entry, part, class_id): every chunk of a signature five times, without one symbol each.

    part numbers the chunk and the symbol left out.
    """
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("class_id").to_numpy()
        symbols = _symbols(batch.column("signature")).reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
        for left_out in range(CHUNK_SYMBOLS):
            rest = np.delete(symbols, left_out, axis=2)
            entry = sum(rest[:, :, i] << np.uint64(16 * i) for i in range(CHUNK_SYMBOLS - 1))
            entry = A.scramble(entry ^ A.scramble(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(left_out + 1)))
            part = np.tile(np.arange(CHUNKS, dtype=np.int32) * CHUNK_SYMBOLS + left_out, len(ids))
            yield pa.RecordBatch.from_arrays(
                [A.as_longs(entry.ravel()), pa.array(part, pa.int32()), pa.array(np.repeat(ids, CHUNKS))], ["entry", "part", "class_id"]
            )


def _first_meeting(same: np.ndarray) -> np.ndarray:
    """The first part in which two signatures meet, given which of their symbols are the same."""
    same = same.reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    chunk = (same.sum(axis=2) >= CHUNK_SYMBOLS - 1).argmax(axis=1)
    return chunk * CHUNK_SYMBOLS + same[np.arange(len(same)), chunk].argmin(axis=1)


def _symbols(column: pa.Array) -> np.ndarray:
    data, offsets = A.text_buffers(column)
    return data[offsets[0] : offsets[-1]].view(np.uint16).reshape(-1, SYMBOLS)


def _alike_signatures(batches):
    for batch in batches:
        if len(batch):
            shared = (_symbols(batch.column("signature_a")) == _symbols(batch.column("signature_b"))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(shared >= LEAST_SHARED))


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, given as their different hashes, share enough of their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(percent: int):
    """Keep the pairs whose full sets are alike."""

    def confirm(batches):
        for batch in batches:
            sets = []
            for name in ("text_a", "text_b"):
                sets.append([h[o[i] : o[i + 1]] for _, h, o in shingle_sets(batch.column(name)) for i in range(len(o) - 1)])
            keep = [_alike(a, b, percent) for a, b in zip(*sets)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are alike, compared on the texts of their first documents."""
    a = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm(PERCENT_ALIKE), "a long, b long")


def _class_sets(batches):
    """(class_id, hashes): the full shingle set of each text, eight bytes a shingle."""
    for batch in batches:
        for first, hashes, offsets in shingle_sets(batch.column("text")):
            ids = batch.column("class_id")[first : first + len(offsets) - 1]
            yield pa.RecordBatch.from_arrays([ids, A.binary_column(hashes.view(np.uint8), 8 * np.diff(offsets))], ["class_id", "hashes"])


def _links_between_components(percent: int):
    """Links (a, b) that join components of a block, each of which they join once."""

    def links(batches):
        for table in whole_groups(batches, "block"):
            blocks, part, ids, side = (table.column(c).to_numpy() for c in ("block", "part", "class_id", "side"))
            known, component = np.unique(table.column("component").to_numpy(), return_inverse=True)
            labels = np.arange(len(known))
            symbols = _symbols(table.column("signature").combine_chunks())
            hashes, bounds = A.text_buffers(table.column("hashes").combine_chunks())
            hashes, bounds = hashes[bounds[0] : bounds[-1]].view(np.uint64), (bounds - bounds[0]) // 8
            ends = np.searchsorted(blocks, blocks, side="right")
            found = []
            i = 0
            while i < len(ids):  # rows i..j-1 against what follows them, about a hundred thousand pairs at once
                j = max(i + 1, int(np.searchsorted(np.cumsum(ends[i:] - np.arange(i, len(ids))), 100_000)) + i)
                j = min(j, len(ids))
                count = ends[i:j] - np.arange(i, j) - 1
                a, b = np.repeat(np.arange(i, j), count), A.ranges(np.arange(i, j) + 1, count)
                new = (labels[component[a]] != labels[component[b]]) & ((side[a] != side[b]) | (side[a] == 2))
                a, b = a[new], b[new]
                same = symbols[a] == symbols[b]
                shared = same.sum(axis=1)
                wanted = (shared >= LEAST_SHARED) & (_first_meeting(same) == part[a])
                most_alike_first = np.argsort(-shared[wanted], kind="stable")
                for x, y in zip(a[wanted][most_alike_first].tolist(), b[wanted][most_alike_first].tolist()):
                    apart = labels[component[x]] != labels[component[y]]
                    if apart and _alike(hashes[bounds[x] : bounds[x + 1]], hashes[bounds[y] : bounds[y + 1]], percent):
                        labels = join_labels(labels, component[[x]], component[[y]])
                        found.append((ids[x], ids[y]))
                i = j
            a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links


def _rest_of_entries(entries: DataFrame, classes: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that still meet in an index entry."""
    labelled = entries.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )
    mixed = labelled.groupBy("entry").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("n > 2 AND low < high").select("entry", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    # a large entry is cut into blocks, and every two of them meet once
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = store(
        labelled.join(mixed, "entry")
        .select("*", own.alias("own"))
        .select("*", other)
        .select(
            F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "part", "class_id", "component",
            F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
        ),
        "near_blocks",
    )
    wanted = classes.join(rows.select("class_id").distinct(), "class_id", "left_semi").select("class_id", "signature")
    sets = texts.withColumnRenamed("doc_id", "class_id").join(wanted.select("class_id"), "class_id", "left_semi").mapInArrow(_class_sets, "class_id long, hashes binary")
    sets = store(wanted.join(sets.groupBy("class_id").agg(F.any_value("hashes").alias("hashes")), "class_id"), "near_sets")
    return (
        rows.join(sets, "class_id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_links_between_components(PERCENT_ALIKE), "a long, b long")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row (doc_id, text) of ``docs``.

    component_id is the smallest doc_id that links lead to, itself included; kept marks it.
    """
    texts = docs.select("doc_id", "text")
    signed = store(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key long, signature binary"), "near_signatures")
    classes = store(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("class_id"), F.any_value("signature").alias("signature")),
        "near_classes",
    )
    entries = classes.select("class_id", "signature").mapInArrow(_index_entries, "entry long, part int, class_id long")
    shared = entries.groupBy("entry").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last")).where("first < last")
    entries = store(entries.join(shared, "entry").select("entry", "part", "class_id", "first"), "near_entries")

    stars = entries.where("class_id > first").select(F.col("class_id").alias("a"), F.col("first").alias("b")).distinct()
    signature = lambda c: classes.select(F.col("class_id").alias(c), F.col("signature").alias(f"signature_{c}"))
    alike = stars.join(signature("a"), "a").join(signature("b"), "b").select("a", "b", "signature_a", "signature_b")
    links = store(_confirmed(alike.mapInArrow(_alike_signatures, "a long, b long"), texts), "near_links")
    components = connected_components(links)

    components = connected_components(links.union(_rest_of_entries(entries.drop("first"), classes, components, texts)))

    groups = classes.select("set_key", "n_shingles", "class_id").join(components, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.col("n_shingles").alias("_n"), F.coalesce("component", "class_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.drop("signature")
        .withColumnRenamed("set_key", "_key")
        .join(groups, (F.col("_key") == F.col("set_key")) & (F.col("n_shingles") == F.col("_n")), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def near_duplicates_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near copies and whether it is the one that stays."""
    return near_duplicates(read_table(spark, folder, "documents"))
