"""Near-duplicate documents by SimHash fingerprints, compared on bit planes.

A fingerprint has 64 bits, each set if more than half of the XXH64 hashes of the text's three-word
shingles (repeats included) have it set.  Documents whose fingerprints differ in at most three bits
are linked, and components of links are groups, known by their smallest doc_id.

1. Documents with equal fingerprints are one class.
2. A fingerprint is cut into five chunks.  Three differing bits leave at least two chunks as they
   are, so two fingerprints within the radius meet in at least one of the ten buckets that each one
   gets, one for every choice of two chunks (24 to 26 bits).
3. Each bucket is compared with bit-sliced counters (``bit_planes``).  A task puts out links that
   span its components, fewer than it has classes, instead of all pairs it found.  A bucket above
   BUCKET_ROWS classes is cut into parts, and every two parts meet in a task.

Words end at blanks; A-Z counts as a-z.  A text with fewer than three words is one shingle; a NULL
text or one without words has the fingerprint zero and is linked like any other.  Every row is a
document of its own, repeated rows and doc_ids included.  Rows with a NULL doc_id get a fingerprint
and a NULL component, and link nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.bit_planes import join_labels, near_pairs
from pacekit.llm.components import connected_components
from pacekit.llm.steps import read_table, store, whole_groups

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
#: Widths of the chunks of a fingerprint; two of them are left alone by any three differing bits.
CHUNK_BITS = (13, 13, 13, 13, 12)
#: Classes of one bucket that a task compares at once; two parts of a larger bucket meet in a task.
BUCKET_ROWS = 1 << 14
#: Hashes whose bits are counted at once.
_HASHES = 1 << 15


def bucket_masks(chunk_bits=CHUNK_BITS, radius: int = RADIUS) -> list[int]:
    """For every choice of chunks that ``radius`` errors can leave alone, the bits in them (signed)."""
    ends = np.cumsum(chunk_bits)
    chunks = [((1 << int(width)) - 1) << int(end - width) for width, end in zip(chunk_bits, ends)]
    masks = [sum(kept) for kept in combinations(chunks, len(chunks) - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _single_blanks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """The words of ``data`` with one space after each, and where they start and end there."""
    size = ends - starts
    end = np.cumsum(size + 1) - 1
    out = np.full(int(size.sum()) + len(size), 0x20, dtype=np.uint8)
    out[A.ranges(end - size, size)] = data[A.ranges(starts, size)]
    return out, end - size, end


def fingerprints(column: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of every text."""
    out = np.zeros(len(column), dtype=np.uint64)
    for first, end, data, offsets in A.text_slices(column, 1 << 20):
        data = A.LOWER[data]
        starts, stops, words = A.word_bounds(data, offsets, A.BLANK_SEPARATED)
        data, starts, stops = _single_blanks(data, starts, stops)
        n_words = np.diff(words)
        n = np.where(n_words >= shingle, n_words - shingle + 1, np.minimum(n_words, 1))
        from_word = A.ranges(words[:-1], n)
        last_word = from_word + np.repeat(np.minimum(n_words, shingle), n) - 1
        view, digest = memoryview(data), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(starts[from_word].tolist(), stops[last_word].tolist())), np.uint64, len(from_word))
        out[first:end] = _majority(hashes, n)
    return out


def _majority(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each run of n hashes, the bits that are set in more than half of them."""
    set_in = np.zeros((len(n), 64), dtype=np.int64)
    text = np.repeat(np.arange(len(n)), n)
    for i in range(0, len(hashes), _HASHES):
        bits = np.unpackbits(hashes[i : i + _HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = text[i : i + _HASHES]
        new = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        set_in[own[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int32)
    return np.packbits(2 * set_in > n[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _with_fingerprints(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), A.as_longs(fingerprints(batch.column("text")))], ["doc_id", "bits"])


def _bucket_links(radius: int):
    """Links (a, b) between fingerprints that join, over all buckets of a task, what is within the radius."""

    def links(batches):
        found = []
        for table in whole_groups(batches, "bucket"):
            buckets, ids = (table.column(c).to_numpy() for c in ("bucket", "bits"))
            classes, row_class = np.unique(ids, return_inverse=True)
            labels = np.arange(len(classes))
            for i, j in near_pairs(ids.view(np.uint64), np.searchsorted(buckets, buckets, side="right"), radius):
                labels = join_labels(labels, row_class[i], row_class[j])
            joined = np.flatnonzero(labels != np.arange(len(classes)))
            found.append((classes[joined], classes[labels[joined]]))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            classes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
            labels = join_labels(np.arange(len(classes)), ends[: len(a)], ends[len(a) :])
            joined = np.flatnonzero(labels != np.arange(len(classes)))
            yield pa.RecordBatch.from_arrays([pa.array(classes[joined]), pa.array(classes[labels[joined]])], ["a", "b"])

    return links


def fingerprint_links(different: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that join all fingerprints (column bits, each once) within the radius."""
    masks = [F.struct(F.lit(k).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(bucket_masks(radius=radius))]
    entries = different.select("bits", F.inline(F.array(*masks)))
    shared = entries.groupBy("table", "key").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / bucket_rows))
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    # the parts of a large bucket meet two by two; a bucket of one part is compared by itself
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.array("own")))
    return (
        entries.join(shared, ["table", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select(F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "bits")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(radius), "a long, b long")
        .distinct()
    )


def simhash_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row (doc_id, text) of ``docs``.

    component_id is the smallest doc_id that links lead to, itself included.
    """
    signed = store(docs.select("doc_id", "text").mapInArrow(_with_fingerprints, "doc_id long, bits long"), "simhash_fingerprints")
    classes = store(signed.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash_classes")
    joined = classes.join(connected_components(fingerprint_links(classes)), F.col("bits") == F.col("node"), "left")
    joined = store(joined.select("bits", "first", F.coalesce("component", "bits").alias("component")), "simhash_components")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(smallest, "component").select("bits", "component_id")
    return signed.join(groups, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def simhash_groups_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and its group of near copies."""
    return simhash_groups(read_table(spark, folder, "documents"))
