"""Finding where passages that stand more than once in a corpus can be, without comparing texts.

A passage here is a fixed number of consecutive units (words or bytes).  Comparing every
passage of a corpus with every other would ship many times the corpus through the cluster.
Instead each passage is represented by an *anchor*: of the shorter runs inside it, the one with
the smallest hash.  Equal passages have equal anchors, and neighbouring passages mostly share
theirs, so only a few anchors per hundred units have to meet.

``repeated_segments`` keeps the stretches of text whose anchor occurs more than once.  Every
passage that occurs twice lies whole in such a stretch, in one with the same ``cell`` at each of
its occurrences; so whatever looks for exact repeats can work cell by cell.  Equal stretches are
sent on once, with the range of documents they stand in, so a group of copies weighs as much as
one text.

An anchor with many different surroundings (a phrase of log lines or templates) makes a large
cell.  ``repeated_texts`` deals the passages of every cell above the size of a shard to smaller
ones: the anchor of each passage is widened inside the passage, towards the side with more room,
until its cell is small enough or the anchor is the whole passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.cutting import list_values
from pacekit.llm.steps import store


@dataclass(frozen=True)
class PassageUnits:
    """What passages consist of and how they are found.

    unit: "words" (ended by blanks, unchanged) or "bytes" of the UTF-8 text.
    length: units of a passage.  anchor: units of the runs that anchors are chosen from.
    """

    unit: str
    length: int
    anchor: int

    @property
    def width(self) -> int:
        """Bytes that one unit takes in a stored segment."""
        return 8 if self.unit == "words" else 1

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """64-bit codes of all units, each text's offsets among them, and the units as stored."""
        if self.unit == "bytes":
            return A.byte_codes(data), offsets, data
        starts, ends, words = A.word_bounds(data, offsets, A.BLANK_SEPARATED)
        hashes = A.word_hashes(data, starts, ends)
        return hashes, words, hashes


def _anchors(codes: np.ndarray, offsets: np.ndarray, units: PassageUnits):
    """Hash of the run at each position; anchor of the passage at each position (0: none fits)."""
    runs = A.RunningHash(codes).windows(units.anchor)
    if len(codes) < units.length:
        return runs, np.zeros(0, dtype=np.uint64)
    lowest = A.sliding(runs, units.length - units.anchor + 1, np.minimum)
    return runs, np.where(A.window_fits(offsets, units.length), lowest, np.uint64(0))


def _anchor_rows(units: PassageUnits):
    width = units.length - units.anchor + 1

    def rows(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            anchors, docs, places = [], [], []
            for first, _, data, offsets in A.text_slices(batch.column("text")):
                codes, offsets, _ = units.codes(data, offsets)
                runs, lowest = _anchors(codes, offsets, units)
                if not len(lowest):
                    continue
                # a run is an anchor if it is the lowest of some passage around it
                edge = np.zeros(width - 1, dtype=np.uint64)
                highest = A.sliding(np.concatenate((edge, lowest, edge)), width, np.maximum)
                at = np.flatnonzero((highest == runs) & (highest > 0))
                doc = np.searchsorted(offsets, at, side="right") - 1
                _, one, count = np.unique(runs[at] ^ A.scramble(doc.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
                anchors.append(runs[at][one])
                docs.append(ids[first + doc[one]])
                places.append(count)
            if anchors:
                yield pa.RecordBatch.from_arrays(
                    [A.as_longs(np.concatenate(anchors)), pa.array(np.concatenate(docs)), pa.array(np.concatenate(places))], ["anchor", "doc_id", "places"]
                )

    return rows


def _segment_rows(units: PassageUnits):
    size = units.width

    def rows(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            wanted, bounds = list_values(batch.column("anchors"))
            wanted = wanted.view(np.uint64)
            for first, end, data, offsets in A.text_slices(batch.column("text")):
                codes, offsets, stored = units.codes(data, offsets)
                _, lowest = _anchors(codes, offsets, units)
                doc = A.owner(offsets)[: len(lowest)]
                new = np.flatnonzero(np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (doc[1:] != doc[:-1])))[: len(lowest)])
                length = np.diff(np.concatenate((new, [len(lowest)])))
                anchor, doc = lowest[new], doc[new]
                mark = A.scramble(np.arange(1, end - first + 1, dtype=np.uint64))
                own = wanted[bounds[first] : bounds[end]] ^ np.repeat(mark, np.diff(bounds[first : end + 1]))
                if not len(own) or not len(new):
                    continue
                order = np.argsort(own)
                place = np.minimum(np.searchsorted(own[order], anchor ^ mark[doc]), len(own) - 1)
                found = (own[order][place] == anchor ^ mark[doc]) & (anchor > 0)
                new, length, anchor, doc = new[found], length[found], anchor[found], doc[found]
                count = length + units.length - 1
                text = stored[A.ranges(new, count)]
                yield pa.RecordBatch.from_arrays(
                    [A.as_longs(anchor), pa.array(ids[first + doc]), pa.array((new - offsets[doc]).astype(np.int32)),
                     A.binary_column(text.view(np.uint8), count * size)],
                    ["cell", "doc_id", "start", "units"],
                )

    return rows


def repeated_segments(docs: DataFrame, units: PassageUnits, across_documents: bool) -> DataFrame:
    """(cell, doc_id, start, units): stretches of text in which repeated passages can lie.

    start counts units from the beginning of the document; a passage starts at each unit of the
    stretch but the last ``length - 1``.  With ``across_documents`` an anchor counts as repeated
    if it stands in two documents, otherwise also if it stands twice in one.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    anchors = texts.mapInArrow(_anchor_rows(units), "anchor long, doc_id long, places long")
    found = anchors.groupBy("anchor").agg(F.sum("places").alias("places"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    repeated = found.where("low < high" if across_documents else "places > 1").select("anchor")
    by_doc = (
        anchors.drop("places").join(repeated, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    wanted = store(by_doc, "anchors")
    return texts.join(wanted, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        _segment_rows(units), "cell long, doc_id long, start int, units binary"
    )


def with_segment_key(segments: DataFrame) -> DataFrame:
    """Add ``segment``, equal for equal stretches in the same cell."""
    return segments.withColumn("segment", F.xxhash64("cell", "units"))


def distinct_segments(segments: DataFrame, name: str) -> DataFrame:
    """Each different stretch once: its documents' range and how many places it stands in."""
    return store(
        segments.groupBy("segment").agg(
            F.any_value("cell").alias("cell"),
            F.any_value("units").alias("units"),
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            F.count("*").alias("places"),
        ),
        name,
    )


def _widened(runs: np.ndarray, units: PassageUnits, room: int) -> np.ndarray:
    """Where each passage's anchor begins once only ``room`` units of the passage lie outside it."""
    left = units.length - units.anchor
    first_lowest = lambda a, b: np.where(runs[b] < runs[a], b, a)
    at = A.sliding(np.arange(len(runs)), left + 1, first_lowest)
    before = at - np.arange(len(at))
    while left > room:
        more = left - left // 2
        before = np.where(before >= more, before - more, before)
        left //= 2
    return np.arange(len(at)) + before


def _narrower_rows(units: PassageUnits, room: int):
    """Cut stretches into shorter ones, by anchors that leave ``room`` units of a passage."""
    size, kind = units.width, np.uint64 if units.unit == "words" else np.uint8

    def rows(batches):
        for batch in batches:
            ids, begins = (batch.column(c).to_numpy() for c in ("doc_id", "start"))
            for first, _, data, offsets in A.text_slices(batch.column("units")):
                stored, offsets = np.frombuffer(data.tobytes(), dtype=kind), offsets // size
                hashes = A.RunningHash(A.scramble(stored.astype(np.uint64) + np.uint64(1)))
                at = _widened(hashes.windows(units.anchor), units, room)
                cell = hashes.spans(at, at + units.length - room)
                fits, piece = A.window_fits(offsets, units.length), A.owner(offsets)[: len(at)]
                new = np.flatnonzero(np.concatenate(([True], (cell[1:] != cell[:-1]) | (piece[1:] != piece[:-1]) | (fits[1:] != fits[:-1]))))
                count = np.diff(np.append(new, len(at)))
                new, count = new[fits[new]], count[fits[new]]
                if not room:  # of equal passages in a row, as many as cover them all
                    pieces = -(-(count - 1) // units.length) + 1
                    step = A.ranges(np.zeros(len(new), np.int64), pieces) * units.length
                    new, count = np.repeat(new, pieces) + np.minimum(step, np.repeat(count - 1, pieces)), np.ones(len(step), np.int64)
                count = count + units.length - 1
                yield pa.RecordBatch.from_arrays(
                    [A.as_longs(cell[new]), pa.array(ids[first + piece[new]]),
                     pa.array((begins[first + piece[new]] + new - offsets[piece[new]]).astype(np.int32)),
                     A.binary_column(stored[A.ranges(new, count)].view(np.uint8), count * size)],
                    ["cell", "doc_id", "start", "units"],
                )

    return rows


def repeated_texts(docs: DataFrame, units: PassageUnits, across_documents: bool, shard_bytes: int, name: str) -> tuple[DataFrame, DataFrame]:
    """The places of stretches (segment, doc_id, start), and the different stretches in shards."""
    segments = store(with_segment_key(repeated_segments(docs, units, across_documents)), f"{name}_segments")
    texts = distinct_segments(segments, f"{name}_texts")
    places, settled, room = segments.select("segment", "doc_id", "start"), None, units.length - units.anchor
    while True:
        sizes = texts.groupBy("cell").agg(F.sum(F.octet_length("units")).alias("bytes"))
        large = store(sizes.where(F.col("bytes") > shard_bytes).select("cell"), f"{name}_large_cells")
        if large.isEmpty():
            break
        room //= 4
        small = texts.join(large, "cell", "left_anti").select(texts.columns)
        settled = small if settled is None else settled.union(small)
        cut = segments.join(large, "cell").select("doc_id", "start", "units").mapInArrow(
            _narrower_rows(units, room), "cell long, doc_id long, start int, units binary"
        )
        segments = store(with_segment_key(cut), f"{name}_segments")
        texts = distinct_segments(segments, f"{name}_texts")
        places = places.union(segments.select("segment", "doc_id", "start"))
        if not room:
            break
    return places, in_shards(texts if settled is None else settled.union(texts), shard_bytes)


def in_shards(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard``: whole cells, dealt to as many shards as keep each near ``shard_bytes``."""
    total = segments.agg(F.sum(F.octet_length("units"))).first()[0] or 0
    return segments.withColumn("shard", F.pmod(F.xxhash64("cell"), F.lit(int(total // shard_bytes) + 1)))


def spans_by_document(spans: DataFrame) -> DataFrame:
    """(doc_id, starts, ends) from one row (doc_id, from_unit, to_unit) for each span."""
    return (
        spans.groupBy("doc_id")
        .agg(F.collect_set(F.struct("from_unit", "to_unit")).alias("found"))
        .select("doc_id", F.col("found.from_unit").alias("starts"), F.col("found.to_unit").alias("ends"))
    )
