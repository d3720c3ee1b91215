"""Removing phrases that an earlier document already has, found with Aho-Corasick automata.

A phrase is ``length`` consecutive words of one document.  Every word that lies in a phrase
which also stands in a document with a smaller ``doc_id`` is removed, so each repeated passage
survives once, in the first document that has it.

1. ``passages.repeated_texts`` finds the stretches of text that can hold such phrases.
2. In each shard of stretches the phrases that stand in several documents are confirmed and
   compiled into one automaton, whose entries carry the first document of each phrase.
3. All stretches of the shard stream through the automaton, which locates every occurrence.
4. The spans go back to the documents, whose whole texts are then cut.

Words are told apart by 64-bit hashes.  Rows with a NULL doc_id or text and texts without words come
back unchanged; of rows that share a doc_id, each loses the words at the places found in any.  Input columns
other than doc_id and text pass through; ``n_words`` and ``n_removed`` of the input are replaced.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.cutting import cut_words
from pacekit.llm.passages import PassageUnits, repeated_texts, spans_by_document
from pacekit.llm.steps import read_table, store

PHRASE_WORDS = 13
#: Eight bytes for each word of a shard.  An automaton looks for a word among all that can follow, and
#: any word can begin a phrase, so small automata are much faster than large ones.
SHARD_BYTES = 480_000


def _as_characters(numbers: np.ndarray) -> str:
    """One character for each number below 1,112,063, without surrogates and NUL."""
    points = numbers.astype(np.uint32) + 1
    points[points >= 0xD800] += 0x800
    return points.astype("<u4").tobytes().decode("utf-32-le")


def phrase_automaton(words: str, starts: np.ndarray, first_docs: np.ndarray, length: int) -> ahocorasick.Automaton:
    """An automaton over phrases of the text ``words``; a match gives the phrase's number."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, start in enumerate(starts.tolist()):
        automaton.add_word(words[start : start + length], number)
    automaton.make_automaton()
    return automaton


def _locate(units: PassageUnits):
    length = units.length

    def locate(table: pa.Table) -> pa.Table:
        column = table.column("units").combine_chunks()
        data, offsets = A.text_buffers(column)
        codes = np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), dtype=np.uint64)
        offsets = (offsets - offsets[0]) // units.width
        low, high, segment = (table.column(c).to_numpy() for c in ("first_doc", "last_doc", "segment"))
        # confirm: phrases that stand in two documents, each with its first
        at = np.flatnonzero(A.window_fits(offsets, length))
        owner = A.owner(offsets)
        _, numbers = np.unique(codes, return_inverse=True)
        phrase = A.RunningHash(A.scramble(numbers.astype(np.uint64) + np.uint64(1))).windows(length)[at]
        order = np.argsort(phrase)
        new = np.flatnonzero(np.concatenate(([True], phrase[order][1:] != phrase[order][:-1])))
        first = np.minimum.reduceat(low[owner[at[order]]], new)
        last = np.maximum.reduceat(high[owner[at[order]]], new)
        repeated = first < last
        if not repeated.any():
            return pa.table({"segment": pa.array([], pa.int64()), "from_unit": pa.array([], pa.int32()), "to_unit": pa.array([], pa.int32()), "first_doc": pa.array([], pa.int64())})
        first_docs = first[repeated]
        # the words of each stretch, one character each, with a stop after it that no phrase has
        text = np.full(len(codes) + len(column), numbers.max() + 1)
        text[np.arange(len(codes)) + owner] = numbers
        words = _as_characters(text)
        starts = at[order][new][repeated]
        automaton = phrase_automaton(words, starts + owner[starts], first_docs, length)
        found = np.array(list(automaton.iter(words)), dtype=np.int64)
        ends, first_docs = found[:, 0], first_docs[found[:, 1]]
        stops = offsets[1:] + np.arange(len(column))
        piece = np.searchsorted(stops, ends)
        start = ends - length + 1 - (offsets[:-1] + np.arange(len(column)))[piece]
        # neighbouring matches with the same first document make one span
        cut = np.flatnonzero(np.concatenate(([True], (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1) | (first_docs[1:] != first_docs[:-1]))))
        to = start[np.concatenate((cut[1:], [len(start)])) - 1] + length
        return pa.table({"segment": segment[piece[cut]], "from_unit": start[cut].astype(np.int32), "to_unit": to.astype(np.int32), "first_doc": first_docs[cut]})

    return locate


def repeated_phrase_spans(docs: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, starts, ends): spans of words, counted from 0, that an earlier document has."""
    units = PassageUnits("words", length, anchor=max(1, length // 2))
    places, shards = repeated_texts(docs, units, True, SHARD_BYTES, "phrase")
    found = shards.groupBy("shard").applyInArrow(_locate(units), "segment long, from_unit int, to_unit int, first_doc long")
    spans = (
        places.join(found, "segment")
        .where("first_doc < doc_id")
        .selectExpr("doc_id", "start + from_unit AS from_unit", "start + to_unit AS to_unit")
    )
    return store(spans_by_document(spans), "phrase_spans")


def remove_repeated_phrases(docs: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with cut texts, plus n_words (before) and n_removed."""
    return cut_words(docs, repeated_phrase_spans(docs, length), A.BLANK_SEPARATED)


def repeated_phrases_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words it has and loses, and a digest of the words it keeps."""
    cut = remove_repeated_phrases(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
