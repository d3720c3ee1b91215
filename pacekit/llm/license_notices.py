"""Short license notices in documents, exact and with small errors.

Exact phrases are found word by word.  Longer notices may also differ by a few characters: a
notice that is allowed k errors is cut into k + 1 pieces, and however the errors fall, one piece
stays intact.  The pieces are quick to find; only around them is the whole notice matched with
bounded errors, which confirms it and tells where it stands.

Words are runs of ASCII letters, digits and non-ASCII characters, and A-Z counts as a-z.  NULL
texts are empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.steps import read_table

#: Phrases that name a license wherever their words stand next to each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices that are recognised with errors, as words in lower case.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under a creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "reserved",
}
#: One error is allowed for so many characters.
CHARACTERS_PER_ERROR = 10

_WORDS_ONLY = bytes(int(A.LOWER[b]) if A.LETTERS_AND_DIGITS[b] else 0x20 for b in range(256))


class Notice:
    """A notice, its label, the errors it may have, and pieces of which one is always intact."""

    def __init__(self, text: str, label: str):
        self.text, self.label = text.encode(), label
        self.errors = len(text) // CHARACTERS_PER_ERROR
        cuts = [len(text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self._pattern = regex.compile(rb"(?b)(?<![^ ])(?:" + regex.escape(self.text) + rb"){e<=%d}(?![^ ])" % self.errors)

    def find(self, words: bytes) -> list[tuple[int, int, int]]:
        """(begin, end, errors) of places in ``words``, which are joined by single blanks; they don't overlap."""
        seeds = sorted({at - offset for offset, piece in self.pieces for at in _occurrences(words, piece)})
        found, free = [], 0
        for start in seeds:
            begin, end = max(free, start - self.errors), min(len(words), start + len(self.text) + self.errors)
            if end - begin < len(self.text) - self.errors:  # the last match took this place
                continue
            # one more character shows whether the last word ends there
            match = self._pattern.search(words, begin, min(len(words), end + 1))
            if match and (match.end() == len(words) or words[match.end()] == 0x20):
                found.append((*match.span(), sum(match.fuzzy_counts)))
                free = match.end()
        return found


def _occurrences(words: bytes, part: bytes) -> list[int]:
    found, at = [], words.find(part)
    while at >= 0:
        found.append(at)
        at = words.find(part, at + 1)
    return found


def _places(words: bytes, phrase: bytes) -> list[int]:
    """Where a phrase stands as whole words; both are joined by single blanks."""
    ends = lambda at: at == len(words) or words[at] == 0x20
    return [at for at in _occurrences(words, phrase) if (at == 0 or words[at - 1] == 0x20) and ends(at + len(phrase))]


def _scan(phrases: dict[str, str], notices: dict[str, str]):
    def scan(batches):
        exact = [(p.encode(), label) for p, label in phrases.items()]
        fuzzy = [Notice(text, label) for text, label in notices.items()]
        for batch in batches:
            out = []
            data, offsets = A.text_buffers(batch.column("text"))
            for i in range(len(batch)):
                found = data[offsets[i] : offsets[i + 1]].tobytes().translate(_WORDS_ONLY).split()
                words = b" ".join(found)
                blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
                word = lambda at: int(np.searchsorted(blanks, at))  # the number of the word at a place
                base = [{"label": label, "first_word": word(at)} for p, label in exact for at in _places(words, p)]
                near = [
                    {"label": n.label, "first_word": word(a), "last_word": word(b), "errors": e, "alike": 1 - e / len(n.text)}
                    for n in fuzzy for a, b, e in n.find(words)
                ]
                out.append({"n_words": len(found), "base": base, "notices": near})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([x[k] for x in out], t) for k, t in _TYPES.items())], ["doc_id", *_TYPES])

    return scan


_TYPES = {
    "n_words": pa.int64(),
    "base": pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64()})),
    "notices": pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "errors": pa.int64(), "alike": pa.float64()})),
}


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """(doc_id, n_words, base, notices) for every row (doc_id, text) of ``docs``.

    base: label and first word of every exact phrase; notices: label, first and last word, errors
    and likeness (0 to 1) of every notice that was matched with errors.  Words count from 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan(phrases, notices),
        "doc_id long, n_words long, base array<struct<label: string, first_word: long>>, "
        "notices array<struct<label: string, first_word: long, last_word: long, errors: long, alike: double>>",
    )


def license_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licenses it names, where, and how sure that is."""
    found = find_licenses(read_table(spark, folder, "documents"))
    base = F.array_distinct("base.label")
    every = F.array_distinct(F.concat("base.label", "notices.label"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.alike"), F.lit(0.0))).alias("score"),
    )
