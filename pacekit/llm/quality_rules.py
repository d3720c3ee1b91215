"""Quality rules whose limits follow from the documents themselves.

Every document gets shares of symbols, repeated lines and repeated phrases, and its mean word
length.  What is usual differs between languages and sources, so quantile sketches are kept for
each pair of them; sketches merge, so no group is gathered anywhere, and a language's own sketch
is the merger of its sources'.  A document fails if a share lies above a high quantile of its
group.  The fewer documents a group has, the more its limits are drawn towards its language's.

Words end at blanks.  NULL texts have no words.  NULL languages and sources are groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.steps import read_table, store

REPEAT_WORDS = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: A limit is this quantile of the documents that are not too short or repetitive anyway,
QUANTILE = 0.99
#: or this much, where nearly all documents have nothing of the kind.
LEAST_LIMITS = {"symbol_share": 0.01, "line_share": 0.01, "repeat_share": 0.01, "word_length": 1.0}
#: Documents' worth of its language's limit that each group is given.
PRIOR_DOCUMENTS = 1_000
#: Size of a sketch; ranks are right to about 0.2 percent.
SKETCH = 2_000

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _total(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen_before(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the same key stands earlier in the same text, and whether it stands there twice."""
    order = np.lexsort((keys, text))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    earlier, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    twice[order] = np.concatenate((same, [False]))[: len(keys)] | np.concatenate(([False], same))[: len(keys)]
    return earlier, twice


def _measure(batches):
    for batch in batches:
        out = np.zeros((len(_COUNTS), len(batch)), np.int64)
        for first, end, data, offsets in A.text_slices(batch.column("text")):
            starts, ends, words = A.word_bounds(data, offsets, A.BLANK_SEPARATED)
            hashes = A.word_hashes(data, starts, ends)
            # lines: from a text's start or a line feed up to the next
            feed = np.flatnonzero(data == 0x0A)
            line = np.sort(np.concatenate((offsets[:-1], feed + 1)))
            stop = np.sort(np.concatenate((offsets[1:], feed)))
            has_word = np.searchsorted(starts, stop) > np.searchsorted(starts, line)
            line, stop = line[has_word], stop[has_word]
            line_text = np.searchsorted(offsets, line, side="right") - 1
            again, _ = _seen_before(A.RunningHash(A.byte_codes(data)).spans(line, stop), line_text)
            fits = np.flatnonzero(A.window_fits(words, REPEAT_WORDS))
            _, twice = _seen_before(A.RunningHash(hashes).windows(REPEAT_WORDS)[fits], A.owner(words)[fits])
            edge = np.zeros(len(hashes) + 1, np.int64)
            edge[fits[twice]] += 1
            edge[fits[twice] + REPEAT_WORDS] -= 1
            n = end - first
            out[:, first:end] = [
                np.diff(words),
                _total(A.BLANK_SEPARATED[data] & ((data & 0xC0) != 0x80), offsets),
                _total(_SYMBOLS[data], offsets),
                np.bincount(line_text, minlength=n),
                np.bincount(line_text[again], minlength=n),
                _total(np.cumsum(edge)[:-1] > 0, words),
            ]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, out)], ["doc_id", "lang", "source", *_COUNTS])


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every row (doc_id, lang, source, text) and the shares that the rules look at."""
    counts = docs.select("doc_id", "lang", "source", "text").mapInArrow(
        _measure, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS)
    )
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return counts.select(
        "*", share("n_symbols", "word_chars").alias("symbol_share"), share("n_dup_lines", "n_lines").alias("line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("word_chars", "n_words").alias("word_length"),
    )


def base_failed() -> Column:
    """Too short, or repetitive by any standard."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """(lang, source, limits): the most that each share may be in a language and source.

    Groups in which every document is too short or repetitive have no row.
    """
    sketches = [F.kll_sketch_agg_double(rule, F.lit(SKETCH)).alias(rule) for rule in LEAST_LIMITS]
    groups = store(measured.where(~base_failed()).groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "quality_sketches")
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(*[F.kll_merge_agg_double(rule, F.lit(SKETCH)).alias(f"all_{rule}") for rule in LEAST_LIMITS])
    high = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.lit(QUANTILE))
    drawn = lambda rule: (F.col("n") * high(rule) + PRIOR_DOCUMENTS * high(f"all_{rule}")) / (F.col("n") + PRIOR_DOCUMENTS)
    limits = F.struct(*[F.greatest(drawn(rule), F.lit(least)).alias(rule) for rule, least in LEAST_LIMITS.items()])
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).select("lang", "source", limits.alias("limits"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Every row's counts and shares, base_failed (too short or repetitive anywhere) and kept."""
    measured = store(measure(docs), "quality_counts")
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    usual = F.lit(True)
    for rule in LEAST_LIMITS:
        usual = usual & (F.col(rule) <= F.col(f"limits.{rule}"))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_lang", "_source")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
    )


def quality_rules_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what the quality rules count and decide."""
    return quality_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
