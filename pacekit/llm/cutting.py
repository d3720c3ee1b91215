"""Taking spans of words out of texts and leaving everything else as it stands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and each row's n + 1 offsets among them (NULL: no values)."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(lengths)))


def _cut(in_word: np.ndarray):
    def cut(batches):
        for batch in batches:
            column = batch.column("text")
            starts, bounds = list_values(batch.column("starts"))
            ends, _ = list_values(batch.column("ends"))
            texts, n_words, n_removed = [], np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
            for first, end, data, offsets in A.text_slices(column):
                word_starts, _, words = A.word_bounds(data, offsets, in_word)
                n_words[first:end] = np.diff(words)
                for i in range(first, end):
                    text = data[offsets[i - first] : offsets[i - first + 1]].tobytes()
                    if bounds[i] < bounds[i + 1]:
                        last = words[i - first + 1] - words[i - first]  # spans of another text with this doc_id can go beyond
                        own = slice(bounds[i], bounds[i + 1])
                        a, b = A.merge_spans(np.minimum(starts[own], last), np.minimum(ends[own], last))
                        n_removed[i] = (b - a).sum()
                        at = np.append(word_starts[words[i - first] : words[i - first + 1]] - offsets[i - first], len(text))
                        keep = zip(np.concatenate(([0], at[b])).tolist(), np.append(at[a], len(text)).tolist())
                        text = b"".join([text[x:y] for x, y in keep])
                    texts.append(text)
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            if column.null_count:
                texts = pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), texts, pa.array(n_words), pa.array(n_removed)], ["row", "text", "n_words", "n_removed"]
            )

    return cut


def cut_words(docs: DataFrame, spans: DataFrame, in_word: np.ndarray) -> DataFrame:
    """``docs`` without the words in ``spans``, plus n_words (before the cut) and n_removed.

    spans: (doc_id, starts, ends), half-open spans of words counted from 0, which may overlap; at
    most one row for each doc_id.  in_word: the bytes words consist of.  What follows a removed
    word up to the next word goes with it.  All other columns of docs pass through.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    packed = docs.select(F.struct(*rest).alias("row"), "text")
    kinds = packed.schema["row"].dataType.simpleString()
    rows = packed.join(spans.withColumnRenamed("doc_id", "_doc"), F.col("row.doc_id") == F.col("_doc"), "left").drop("_doc")
    cut = rows.mapInArrow(_cut(in_word), f"row {kinds}, text string, n_words long, n_removed long")
    order = [*docs.columns, *(c for c in ("n_words", "n_removed") if c not in docs.columns)]
    return cut.select(*[F.col(f"row.`{c}`") if c in rest else F.col(c) for c in order])
