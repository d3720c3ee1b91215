"""A toxicity score from logistic regression that is trained by FTRL-Proximal.

Features are single words, pairs of neighbouring words and pairs with one word between them,
hashed into a fixed number of buckets; a text has a feature or not, however often it occurs.
FTRL-Proximal gives every bucket its own learning rate and, through its L1 term, leaves nearly all
weights at exactly zero, so the model is a short list that every task can hold.

Words are runs of ASCII letters, digits and non-ASCII characters, and A-Z counts as a-z.  Texts
are read whole.  NULL and empty texts get the score that the intercept gives.  Rows without a
label do not train; without a toxic example all texts get the same low score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import text_arrays as A
from pacekit.llm.steps import read_table

BUCKETS = 1 << 20
TOXIC_FROM = 0.3
#: The score of all texts if no labelled document is toxic.
RARE = 0.01


@dataclass(frozen=True)
class Training:
    """rows: the most labelled documents that train (a sample by hash, if there are more)."""

    rows: int = 8_000
    epochs: int = 2
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1


def _features(column: pa.Array):
    """(first text, bucket of every feature occurrence, the text it is in)."""
    for first, _, data, offsets in A.text_slices(column):
        data = A.LOWER[data]
        starts, ends, words = A.word_bounds(data, offsets, A.LETTERS_AND_DIGITS)
        hashes = A.word_hashes(data, starts, ends)
        text = A.owner(words)
        near = A.scramble(hashes[:-1] + np.uint64(3) * hashes[1:])[text[:-1] == text[1:]]
        apart = A.scramble(hashes[:-2] + np.uint64(5) * hashes[2:])[text[:-2] == text[2:]]
        found = np.concatenate((hashes, near, apart)) % np.uint64(BUCKETS)
        yield first, found.astype(np.int64), np.concatenate((text, text[:-1][text[:-1] == text[1:]], text[:-2][text[:-2] == text[2:]]))


class FtrlProximal:
    """Logistic regression over sets of buckets; the last weight is the intercept."""

    def __init__(self, settings: Training):
        self.s = settings
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.where(at == BUCKETS, 0.0, self.s.l1)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.s.beta + np.sqrt(n)) / self.s.alpha + self.s.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        after = self.n[at] + error * error
        self.z[at] += error - (np.sqrt(after) - np.sqrt(self.n[at])) / self.s.alpha * weights
        self.n[at] = after


def _train(settings: Training):
    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        labels = table.column("toxic").to_numpy()
        rows = [np.zeros(0, np.int64)] * len(labels)
        for first, found, text in _features(table.column("text").combine_chunks()):
            keys = np.unique(text * np.int64(BUCKETS) + found)
            some, begins = np.unique(keys // BUCKETS, return_index=True)
            for i, own in zip(some.tolist(), np.split((keys % BUCKETS).astype(np.int32), begins[1:])):
                rows[first + i] = own
        model = FtrlProximal(settings)
        for epoch in range(settings.epochs):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                model.learn(np.append(rows[i], BUCKETS), int(labels[i] != 0))
        weights = model.weights(np.arange(BUCKETS + 1))
        at = np.flatnonzero(weights)
        return pa.table({"bucket": at, "weight": weights[at]})

    return train


def train_toxicity(labelled: DataFrame, settings: Training = Training()) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their weights, learned from rows (doc_id, text, toxic)."""
    rows = labelled.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").where("toxic IS NOT NULL")
    total, toxic = rows.agg(F.count("*"), F.count_if(F.col("toxic") != 0)).first()
    if not toxic:  # nothing tells toxic texts from others; the intercept says that they are rare
        return np.array([BUCKETS]), np.array([np.log(RARE / (1 - RARE))])
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, settings.rows / max(total, 1)))
    model = rows.where(share).withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_train(settings), "bucket long, weight double").toPandas()
    model = model.sort_values("bucket")
    return model["bucket"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def _score(buckets: np.ndarray, weights: np.ndarray):
    def score(batches):
        table = np.zeros(BUCKETS + 1)
        table[buckets] = weights
        for batch in batches:
            sums = np.full(len(batch), table[BUCKETS])
            for first, found, text in _features(batch.column("text")):
                some = np.flatnonzero(table[found])
                keys = np.unique(text[some] * np.int64(BUCKETS) + found[some])
                np.add.at(sums, first + keys // BUCKETS, table[keys % BUCKETS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; 1 is surely toxic."""
    return docs.select("doc_id", "text").mapInArrow(_score(*model), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def model_from_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    known = labels.select(F.col("doc_id").alias("_doc"), "toxic")
    return train_toxicity(docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_doc")).where(~held_out(F.col("doc_id"))))


def toxicity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its toxicity and whether it was kept from training."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, model_from_labels(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
