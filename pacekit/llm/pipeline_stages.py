"""The stages of the text pipeline, each on the documents that the one before it kept.

All take the session, the documents and the folder with the other tables.  All but ``mix`` return
the columns they were given.  Rows with a NULL doc_id or text pass all stages.  Equal rows are one
document from the near-duplicate stage on; rows that share a doc_id but not the text all stay.
Without labels, benchmark items or documents a stage finds nothing and keeps what there is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import benchmark_leaks, near_duplicates, repeated_phrases, source_mixing, toxicity
from pacekit.llm.steps import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select(F.col("doc_id").alias("_gone")), F.col("doc_id") == F.col("_gone"), "left_anti")


def _equal_rows_once(docs: DataFrame) -> DataFrame:
    """Only rows whose doc_id stands more than once are compared, so texts stay where they are."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    ids = repeated.select(F.col("doc_id").alias("_again"))
    again = docs.join(ids, F.col("doc_id") == F.col("_again"), "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, repeated).unionByName(again)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a model trained on the labelled ones."""
    model = toxicity.model_from_labels(docs, read_table(spark, folder, "labels"))
    return _without(docs, toxicity.score_toxicity(docs, model).where(F.col("score") >= toxicity.TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, once."""
    return _equal_rows_once(_without(docs, near_duplicates.near_duplicates(docs).where("NOT kept")))


def cut_repeated_phrases(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return repeated_phrases.remove_repeated_phrases(docs).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of benchmark items."""
    return benchmark_leaks.remove_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, numbered by ``copy`` from 1.

    Rows that share a doc_id, or have none, are taken equally often.  A column ``copy`` of the
    documents is replaced.
    """
    docs = docs.drop("copy")
    copies = source_mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_doc")))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
