"""The text pipeline: from raw documents to a mix that is ready for training.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes what a stage
returns and hands the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacekit.llm import pipeline_stages as stages
from pacekit.llm.steps import read_table, store

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.drop_near_copies),
    ("repeated phrases", stages.cut_repeated_phrases),
    ("benchmark passages", stages.cut_benchmark_passages),
    ("source mix", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the folder after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
