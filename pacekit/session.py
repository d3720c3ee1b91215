"""Where jobs keep what they write.

Jobs that persist tables (the stored panel, exports, saved models, stream state) write under
the shared folder that the cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so a job never removes anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pacekit/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage with one job: the written table survives the loss of the executors
    that computed it (unlike a cached or locally checkpointed result), and unlike an eager
    reliable checkpoint of an uncached plan it does not compute the plan twice.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
