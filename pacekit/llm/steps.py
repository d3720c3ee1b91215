"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pacekit.session import materialize, run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKING = "spark.sql.parquet.compression.codec"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, freeing the shuffle files it needed.

    The stored copy outlives the executors that made it, and a long job holds the disk of one
    step at a time instead of that of all its steps.
    """
    spark = df.sparkSession
    with _setting(spark, _FREE_SHUFFLES, "true"), _setting(spark, _PACKING, "zstd"):
        return materialize(df, name)


def store_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """``store``, in buckets of ``key``: later joins on it leave these rows where they lie.

    Spark knows buckets only from tables of its catalog.  The table's name is dropped at once,
    its files stay.
    """
    spark = df.sparkSession
    table = f"spark_catalog.default.{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _setting(spark, _FREE_SHUFFLES, "true"), _setting(spark, _PACKING, "zstd"):
        df.write.format("parquet").bucketBy(buckets, key).option("path", run_folder(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_groups(batches, key: str):
    """Join sorted batches so that no value of ``key`` is split between two of them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest
