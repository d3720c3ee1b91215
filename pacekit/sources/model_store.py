"""Fitted models stored as tables: training rows, scaler, feature ranges and metadata, each in Parquet."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pacekit.sources.versions import COMPLETE, newest_version, next_version


def save_model(model: dict, path: str) -> None:
    """Write the model's tables under ``path`` (a folder made for this run)."""
    model["train"].write.mode("overwrite").parquet(f"{path}/train")
    model["scaler"].write.mode("overwrite").parquet(f"{path}/scaler")
    model["ranges"].write.mode("overwrite").parquet(f"{path}/ranges")
    spark = model["train"].sparkSession
    meta = spark.createDataFrame([(int(model["k"]), list(model["features"]))], "k int, features array<string>")
    meta.write.mode("overwrite").parquet(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> dict:
    meta = spark.read.parquet(f"{path}/meta").first()
    return {
        "train": spark.read.parquet(f"{path}/train"),
        "scaler": spark.read.parquet(f"{path}/scaler"),
        "ranges": spark.read.parquet(f"{path}/ranges"),
        "k": int(meta["k"]),
        "features": list(meta["features"]),
    }


def publish_model(model: dict, folder: str) -> str:
    """Store the model as a new version under ``folder``; readers find it once all its tables are there."""
    spark = model["train"].sparkSession
    path = next_version(spark, folder)
    save_model(model, path)
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE}")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).create(done).close()
    return path


def newest_model(spark: SparkSession, folder: str) -> dict:
    return load_model(spark, newest_version(spark, folder))
