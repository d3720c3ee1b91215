"""Line-numbered text files as rows, for the legacy panel exports and load-log extracts.

Spark reads each file in splits, and every line belongs to exactly one split.  Within a
task, ``monotonically_increasing_id`` numbers rows consecutively, so a line's position in
its split is its id minus the split's smallest id.  Adding the number of lines in the
earlier splits of the same file gives the line number.  Only per-split counts (a few rows
per file) are ranked in a window, so a large file is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekit.sources.load_logs import parse_load_log_lines
from pacekit.sources.panel_export import parse_panel_lines


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows (file_name, line_no, line) of every text file under ``path``, lines from 1."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    split_key = ["_path", "_block", "_part"]
    splits = raw.groupBy(*split_key).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy("_path").orderBy("_block", "_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_offset", F.coalesce(before, F.lit(0)))
    numbered = raw.join(F.broadcast(splits), split_key, "inner")
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_panel_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse panel export files under ``path``: (panel rows, rejected lines)."""
    return parse_panel_lines(read_numbered_lines(spark, path))


def read_load_log_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse load-log extract files under ``path``: (typed rows, rejected lines)."""
    return parse_load_log_lines(read_numbered_lines(spark, path))
