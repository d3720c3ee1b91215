"""Load classes and the load-log extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.session import run_folder
from pacekit.sources.load_logs import parse_load_log_lines
from pacekit.sources.tables import read_table


def classify_loads_by_new_clients(loads: DataFrame, min_new: int = C.REFRESH_MIN_NEW_CLIENTS) -> DataFrame:
    """refresh above ``min_new`` new clients, reshuffle above 0, routine at 0 or unknown."""
    n = F.col("new_clients")
    cls = F.when(n > min_new, "refresh").when(n > 0, "reshuffle").otherwise("routine")
    return loads.select("load_id", "source", "loaded_at", "new_clients", cls.alias("load_class"))


def classify_loads_by_volume(loads: DataFrame, bounds: tuple = C.VOLUME_BOUNDS) -> DataFrame:
    """routine below bounds[0] rows, relevant below bounds[1], reshuffle from it; NULL stays NULL."""
    lo, hi = bounds
    n = F.col("rows_loaded")
    cls = F.when(n < lo, "routine").when(n < hi, "relevant").when(n >= hi, "reshuffle")
    return loads.select("load_id", "source", "loaded_at", "rows_loaded", cls.alias("volume_class"))


def classify_loads_by_new_clients_table(spark: SparkSession, root: str) -> DataFrame:
    return classify_loads_by_new_clients(read_table(spark, root, "loads"))


def classify_loads_by_volume_table(spark: SparkSession, root: str) -> DataFrame:
    return classify_loads_by_volume(read_table(spark, root, "loads"))


def parse_load_logs_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed load-log rows; rejected lines are written with their reason beside the run."""
    rows, rejected = parse_load_log_lines(read_table(spark, root, "load_log_lines"))
    rejected.write.mode("overwrite").parquet(run_folder(spark, "load_log_rejects"))
    return rows
