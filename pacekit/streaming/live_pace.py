"""Keep the pacing table and the day-close projection current while agreements stream in.

The stream keeps each agreement of an hour once (see ``hourly_counts``), so a micro-batch brings only
what is new.  It adds these to the counts by source and hour that the batch before it left, and makes
both tables from the sums: however long the day, a batch reads its own rows and one count for each
source and hour.

Expected counts, shares and regimes come from earlier days and are loaded again when the day changes.
Counts and tables are stored as one version for each batch.  A batch that runs again after a stop
replaces its own version, and readers take the newest complete one, so repeated and re-sent rows
change nothing and a restart gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pacekit import config as C
from pacekit.functions.columns import date_literal, ts_literal
from pacekit.plans.live import live_projection, pace_bands
from pacekit.sources.versions import newest_version, version_path
from pacekit.streaming.hourly_counts import counted_stream

COUNTS_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()), T.StructField("n", T.LongType())]
)


class PaceLookups(NamedTuple):
    """What earlier days tell about a day: its band medians, median shares and the sources' regimes."""

    bands: DataFrame
    shares: DataFrame
    regimes: DataFrame


class PaceTables:
    """Where the live stream keeps its counts and writes its two output tables."""

    def __init__(self, root: str):
        self.counts = f"{root}/counts"
        self.pace = f"{root}/pace"
        self.projection = f"{root}/projection"


def add_counts(batch: DataFrame, batch_id: int, since: dt.date, tables: PaceTables) -> DataFrame:
    """Store and return the counts of the days from ``since`` on, those of the new rows included."""
    spark = batch.sparkSession
    counts = batch.groupBy("source", F.col("hour_ts").cast("timestamp_ntz").alias("hour_start")).agg(F.count("*").alias("n"))
    if batch_id:
        counts = counts.unionByName(spark.read.schema(COUNTS_SCHEMA).parquet(version_path(tables.counts, batch_id - 1)))
    path = version_path(tables.counts, batch_id)
    counts.where(F.col("hour_start") >= date_literal(since)).groupBy("source", "hour_start").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(path)
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)


def start_live_pace(
    stream: DataFrame,
    agents: DataFrame,
    rules: DataFrame,
    registry: DataFrame,
    lookups_of: Callable[[dt.datetime], PaceLookups],
    clock: Callable[[], dt.datetime],
    checkpoint: str,
    tables: PaceTables,
    cfg: C.PanelConfig = C.DEFAULT_PANEL,
    until: dt.datetime | None = None,
    lateness: str = C.DEFAULT_JOB.stream_lateness,
    kept_agents: DataFrame | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the pace and projection tables current.

    ``clock`` gives the moment each batch shows, and ``lookups_of`` what is known of that day.  A
    replay of stored rows stops ``until`` a moment; in a live stream no row is issued in the future.
    ``kept_agents`` is as in ``counted_stream``.
    """
    if until is not None:
        stream = stream.where(F.col("issued_at") <= ts_literal(until))
    known: dict[dt.date, PaceLookups] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        as_of = clock()
        if as_of.date() not in known:
            known.clear()
            known[as_of.date()] = lookups_of(as_of)
        day = known[as_of.date()]
        counts = add_counts(batch, batch_id, as_of.date(), tables)
        today = counts.where(F.to_date("hour_start") == date_literal(as_of.date())).select("source", F.hour("hour_start").alias("hour"), "n")
        pace_bands(today, day.bands, day.regimes, registry, as_of, cfg).write.mode("overwrite").parquet(version_path(tables.pace, batch_id))
        live_projection(today, day.shares, day.regimes, registry, as_of).write.mode("overwrite").parquet(version_path(tables.projection, batch_id))

    return (
        counted_stream(stream, agents, rules, cfg, lateness, kept_agents)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def read_pace(spark: SparkSession, tables: PaceTables) -> DataFrame:
    return spark.read.parquet(newest_version(spark, tables.pace))


def read_projection(spark: SparkSession, tables: PaceTables) -> DataFrame:
    return spark.read.parquet(newest_version(spark, tables.projection))
