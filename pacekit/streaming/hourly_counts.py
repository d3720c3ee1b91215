"""Exact distinct agreements per source and clock hour, kept current from a stream.

The stream keeps every counted row once per (source, agreement id, hour) with a
watermarked ``dropDuplicates``: its state for an hour is dropped once the watermark (the
latest hour seen minus the lateness bound) passes it, so state stays bounded.  Each
micro-batch then adds its own per-hour counts to a table of partial counts, written under
its batch id.  A batch that is replayed after a failure overwrites its own partial counts,
so a restart neither loses nor double counts; the hourly table is the sum of the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pacekit import config as C
from pacekit.operators.filters import filter_business_hours, filter_valid_agreements, kept_agent_keys

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def counted_stream(
    stream: DataFrame,
    agents: DataFrame,
    rules: DataFrame,
    cfg: C.PanelConfig = C.DEFAULT_PANEL,
    lateness: str = "4 days",
    kept_agents: DataFrame | None = None,
) -> DataFrame:
    """Counted agreement rows of a stream, de-duplicated on (source, agreement_id, hour).

    Rows follow the extraction rules (valid status, agreement installment, working hours,
    a kept agent, joined as a stream-static semi-join) on every day.  ``hour_start`` is the
    issue time truncated to the hour; rows older than the watermark may be dropped.

    Every micro-batch applies the rules to all agents again, so that agents who join later count
    too.  Where agents and rules stay as they are, ``kept_agents`` can be a stored result of
    ``kept_agent_keys``, which a micro-batch then only reads.
    """
    kept = kept_agent_keys(agents, rules) if kept_agents is None else kept_agents
    rows = filter_business_hours(filter_valid_agreements(stream, cfg.statuses, cfg.installment), "issued_at", cfg.first_hour, cfg.last_hour)
    rows = rows.where(F.col("agent_id").isNotNull()).join(kept, ["source", "agent_id"], "left_semi")
    # Watermarks need a zoned timestamp; the session time zone converts both ways.
    rows = rows.select("source", "agreement_id", "issued_at", F.date_trunc("hour", F.col("issued_at")).cast("timestamp").alias("hour_ts"))
    return rows.withWatermark("hour_ts", lateness).dropDuplicates(["source", "agreement_id", "hour_ts"])


def write_partial_counts(path: str):
    """A foreachBatch writer that stores one batch's per-hour counts under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source", F.col("hour_ts").cast("timestamp_ntz").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("n")
        )
        counts.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_hourly_counts(
    stream: DataFrame,
    agents: DataFrame,
    rules: DataFrame,
    checkpoint: str,
    table: str,
    cfg: C.PanelConfig = C.DEFAULT_PANEL,
    lateness: str = "4 days",
    trigger: dict | None = None,
    kept_agents: DataFrame | None = None,
) -> StreamingQuery:
    """Start the stream; ``checkpoint`` holds offsets and de-duplication state.

    ``kept_agents`` is as in ``counted_stream``.
    """
    writer = (
        counted_stream(stream, agents, rules, cfg, lateness, kept_agents)
        .writeStream.foreachBatch(write_partial_counts(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current hourly table: partial counts summed per (source, hour_start)."""
    partials = spark.read.schema(PARTIALS_SCHEMA).parquet(table)
    return partials.groupBy("source", "hour_start").agg(F.sum("n").cast("bigint").alias("n"))
