"""The hourly panel: raw agreements, agents and loads into a dense source x day x hour table.

Only the distinct count touches event-sized data.  It de-duplicates on the full key
(source, day, hour, agreement_id), so a hot source or hour is spread over many tasks, and the
per-cell counts that follow are panel-sized: sources x days x 12 rows.  Everything after the
count (zero-fill, day totals, running totals, the as-of refresh label) works on that panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import cumulative_share, regime_label
from pacekit.operators.asof import asof_latest
from pacekit.operators.calendar import source_days, with_hours
from pacekit.operators.filters import (
    counted_agreements,
    filter_business_hours,
    filter_date_window,
    filter_excluded_agents,
    filter_valid_agreements,
    flag_operating_time,
    kept_agent_keys,
)
from pacekit.operators.windows import day_total_and_running
from pacekit.session import checkpoint_root, materialize, run_folder
from pacekit.sources.panel_export import write_panel_csv
from pacekit.sources.tables import PANEL_COLUMNS, PANEL_SCHEMA, read_table
from pacekit.sources.versions import next_version


def hourly_distinct_count(counted: DataFrame) -> DataFrame:
    """Distinct agreement ids per (source, day, clock hour); no rows for empty cells."""
    return (
        counted.select(
            "source",
            F.to_date("issued_at").alias("day"),
            F.hour("issued_at").alias("hour"),
            "agreement_id",
        )
        .groupBy("source", "day", "hour")
        .agg(F.count_distinct("agreement_id").alias("n"))
    )


def refresh_days(loads: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Days with at least one bulk intake: loader ``refresh_loader`` with > ``refresh_min_new``."""
    return (
        loads.where(
            (F.col("loader_id") == cfg.refresh_loader) & (F.col("new_clients") > cfg.refresh_min_new)
        )
        .groupBy("source", F.to_date("loaded_at").alias("refresh_day"))
        .agg(F.count(F.lit(1)).alias("n_loads"), F.max("new_clients").alias("max_new_clients"))
    )


def label_days(days: DataFrame, refreshes: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Add last_refresh_day, days_since_refresh and regime to (source, day) rows."""
    out = asof_latest(days, refreshes.select("source", "refresh_day"), "source", "day", "refresh_day", "last_refresh_day")
    days_since = F.datediff("day", "last_refresh_day")
    return out.withColumn("days_since_refresh", days_since.cast("int")).withColumn(
        "regime", regime_label(F.col("days_since_refresh"), cfg.regime_bounds)
    )


def asof_last_refresh(loads: DataFrame, registry: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Every active source x weekday with its latest refresh on or before the day."""
    days = source_days(registry, cfg.start, cfg.end, cfg.weekdays).select("source", "day")
    return label_days(days, refresh_days(loads, cfg), cfg).select(
        "source", "day", "last_refresh_day", "days_since_refresh"
    )


def build_panel(
    agreements: DataFrame,
    agents: DataFrame,
    rules: DataFrame,
    loads: DataFrame,
    registry: DataFrame,
    cfg: C.PanelConfig = C.DEFAULT_PANEL,
    dense: bool = True,
) -> DataFrame:
    """The ten-column hourly panel.

    ``dense`` keeps every active source x weekday x hour; otherwise hours whose own count
    is zero are left out, while day totals and running totals keep their dense values.
    """
    counts = hourly_distinct_count(counted_agreements(agreements, agents, rules, cfg))
    days = label_days(source_days(registry, cfg.start, cfg.end, cfg.weekdays), refresh_days(loads, cfg), cfg)
    grid = with_hours(days, cfg.first_hour, cfg.last_hour)
    panel = grid.join(counts, ["source", "day", "hour"], "left").withColumn(
        "band", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    panel = day_total_and_running(panel, "band").withColumn(
        "cum_share", cumulative_share(F.col("cum_count"), F.col("day_total"))
    )
    if not dense:
        panel = panel.where(F.col("band") > 0)
    return panel.select(
        "source",
        "day",
        F.col("hour").cast("int").alias("hour"),
        F.col("weekday").cast("int").alias("weekday"),
        F.col("day_total").cast("bigint").alias("day_total"),
        F.col("cum_count").cast("bigint").alias("cum_count"),
        F.col("cum_share").cast("double").alias("cum_share"),
        "last_refresh_day",
        "days_since_refresh",
        "regime",
    )


def filter_reconciliation(
    agreements: DataFrame, agents: DataFrame, rules: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL
) -> DataFrame:
    """Per (source, day): valid ids before the agent join, after it, and after the filter.

    Ids are first reduced to one row per (source, day, agreement_id) carrying whether any
    of its rows joined an agent and whether any was kept; the day counts are then plain
    sums, so no multi-distinct expansion is needed.
    """
    rows = filter_date_window(agreements, "issued_at", cfg.start, cfg.end)
    rows = filter_business_hours(filter_valid_agreements(rows, cfg.statuses, cfg.installment), "issued_at", cfg.first_hour, cfg.last_hour)
    kept = kept_agent_keys(agents, rules).withColumn("_kept", F.lit(True))
    known = agents.select("source", "agent_id").distinct().join(kept, ["source", "agent_id"], "left").withColumn("_joined", F.lit(True))
    ids = (
        rows.select("source", F.to_date("issued_at").alias("day"), "agreement_id", "agent_id")
        .join(known, ["source", "agent_id"], "left")
        .groupBy("source", "day", "agreement_id")
        .agg(
            F.max(F.coalesce("_joined", F.lit(False)).cast("int")).alias("joined"),
            F.max(F.coalesce("_kept", F.lit(False)).cast("int")).alias("kept"),
        )
    )
    return (
        ids.groupBy("source", "day")
        .agg(
            F.count(F.lit(1)).alias("all_n"),
            F.sum("joined").cast("bigint").alias("joined_n"),
            F.sum("kept").cast("bigint").alias("kept_n"),
        )
        .withColumn("gap", F.col("all_n") - F.col("kept_n"))
    )


# --- storage ------------------------------------------------------------------------------


def write_panel(panel: DataFrame, path: str) -> None:
    """Write a panel as a Parquet table partitioned by day, one file per day."""
    panel.repartition("day").write.mode("overwrite").partitionBy("day").parquet(path)


def replace_days(panel: DataFrame, path: str) -> None:
    """Overwrite exactly the day partitions present in ``panel``; other days stay as they are.

    Dynamic partition overwrite makes a rerun of the same window, or a rerun after a stop,
    leave the same table: each written day is replaced as a whole.
    """
    (
        panel.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def ordered_panel(panel: DataFrame, limit: int | None = None) -> DataFrame:
    """The panel sorted by (source, day, hour); with ``limit``, only its first rows, as a preview.

    The sort is a range-partitioned global sort; a limit after it keeps a per-task top-n
    before the single final merge, so a preview never gathers the panel in one task.
    """
    rows = panel.orderBy("source", "day", "hour")
    return rows.limit(limit) if limit is not None else rows


# --- jobs on stored input tables ------------------------------------------------------------


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "agreements"),
        read_table(spark, root, "agents"),
        read_table(spark, root, "exclusion_rules"),
        read_table(spark, root, "loads"),
        read_table(spark, root, "source_registry"),
    )


def panel_from_tables(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL, dense: bool = True) -> DataFrame:
    return build_panel(*_inputs(spark, root), cfg=cfg, dense=dense)


def build_panel_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Build the dense panel, store it partitioned by day, and return the stored table."""
    path = run_folder(spark, "panel")
    write_panel(panel_from_tables(spark, root, cfg), path)
    return read_panel(spark, path)


def build_sparse_panel_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """The panel without zero-count hours; totals keep their dense values."""
    return panel_from_tables(spark, root, cfg, dense=False)


def replace_panel_days_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Daily re-extraction: store an initial panel, then replace a window of days in place."""
    cfg = job.panel
    path = run_folder(spark, "stored_panel")
    write_panel(panel_from_tables(spark, root, cfg.with_window(cfg.start, job.initial_end)), path)
    window = cfg.with_window(job.replace_start, cfg.end)
    replace_days(panel_from_tables(spark, root, window), path)
    return read_panel(spark, path)


def hourly_distinct_count_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    agreements, agents, rules, _, _ = _inputs(spark, root)
    return hourly_distinct_count(counted_agreements(agreements, agents, rules, cfg)).select(
        "source", "day", F.col("hour").cast("int").alias("hour"), F.col("n").cast("bigint").alias("n")
    )


def refresh_days_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    return refresh_days(read_table(spark, root, "loads"), cfg)


def asof_last_refresh_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    return asof_last_refresh(read_table(spark, root, "loads"), read_table(spark, root, "source_registry"), cfg)


def filter_reconciliation_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    agreements, agents, rules, _, _ = _inputs(spark, root)
    return filter_reconciliation(agreements, agents, rules, cfg)


def flag_operating_time_table(spark: SparkSession, root: str) -> DataFrame:
    return flag_operating_time(read_table(spark, root, "agreements"))


def filter_excluded_agents_table(spark: SparkSession, root: str) -> DataFrame:
    return filter_excluded_agents(read_table(spark, root, "agents"), read_table(spark, root, "exclusion_rules"))


def export_panel_csv_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Publish the built panel as headerless ';' text with a decimal comma; return the lines.

    Every run replaces the export that readers of the shared folder see; one that stops half-way
    leaves them the old one.
    """
    panel = materialize(panel_from_tables(spark, root, cfg), "panel")
    return write_panel_csv(panel, next_version(spark, f"{checkpoint_root(spark)}/pacekit/published/panel_export"))


def ordered_panel_table(spark: SparkSession, root: str, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """The built panel by source, day and hour, for readers that depend on the order of rows."""
    return ordered_panel(build_panel_table(spark, root, cfg))
