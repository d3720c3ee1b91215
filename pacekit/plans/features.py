"""The export panel, the hourly model's feature table, and panel diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import source_indicator, weekday_cos, weekday_sin
from pacekit.operators import splits
from pacekit.operators.windows import band_from_cumulative, cumulative_lag, day_index, early_hours_total
from pacekit.session import run_folder
from pacekit.sources.panel_export import parse_panel_lines
from pacekit.sources.tables import read_table

FEATURE_COLUMNS = (
    "source",
    "day",
    "hour",
    "day_idx",
    "regime",
    "band_count",
    "days_since_refresh",
    "weekday_sin",
    "weekday_cos",
    "cum_lag",
    "source_flag",
    "early_total",
)


def export_panel(spark: SparkSession, root: str, quarantine: bool = False) -> DataFrame:
    """Parse the legacy panel exports; with ``quarantine``, write rejected lines beside the run."""
    panel, rejected = parse_panel_lines(read_table(spark, root, "panel_lines"))
    if quarantine:
        rejected.write.mode("overwrite").parquet(run_folder(spark, "panel_rejects"))
    return panel


def parse_panel_exports_table(spark: SparkSession, root: str) -> DataFrame:
    return export_panel(spark, root, quarantine=True)


def band_from_cumulative_table(spark: SparkSession, root: str) -> DataFrame:
    return band_from_cumulative(export_panel(spark, root)).select(
        "source", "day", "hour", "cum_count", "band_count", "raw_negative"
    )


def build_features(
    panel: DataFrame,
    positive_source: str = C.DEFAULT_JOB.positive_source,
    imputed_days: int = C.IMPUTED_DAYS_SINCE,
    keep: tuple = (),
) -> DataFrame:
    """Target ``band_count`` and the seven features of the hourly model per panel row.

    Rows without a running total or weekday are dropped first.  All day-level windows share
    one (source, day) partitioning.  ``was_imputed`` marks rows whose refresh age was unknown.
    """
    rows = panel.where(F.col("cum_count").isNotNull() & F.col("weekday").isNotNull())
    rows = band_from_cumulative(rows)
    rows = cumulative_lag(rows)
    rows = early_hours_total(rows)
    rows = day_index(rows)
    return rows.select(
        "source",
        "day",
        "hour",
        "day_idx",
        "regime",
        "band_count",
        F.coalesce("days_since_refresh", F.lit(imputed_days)).cast("int").alias("days_since_refresh"),
        weekday_sin(F.col("weekday")).alias("weekday_sin"),
        weekday_cos(F.col("weekday")).alias("weekday_cos"),
        "cum_lag",
        source_indicator(F.col("source"), positive_source).alias("source_flag"),
        "early_total",
        F.col("days_since_refresh").isNull().alias("was_imputed"),
        *keep,
    )


def build_features_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """The feature table; the number of imputed refresh ages is written as a one-row report."""
    features = build_features(export_panel(spark, root), job.positive_source)
    report = features.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("was_imputed")).alias("n_imputed_days_since")
    )
    report.write.mode("overwrite").parquet(run_folder(spark, "feature_report"))
    return features.select(*FEATURE_COLUMNS)


# --- splits over the export panel ----------------------------------------------------------


def holdout_split_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return splits.holdout_split(export_panel(spark, root), job.holdout_days).select("source", "day", "hour", "role")


def head_split_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return splits.head_split(export_panel(spark, root), job.head_train_days, job.head_test_days).select(
        "source", "day", "hour", "role"
    )


def walk_forward_folds_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return splits.walk_forward_folds(export_panel(spark, root), job.n_folds, job.fold_size)


def split_integrity_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    panel = export_panel(spark, root)
    split = splits.head_days(panel, job.head_train_days, job.head_test_days)
    return splits.split_integrity(panel, split)


# --- panel diagnostics ---------------------------------------------------------------------


def cell_counts(panel: DataFrame, keys: tuple = ("hour", "regime", "weekday"), thin_below: int = 5) -> DataFrame:
    """Rows per present lookup cell, flagging cells with fewer than ``thin_below`` rows."""
    return (
        panel.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("thin", F.col("n") < thin_below)
    )


def sparsity_summary(cells: DataFrame, possible: int = 180) -> DataFrame:
    """Possible, present and absent cells, thin cells and the spread of rows per cell."""
    n = F.col("n")
    return cells.agg(
        F.lit(possible).cast("int").alias("possible"),
        F.count(F.lit(1)).alias("present"),
        (F.lit(possible) - F.count(F.lit(1))).cast("bigint").alias("absent"),
        F.count_if(n < 5).alias("under_5"),
        F.count_if(n < 10).alias("under_10"),
        F.min(n).alias("min_n"),
        F.percentile(n, 0.25).alias("q1_n"),
        F.percentile(n, 0.5).alias("median_n"),
        F.percentile(n, 0.75).alias("q3_n"),
        F.max(n).alias("max_n"),
        F.avg(n).alias("mean_n"),
    )


def cell_mean_vs_median(features: DataFrame) -> DataFrame:
    """Mean beside exact median of hourly counts per (hour, regime)."""
    b = F.col("band_count")
    return (
        features.where(b.isNotNull())
        .groupBy("hour", "regime")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(b).alias("mean"), F.median(b).alias("median"))
        .withColumn("gap", F.col("mean") - F.col("median"))
    )


def dataset_profile(features: DataFrame, panel: DataFrame) -> DataFrame:
    """Profile overall ('all') and per regime: rows, days, span, sources, NULLs, band spread."""
    nulls = panel.select(
        "source", "day", "hour", F.col("last_refresh_day").isNull().cast("int").alias("_null_refresh")
    )
    rows = features.join(nulls, ["source", "day", "hour"], "left").withColumn(
        "grp", F.explode(F.array(F.lit("all"), F.col("regime")))
    )
    return (
        rows.where(F.col("grp").isNotNull())
        .groupBy("grp")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("day").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sort_array(F.collect_set("source")).alias("sources"),
            F.coalesce(F.sum("_null_refresh"), F.lit(0)).cast("bigint").alias("null_refresh"),
            F.min("band_count").alias("min_band"),
            F.median("band_count").alias("median_band"),
            F.max("band_count").alias("max_band"),
        )
    )


def cell_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return cell_counts(export_panel(spark, root))


def sparsity_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return sparsity_summary(cell_counts(export_panel(spark, root)))


def cell_mean_vs_median_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return cell_mean_vs_median(build_features(export_panel(spark, root), job.positive_source))


def dataset_profile_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    panel = export_panel(spark, root)
    return dataset_profile(build_features(panel, job.positive_source), panel)


def data_quality_report(panel: DataFrame, holdout_days: int = 30, possible_cells: int = 180) -> DataFrame:
    """One row per data check: how many rows fail it, out of how many, and whether it passed.

    The row-level checks are counted in a single aggregation over the panel; the lookup
    coverage check joins holdout test rows to the train (hour, regime) cells.
    """
    rows = band_from_cumulative(splits.holdout_split(panel, holdout_days))
    train_cells = (
        rows.where(F.col("role") == "train").select("hour", "regime").distinct().withColumn("_covered", F.lit(True))
    )
    rows = rows.join(
        train_cells,
        (rows["hour"].eqNullSafe(train_cells["hour"])) & (rows["regime"].eqNullSafe(train_cells["regime"])),
        "left",
    ).drop(train_cells["hour"]).drop(train_cells["regime"])
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw_negative")).alias("negative_increment"),
        F.count_if(F.col("last_refresh_day").isNull()).alias("null_refresh"),
        F.count_if((F.col("role") == "test") & F.col("_covered").isNull()).alias("uncovered_two_key"),
        F.count_if(F.dayofweek("day").isin(1, 7)).alias("weekend_rows"),
        F.count_if(~F.col("hour").between(C.FIRST_HOUR, C.LAST_HOUR)).alias("hour_out_of_range"),
    )
    row_checks = ("negative_increment", "null_refresh", "uncovered_two_key", "weekend_rows", "hour_out_of_range")
    checks = stats.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("n"), F.col("rows").alias("total")) for c in row_checks])
        ).alias("c")
    ).select("c.*")
    thin = sparsity_summary(cell_counts(panel), possible_cells).select(
        F.lit("thin_three_key").alias("check"),
        F.col("under_5").alias("n"),
        F.lit(possible_cells).cast("bigint").alias("total"),
    )
    checks = checks.unionByName(thin)
    return checks.withColumn("passed", F.col("n") == 0)


def data_quality_report_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return data_quality_report(export_panel(spark, root), job.holdout_days)
