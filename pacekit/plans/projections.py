"""Day-close projections from median shares, and the studies that compare them.

A projection divides the running count by the median share of the day that the hour has
reached in comparable training rows.  Lookups are fitted on the training days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import regime_merge, safe_pct_change
from pacekit.operators import metrics, splits
from pacekit.operators.lookups import (
    join_cells,
    level_cells,
    lookup_share_with_fallback,
    median_band_lookup,
    median_share_lookup,
    predict_band_median,
    projection,
)
from pacekit.plans.features import build_features, cell_counts, export_panel, sparsity_summary


def holdout(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """The export panel with its holdout role (last ``holdout_days`` days are test)."""
    return splits.holdout_split(export_panel(spark, root), job.holdout_days)


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("role") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.where(F.col("role") == "test")


def project_close(split: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Baseline projection keyed by (hour, regime): cum_count / median share."""
    lookup = lookup if lookup is not None else median_share_lookup(_train(split))
    cells = level_cells(lookup, "hour_regime", ["hour", "regime"], "share", "_c_")
    rows = join_cells(_test(split), cells, ["hour", "regime"], "_c_")
    return rows.select(
        "source",
        "day",
        "hour",
        "regime",
        F.col("day_total").alias("actual"),
        projection(F.col("cum_count"), F.col("_c_share")).alias("pred"),
        F.col("cum_share"),
    )


def project_close_two_regimes(split: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Projection keyed by (hour, merged regime): recent against steady."""
    lookup = lookup if lookup is not None else median_share_lookup(_train(split))
    cells = level_cells(lookup, "hour_merged", ["hour", "regime"], "share", "_c_")
    rows = _test(split).withColumn("merged", regime_merge(F.col("regime")))
    cells = cells.withColumnRenamed("_c_regime", "_c_merged")
    rows = join_cells(rows, cells, ["hour", "merged"], "_c_")
    return rows.select(
        "source",
        "day",
        "hour",
        "merged",
        F.col("day_total").alias("actual"),
        projection(F.col("cum_count"), F.col("_c_share")).alias("pred"),
        F.col("cum_share"),
    )


def project_close_weekday(split: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Projection keyed by (hour, regime, weekday), falling back to (hour, regime)."""
    lookup = lookup if lookup is not None else median_share_lookup(_train(split))
    rows = lookup_share_with_fallback(
        _test(split),
        lookup,
        [("hour_regime_weekday", ["hour", "regime", "weekday"]), ("hour_regime", ["hour", "regime"])],
    )
    return rows.select(
        "source",
        "day",
        "hour",
        F.col("day_total").alias("actual"),
        projection(F.col("cum_count"), F.col("share")).alias("pred"),
        (F.col("level") != "hour_regime_weekday").alias("fallback"),
        F.col("cum_share"),
    )


def hour_share_projection(train: DataFrame, test: DataFrame) -> DataFrame:
    """Projection keyed by hour alone, with shares from ``train``."""
    cells = train.where(F.col("cum_share").isNotNull()).groupBy("hour").agg(F.median("cum_share").alias("_share"))
    return test.join(F.broadcast(cells), "hour", "left").withColumn(
        "pred", projection(F.col("cum_count"), F.col("_share"))
    )


def short_window(panel: DataFrame, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Rows from the short window's first day; its first ``train_days`` days train, the rest test."""
    rows = panel.where(F.col("day") >= F.lit(str(job.short_window_start)).cast("date"))
    days = splits.ranked_days(rows)
    role = F.when(F.col("day_idx") < job.short_window_train_days, "train").otherwise("test")
    return rows.join(days.select("day", role.alias("role")), "day", "left")


def project_close_hour_only(split: DataFrame) -> DataFrame:
    rows = hour_share_projection(_train(split), _test(split))
    return rows.select("source", "day", "hour", F.col("day_total").alias("actual"), "pred")


def project_close_auto(split: DataFrame, min_days: int = 30, min_age: int = 16) -> DataFrame:
    """Hour-only when the train part is short or its last day is close to a refresh.

    The mode is a scalar subquery over the train rows, evaluated once for the whole plan.
    """
    train = _train(split)
    last_day = train.select(F.max("day")).scalar()
    n_days = train.select(F.count_distinct("day")).scalar()
    youngest = train.where(F.col("day") == last_day).select(F.min("days_since_refresh")).scalar()
    mode = F.when((n_days < min_days) | (youngest < min_age), F.lit("hour")).otherwise(F.lit("regime"))
    by_regime = project_close(split).select("source", "day", "hour", F.col("pred").alias("_p_regime"))
    by_hour = hour_share_projection(train, _test(split)).select(
        "source", "day", "hour", F.col("day_total").alias("actual"), F.col("pred").alias("_p_hour")
    )
    rows = by_hour.join(by_regime, ["source", "day", "hour"], "left").withColumn("mode", mode)
    return rows.select(
        "source",
        "day",
        "hour",
        "mode",
        "actual",
        F.when(F.col("mode") == "hour", F.col("_p_hour")).otherwise(F.col("_p_regime")).alias("pred"),
    )


# --- registered jobs -----------------------------------------------------------------------


def median_band_lookup_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    feats = build_features(export_panel(spark, root), job.positive_source)
    return median_band_lookup(_train(splits.holdout_split(feats, job.holdout_days)))


def median_share_lookup_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return median_share_lookup(_train(holdout(spark, root, job)))


def predict_band_median_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    feats = splits.holdout_split(build_features(export_panel(spark, root), job.positive_source), job.holdout_days)
    lookup = median_band_lookup(_train(feats))
    return predict_band_median(_test(feats), lookup).select(
        "source", "day", "hour", "regime", F.col("band_count").alias("actual"), "pred", "level"
    )


def lookup_with_fallback_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    split = holdout(spark, root, job)
    rows = lookup_share_with_fallback(
        _test(split),
        median_share_lookup(_train(split)),
        [
            ("hour_regime_weekday", ["hour", "regime", "weekday"]),
            ("hour_regime", ["hour", "regime"]),
            ("hour", ["hour"]),
        ],
    )
    return rows.select("source", "day", "hour", "share", "level")


def project_close_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return project_close(holdout(spark, root, job)).drop("cum_share")


def project_close_two_regimes_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return project_close_two_regimes(holdout(spark, root, job)).drop("cum_share")


def project_close_weekday_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return project_close_weekday(holdout(spark, root, job)).drop("cum_share")


def project_close_hour_only_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return project_close_hour_only(short_window(export_panel(spark, root), job))


def project_close_auto_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return project_close_auto(holdout(spark, root, job))


def _paired(three: DataFrame, other: DataFrame, other_name: str = "pred_other") -> DataFrame:
    keys = ["source", "day", "hour"]
    return three.select(*keys, "actual", "cum_share", F.col("pred").alias("pred_three")).join(
        other.select(*keys, F.col("pred").alias(other_name), *[c for c in other.columns if c == "fallback"]),
        keys,
        "inner",
    )


def regime_merge_rows(split: DataFrame) -> DataFrame:
    """Holdout test rows with a positive share where both three- and two-regime preds exist."""
    lookup = median_share_lookup(_train(split))
    rows = _paired(project_close(split, lookup), project_close_two_regimes(split, lookup), "pred_two")
    return rows.where(
        (F.col("cum_share") > 0) & F.col("pred_three").isNotNull() & F.col("pred_two").isNotNull() & F.col("actual").isNotNull()
    ).withColumn(
        "d", F.abs(F.col("pred_three") - F.col("actual")) - F.abs(F.col("pred_two") - F.col("actual"))
    )


def weekday_rows(split: DataFrame) -> DataFrame:
    lookup = median_share_lookup(_train(split))
    rows = _paired(project_close(split, lookup), project_close_weekday(split, lookup), "pred_weekday")
    return rows.where(
        (F.col("cum_share") > 0) & F.col("pred_three").isNotNull() & F.col("pred_weekday").isNotNull() & F.col("actual").isNotNull()
    ).withColumn(
        "d", F.abs(F.col("pred_three") - F.col("actual")) - F.abs(F.col("pred_weekday") - F.col("actual"))
    )


def paired_t_test_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return metrics.paired_t_test(regime_merge_rows(holdout(spark, root, job)), "d")


def _mae_mape(rows: DataFrame, pred: str, prefix: str) -> list:
    err = F.abs(F.col(pred) - F.col("actual"))
    rel = err / F.when(F.col("actual") < 1, F.lit(1)).otherwise(F.col("actual"))
    return [F.avg(err).alias(f"mae_{prefix}"), (F.lit(100.0) * F.avg(rel)).alias(f"mape_{prefix}")]


def regime_merge_verdict(mae, mape, delta_pct):
    return (
        F.when((mae < 10) & (mape < 20) & (delta_pct <= 5), F.lit("simplify"))
        .when((mae >= 10) | (mape >= 20), F.lit("keep_out_of_thresholds"))
        .otherwise(F.lit("keep_degraded"))
    )


def gate_regime_merge(rows: DataFrame) -> DataFrame:
    """Simplify to two regimes if MAE < 10, MAPE < 20 and delta_pct <= 5."""
    stats = rows.agg(*_mae_mape(rows, "pred_two", "two"), *_mae_mape(rows, "pred_three", "three"))
    delta = safe_pct_change(F.col("mae_two"), F.col("mae_three"))
    return stats.select(
        F.col("mae_two").alias("mae"),
        F.col("mape_two").alias("mape"),
        delta.alias("delta_pct"),
        regime_merge_verdict(F.col("mae_two"), F.col("mape_two"), delta).alias("verdict"),
    )


def gate_regime_merge_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return gate_regime_merge(regime_merge_rows(holdout(spark, root, job)))


def regime_merge_study(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Does a two-regime share lookup forecast the day close as well as three regimes?"""
    panel = export_panel(spark, root, quarantine=True)
    rows = regime_merge_rows(splits.holdout_split(panel, job.holdout_days))
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *_mae_mape(rows, "pred_three", "three"),
        *_mae_mape(rows, "pred_two", "two"),
    )
    test = metrics.paired_t_test(rows, "d").select("t", "p")
    delta = safe_pct_change(F.col("mae_two"), F.col("mae_three"))
    t_p = test.select(F.struct("t", "p")).scalar()
    return stats.select(
        "n",
        "mae_three",
        "mape_three",
        "mae_two",
        "mape_two",
        delta.alias("delta_pct"),
        t_p["t"].alias("t"),
        t_p["p"].alias("p"),
        regime_merge_verdict(F.col("mae_two"), F.col("mape_two"), delta).alias("verdict"),
    )


def weekday_verdict(delta_pct, thin_share):
    return (
        F.when((delta_pct <= -5) & (thin_share <= 0.10), F.lit("adopt"))
        .when(delta_pct > -5, F.lit("keep_too_little_gain"))
        .otherwise(F.lit("keep_too_sparse"))
    )


def gate_weekday_key(rows: DataFrame, panel: DataFrame, possible: int = 180) -> DataFrame:
    """Adopt weekday as a key if MAE improves by 5% and at most 10% of cells are thin."""
    thin = sparsity_summary(cell_counts(panel), possible).select("under_5").scalar()
    stats = rows.agg(*_mae_mape(rows, "pred_weekday", "weekday"), *_mae_mape(rows, "pred_three", "three"))
    delta = safe_pct_change(F.col("mae_weekday"), F.col("mae_three"))
    share = thin / F.lit(float(possible))
    return stats.select(delta.alias("delta_pct"), share.alias("thin_share"), weekday_verdict(delta, share).alias("verdict"))


def gate_weekday_key_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    panel = export_panel(spark, root)
    return gate_weekday_key(weekday_rows(splits.holdout_split(panel, job.holdout_days)), panel)


def weekday_key_study(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, possible: int = 180) -> DataFrame:
    """Is weekday worth adding as a third share-lookup key?"""
    panel = export_panel(spark, root, quarantine=True)
    rows = weekday_rows(splits.holdout_split(panel, job.holdout_days))
    thin = sparsity_summary(cell_counts(panel), possible).select("under_5").scalar()
    t_p = metrics.paired_t_test(rows, "d").select(F.struct("t", "p")).scalar()
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("pred_three") - F.col("actual"))).alias("mae_two_key"),
        F.avg(F.abs(F.col("pred_weekday") - F.col("actual"))).alias("mae_three_key"),
        F.count_if(F.col("fallback")).alias("n_fallback"),
    )
    delta = safe_pct_change(F.col("mae_three_key"), F.col("mae_two_key"))
    share = thin / F.lit(float(possible))
    return stats.select(
        "n",
        "mae_two_key",
        "mae_three_key",
        "n_fallback",
        t_p["t"].alias("t"),
        t_p["p"].alias("p"),
        thin.alias("thin_cells"),
        weekday_verdict(delta, share).alias("verdict"),
    )


def compare_overall_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Each challenger projection against the (hour, regime) baseline on the holdout days."""
    split = holdout(spark, root, job)
    lookup = median_share_lookup(_train(split))
    keys = ["source", "day", "hour"]
    base = project_close(split, lookup).select(*keys, "actual", F.col("pred").alias("base"))
    chals = {
        "two_regimes": project_close_two_regimes(split, lookup),
        "weekday": project_close_weekday(split, lookup),
        "auto": project_close_auto(split),
    }
    out = None
    for name, df in chals.items():
        rows = base.join(df.select(*keys, F.col("pred").alias("chal")), keys, "inner")
        part = metrics.compare_pair(rows, "base", "chal").select(F.lit(name).alias("challenger"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def scoped_lookups(train_panel: DataFrame, train_features: DataFrame) -> DataFrame:
    """Band and share medians per source and for all sources summed ('all').

    The 'all' rows sum band_count, cum_count and day_total over sources per (day, hour),
    and take the regime of the source refreshed most recently.
    """
    rows = train_panel.join(
        train_features.select("source", "day", "hour", "band_count"), ["source", "day", "hour"], "inner"
    )
    per_source = rows.select(
        F.col("source").alias("scope"), "day", "hour", "regime", "band_count", F.col("cum_share").alias("share")
    )
    youngest = F.min_by(F.col("regime"), F.coalesce(F.col("days_since_refresh"), F.lit(2**31 - 1)))
    summed = (
        rows.groupBy("day", "hour")
        .agg(
            F.sum("band_count").alias("band_count"),
            F.sum("cum_count").alias("_cum"),
            F.sum("day_total").alias("_total"),
            F.min("days_since_refresh").alias("_age"),
            youngest.alias("_regime"),
        )
        .select(
            F.lit("all").alias("scope"),
            "day",
            "hour",
            F.when(F.col("_age").isNull(), F.lit(C.STEADY)).otherwise(F.col("_regime")).alias("regime"),
            "band_count",
            F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.col("_cum") / F.col("_total")).alias("share"),
        )
    )
    both = per_source.unionByName(summed)
    return both.groupBy("scope", "hour", "regime").agg(
        F.bround(F.median("band_count"), 0).cast("bigint").alias("median_band"),
        F.median("share").alias("median_share"),
        F.count(F.lit(1)).alias("n"),
    )


def scoped_lookups_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    panel = export_panel(spark, root)
    split = splits.holdout_split(panel, job.holdout_days)
    feats = build_features(panel, job.positive_source)
    return scoped_lookups(_train(split), feats)


def iqr_coverage_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    feats = splits.holdout_split(build_features(export_panel(spark, root), job.positive_source), job.holdout_days)
    return metrics.iqr_coverage(_train(feats), _test(feats))

