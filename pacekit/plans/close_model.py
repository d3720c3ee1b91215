"""Model B: the day's total, forecast by nearest neighbours against the share projection.

The blocked model searches neighbours among training rows of the same (hour, regime); the
global model adds the scaled hour as a feature and searches all training rows.  Both take
the exact median day total of the neighbours and fall back to the share projection when
too few candidates exist.  A short recent window gets its own hour-only and two-feature
variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import safe_pct_change
from pacekit.operators import splits
from pacekit.operators.lookups import projection
from pacekit.operators.neighbours import block_sizes, knn_join
from pacekit.operators.scaling import apply_minmax_scaler, fit_minmax_scaler, fixed_range
from pacekit.plans.features import build_features, export_panel
from pacekit.plans.projections import hour_share_projection, short_window
from pacekit.session import materialize

KEYS = ["source", "day", "hour"]
Q_KEY = ["q_source", "q_day", "q_hour"]
T_KEY = ["t_source", "t_day", "t_hour"]
MINMAX = ["days_since_refresh", "cum_count"]
# Stands in for a NULL regime in block keys, so that NULL regimes form a block of their own.
_NULL_BLOCK = "\u0000"


def head_rows(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Export panel rows with their head-split role and an imputed refresh age."""
    panel = export_panel(spark, root)
    split = splits.head_split(panel, job.head_train_days, job.head_test_days)
    split = split.withColumn(
        "days_since_refresh", F.coalesce("days_since_refresh", F.lit(C.IMPUTED_DAYS_SINCE)).cast("int")
    )
    return materialize(split, "head_rows")


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("role") == "train")


def _test(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("role") == "test")


def with_minmax(rows: DataFrame, features=MINMAX) -> DataFrame:
    """Min-max scale ``features`` with train bounds, clipped to [0, 1] (suffix ``_mm``)."""
    return apply_minmax_scaler(rows, fit_minmax_scaler(_train(rows), features), features)


def share_baseline(rows: DataFrame) -> DataFrame:
    """Test rows with ``pred_base`` = cum_count / median train share of their (hour, regime)."""
    cells = (
        _train(rows)
        .where(F.col("cum_share").isNotNull())
        .groupBy("hour", "regime")
        .agg(F.median("cum_share").alias("_share"))
        .select(F.col("hour").alias("_h"), F.col("regime").alias("_r"), "_share")
    )
    test = _test(rows)
    joined = test.join(
        F.broadcast(cells), (test["hour"] == cells["_h"]) & test["regime"].eqNullSafe(cells["_r"]), "left"
    )
    return joined.drop("_h", "_r").withColumn("pred_base", projection(F.col("cum_count"), F.col("_share"))).drop("_share")


def _q(rows: DataFrame, feats, block=()) -> DataFrame:
    return rows.select(*block, *[F.col(a).alias(b) for a, b in zip(KEYS, Q_KEY)], *feats)


def _t(rows: DataFrame, feats, block=()) -> DataFrame:
    return rows.select(*block, *[F.col(a).alias(b) for a, b in zip(KEYS, T_KEY)], *feats)


def _block_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_regime_block", F.coalesce(F.col("regime"), F.lit(_NULL_BLOCK)))


def blocked_neighbours(scaled: DataFrame, k: int = 10) -> DataFrame:
    """k nearest train rows within the same (hour, regime), with each block's size."""
    feats = [f"{c}_mm" for c in MINMAX]
    rows = _block_key(scaled)
    block = ["hour", "_regime_block"]
    neigh = knn_join(_q(_test(rows), feats, block), _t(_train(rows), feats, block), feats, k, Q_KEY, T_KEY, block)
    sizes = block_sizes(_train(rows), block)
    return neigh.join(F.broadcast(sizes), block, "inner").drop("hour", "_regime_block")


def knn_close_blocked(scaled: DataFrame, k: int = 10) -> DataFrame:
    """Median neighbour day total within the block, else the share projection."""
    neigh = blocked_neighbours(scaled, k)
    totals = _t(_train(scaled), ["day_total"])
    medians = (
        neigh.join(totals, T_KEY, "inner")
        .groupBy(*Q_KEY)
        .agg(F.median("day_total").alias("_knn"), F.max("block_size").alias("block_size"))
        .select(*[F.col(a).alias(b) for a, b in zip(Q_KEY, KEYS)], "_knn", "block_size")
    )
    rows = share_baseline(scaled).join(medians, KEYS, "left")
    use_knn = F.coalesce(F.col("block_size"), F.lit(0)) >= k
    return rows.select(
        *KEYS,
        "regime",
        "cum_count",
        F.col("day_total").alias("actual"),
        F.when(use_knn, F.col("_knn")).otherwise(F.col("pred_base")).alias("pred"),
        F.when(use_knn, F.lit("knn")).otherwise(F.lit("fallback")).alias("method"),
        "pred_base",
    )


def knn_close_global(scaled: DataFrame, k: int = 10) -> DataFrame:
    """Median neighbour day total over (scaled hour, refresh age, running count)."""
    rows = scaled.withColumn("hour_fx", fixed_range(F.col("hour")))
    feats = ["hour_fx", *[f"{c}_mm" for c in MINMAX]]
    neigh = knn_join(_q(_test(rows), feats), _t(_train(rows), feats), feats, k, Q_KEY, T_KEY)
    totals = _t(_train(rows), ["day_total"])
    medians = (
        neigh.join(totals, T_KEY, "inner")
        .groupBy(*Q_KEY)
        .agg(F.median("day_total").alias("_knn"))
        .select(*[F.col(a).alias(b) for a, b in zip(Q_KEY, KEYS)], "_knn")
    )
    n_train = block_sizes(_train(rows), []).select("block_size").scalar()
    enough = F.coalesce(n_train, F.lit(0)) >= k
    out = share_baseline(scaled).join(medians, KEYS, "left")
    return out.select(
        *KEYS,
        "regime",
        F.col("day_total").alias("actual"),
        F.when(enough, F.col("_knn")).otherwise(F.col("pred_base")).alias("pred"),
        F.when(enough, F.lit("knn")).otherwise(F.lit("fallback")).alias("method"),
        "pred_base",
    )


def gate_close_model(scored: DataFrame, max_mae: float = 9.85, max_delta_pct: float = -5.0, min_regimes: int = 2) -> DataFrame:
    """Promote the challenger if MAE < 9.85, delta_pct <= -5 and two regimes improve."""
    rows = scored.where(F.col("actual").isNotNull() & F.col("pred").isNotNull() & F.col("pred_base").isNotNull())
    err_c = F.abs(F.col("pred") - F.col("actual"))
    err_b = F.abs(F.col("pred_base") - F.col("actual"))
    by_regime = rows.groupBy("regime").agg(F.avg(err_c).alias("c"), F.avg(err_b).alias("b"))
    improved = by_regime.agg(F.count_if(F.col("c") < F.col("b")).cast("int")).scalar()
    by_hour = rows.groupBy("hour").agg(F.avg(err_c).alias("c"), F.avg(err_b).alias("b"))
    degraded = by_hour.agg(F.sort_array(F.collect_list(F.when(F.col("c") > F.col("b"), F.col("hour"))))).scalar()
    stats = rows.agg(F.avg(err_c).alias("mae"), F.avg(err_b).alias("_mae_base"))
    delta = safe_pct_change(F.col("mae"), F.col("_mae_base"))
    promote = (F.col("mae") < max_mae) & (F.col("delta_pct") <= max_delta_pct) & (F.col("regimes_improved") >= min_regimes)
    return stats.select("mae", delta.alias("delta_pct"), improved.alias("regimes_improved"), degraded.alias("degraded_hours")).select(
        "mae",
        "delta_pct",
        "regimes_improved",
        F.coalesce(promote, F.lit(False)).alias("promote"),
        F.coalesce(F.col("degraded_hours"), F.array().cast("array<int>")).alias("degraded_hours"),
    )


# --- short recent window -------------------------------------------------------------------


def short_window_features(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Feature rows (with running count and day total) of the short window, with role."""
    feats = build_features(export_panel(spark, root), job.positive_source, keep=("cum_count", "day_total", "cum_share"))
    return materialize(short_window(feats, job), "short_window")


def knn_two_feature(rows: DataFrame, target: str = "band_count", k: int = 10) -> DataFrame:
    """Median ``target`` of the k nearest train rows on (scaled hour, min-max running count).

    With fewer than k training rows, the median ``target`` of the train rows of that hour.
    """
    scaled = apply_minmax_scaler(
        rows.withColumn("hour_fx", fixed_range(F.col("hour"))), fit_minmax_scaler(_train(rows), ["cum_count"]), ["cum_count"]
    )
    feats = ["hour_fx", "cum_count_mm"]
    neigh = knn_join(_q(_test(scaled), feats), _t(_train(scaled), feats), feats, k, Q_KEY, T_KEY)
    targets = _t(_train(scaled), [target])
    medians = (
        neigh.join(targets, T_KEY, "inner")
        .groupBy(*Q_KEY)
        .agg(F.median(target).alias("_knn"))
        .select(*[F.col(a).alias(b) for a, b in zip(Q_KEY, KEYS)], "_knn")
    )
    by_hour = _train(rows).groupBy("hour").agg(F.median(target).alias("_hour_median"))
    n_train = block_sizes(_train(scaled), []).select("block_size").scalar()
    enough = F.coalesce(n_train, F.lit(0)) >= k
    out = _test(rows).join(medians, KEYS, "left").join(F.broadcast(by_hour), "hour", "left")
    return out.select(
        *KEYS,
        F.col(target).alias("actual"),
        F.when(enough, F.col("_knn")).otherwise(F.col("_hour_median")).cast("double").alias("pred"),
    )


def short_window_panel(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Export panel rows of the short window, with role."""
    return materialize(short_window(export_panel(spark, root), job), "short_window_panel")


def short_window_models(panel_rows: DataFrame, feature_rows: DataFrame, k: int = 10) -> DataFrame:
    """Baseline, hour-only and two-feature predictions of the day total on the test rows.

    The two projections read the panel rows; the neighbour model reads the feature rows.
    """
    base = share_baseline(panel_rows).select(*KEYS, F.col("day_total").alias("actual"), F.col("pred_base").alias("baseline"))
    hour_only = hour_share_projection(_train(panel_rows), _test(panel_rows)).select(*KEYS, F.col("pred").alias("hour_only"))
    knn = knn_two_feature(feature_rows, "day_total", k).select(*KEYS, F.col("pred").alias("knn_2d"))
    return base.join(hour_only, KEYS, "left").join(knn, KEYS, "left")


def gate_short_window(models: DataFrame, margin: float = 0.95) -> DataFrame:
    """Pick the better challenger (tie to hour-only); promote it if below 95% of baseline MAE."""
    def mae(c: str):
        return F.avg(F.when(F.col(c).isNotNull() & F.col("actual").isNotNull(), F.abs(F.col(c) - F.col("actual"))))

    stats = models.agg(
        mae("baseline").alias("baseline_mae"), mae("hour_only").alias("hour_only_mae"), mae("knn_2d").alias("knn_2d_mae")
    )
    best = F.when(F.col("knn_2d_mae") < F.col("hour_only_mae"), F.lit("knn_2d")).otherwise(F.lit("hour_only"))
    best_mae = F.when(best == "knn_2d", F.col("knn_2d_mae")).otherwise(F.col("hour_only_mae"))
    verdict = (
        F.when(best_mae < F.lit(margin) * F.col("baseline_mae"), F.lit("promote"))
        .when(best_mae >= F.col("baseline_mae"), F.lit("keep_none_improves"))
        .otherwise(F.lit("keep_below_threshold"))
    )
    return stats.select("baseline_mae", "hour_only_mae", "knn_2d_mae", best.alias("best"), verdict.alias("verdict"))


# --- registered jobs -----------------------------------------------------------------------


def minmax_scale_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    feats = build_features(export_panel(spark, root), job.positive_source, keep=("cum_count",))
    rows = splits.head_split(feats, job.head_train_days, job.head_test_days).where(F.col("role").isin("train", "test"))
    bounds = fit_minmax_scaler(_train(rows), MINMAX)
    b = bounds.first()
    scaled = apply_minmax_scaler(rows, bounds, MINMAX)
    long = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.lit(b[f"lo_{c}"]).cast("double").alias("lo"),
                    F.lit(b[f"hi_{c}"]).cast("double").alias("hi"),
                    F.col(f"{c}_mm").alias("y"),
                )
                for c in MINMAX
            ]
        )
    )
    return scaled.select(*KEYS, long.alias("f")).select(*KEYS, "f.feature", "f.lo", "f.hi", "f.y")


def knn_join_blocked_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return blocked_neighbours(with_minmax(head_rows(spark, root, job)), job.close_k)


def knn_close_blocked_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return knn_close_blocked(with_minmax(head_rows(spark, root, job)), job.close_k).select(*KEYS, "actual", "pred", "method")


def knn_close_global_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return knn_close_global(with_minmax(head_rows(spark, root, job)), job.close_k).select(*KEYS, "actual", "pred", "method")


def gate_close_model_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return gate_close_model(knn_close_global(with_minmax(head_rows(spark, root, job)), job.close_k))


def _grouped_close(scored: DataFrame, aggs) -> DataFrame:
    rows = scored.withColumn("grp", F.explode(F.array(F.lit("all"), F.col("regime"))))
    return rows.where(F.col("grp").isNotNull()).groupBy("grp").agg(*aggs)


def blocked_knn_close_study(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Blocked model against the share projection, overall and per regime, with its gate."""
    rows = head_rows(spark, root, job)
    shared = splits.split_integrity(rows, splits.head_days(rows, job.head_train_days, job.head_test_days))
    if shared.where((F.col("check") == "shared") & ~F.col("ok")).count():
        raise RuntimeError("the head split shares days between train and test")
    scored = materialize(knn_close_blocked(with_minmax(rows), job.close_k), "blocked_close")
    gate = gate_close_model(scored).select("promote").scalar()
    ok = scored.where(F.col("actual").isNotNull() & F.col("pred").isNotNull() & F.col("pred_base").isNotNull())
    err_k = F.abs(F.col("pred") - F.col("actual"))
    err_b = F.abs(F.col("pred_base") - F.col("actual"))
    out = _grouped_close(
        ok,
        [
            F.count(F.lit(1)).alias("n"),
            F.avg(err_b).alias("mae_base"),
            F.avg(err_k).alias("mae_knn"),
            F.count_if(F.col("method") == "fallback").alias("n_fallback"),
        ],
    )
    return out.select(
        "grp", "n", "mae_base", "mae_knn", safe_pct_change(F.col("mae_knn"), F.col("mae_base")).alias("delta_pct"), "n_fallback", gate.alias("promote")
    )


def global_knn_close_study(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Global model against the share projection and the blocked model."""
    scaled = with_minmax(head_rows(spark, root, job))
    glob = materialize(knn_close_global(scaled, job.close_k), "global_close")
    blocked = knn_close_blocked(scaled, job.close_k).select(*KEYS, F.col("pred").alias("pred_blocked"))
    gate = gate_close_model(glob).select("promote").scalar()
    rows = glob.join(blocked, KEYS, "left").where(
        F.col("actual").isNotNull() & F.col("pred").isNotNull() & F.col("pred_base").isNotNull() & F.col("pred_blocked").isNotNull()
    )
    out = _grouped_close(
        rows,
        [
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(F.col("pred_base") - F.col("actual"))).alias("mae_base"),
            F.avg(F.abs(F.col("pred_blocked") - F.col("actual"))).alias("mae_blocked"),
            F.avg(F.abs(F.col("pred") - F.col("actual"))).alias("mae_global"),
        ],
    )
    return out.select(
        "grp", "n", "mae_base", "mae_blocked", "mae_global", safe_pct_change(F.col("mae_global"), F.col("mae_base")).alias("delta_pct"), gate.alias("promote")
    )


def knn_two_feature_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return knn_two_feature(short_window_features(spark, root, job), "band_count", job.close_k)


def gate_short_window_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    models = short_window_models(short_window_panel(spark, root, job), short_window_features(spark, root, job), job.close_k)
    return gate_short_window(models)


def short_window_study(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """The short-window gate with the window's size and each model's scored rows."""
    rows = short_window_panel(spark, root, job)
    models = materialize(short_window_models(rows, short_window_features(spark, root, job), job.close_k), "short_window_models")
    gate = gate_short_window(models)

    def scored(c: str):
        return F.count_if(F.col(c).isNotNull() & F.col("actual").isNotNull())

    counts = models.agg(scored("baseline").alias("n_baseline"), scored("hour_only").alias("n_hour_only"), scored("knn_2d").alias("n_knn_2d"))
    days = rows.groupBy("role").agg(F.count_distinct("day").alias("n"))
    n_train = days.where(F.col("role") == "train").select("n").scalar()
    n_test = days.where(F.col("role") == "test").select("n").scalar()
    c = counts.select(F.struct("*")).scalar()
    return gate.select(
        F.coalesce(n_train, F.lit(0)).cast("bigint").alias("n_train_days"),
        F.coalesce(n_test, F.lit(0)).cast("bigint").alias("n_test_days"),
        "baseline_mae",
        "hour_only_mae",
        "knn_2d_mae",
        c["n_baseline"].alias("n_baseline"),
        c["n_hour_only"].alias("n_hour_only"),
        c["n_knn_2d"].alias("n_knn_2d"),
        "best",
        "verdict",
    )
