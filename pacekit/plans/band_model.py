"""Model A: the hourly count, from a median lookup baseline and a nearest-neighbour model.

The back-test runs every fold at once: fold is a column, each fold's scaler and baseline
lookup are fitted from its own training rows in one aggregation, and one neighbour search
(blocked by fold) serves every candidate k.  Predictions are matched to rows by
(fold, source, day, hour), never by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekit import config as C
from pacekit.functions.columns import safe_pct_change
from pacekit.functions.stats import solve_ridge_from_sums
from pacekit.operators import metrics, splits
from pacekit.operators.lookups import median_band_lookup, predict_band_median
from pacekit.operators.neighbours import knn_join
from pacekit.operators.scaling import apply_standard_scaler, fit_minmax_scaler, fit_standard_scaler, out_of_range_report
from pacekit.plans.features import build_features, export_panel
from pacekit.session import materialize, run_folder
from pacekit.sources import model_store

FEATURES = list(C.BAND_FEATURES)
KEYS = ["source", "day", "hour"]
Q_KEY = ["q_source", "q_day", "q_hour"]
T_KEY = ["t_source", "t_day", "t_hour"]


def z(c: str) -> str:
    return f"{c}_z"


def features_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, quarantine: bool = False) -> DataFrame:
    return build_features(export_panel(spark, root, quarantine), job.positive_source)


def fold_rows(feats: DataFrame, job: C.JobConfig = C.DEFAULT_JOB, folds: Sequence[int] | None = None) -> DataFrame:
    """Feature rows repeated per walk-forward fold, with role, scaled on the fold's train rows."""
    wf = splits.walk_forward_folds(feats, job.n_folds, job.fold_size)
    if folds is not None:
        wf = wf.where(F.col("fold").isin(*folds))
    rows = materialize(splits.with_folds(feats, wf), "fold_rows")
    scaler = fit_standard_scaler(rows.where(F.col("role") == "train"), FEATURES, by=["fold"])
    return apply_standard_scaler(rows, scaler, FEATURES, by=["fold"]), scaler


def neighbours(scaled: DataFrame, k: int, features: Sequence[str] = FEATURES, block: Sequence[str] = ("fold",)) -> DataFrame:
    """Exact k nearest train rows of every test row, within each block (fold)."""
    block = list(block)
    q = scaled.where(F.col("role") == "test").select(
        *block, *[F.col(a).alias(b) for a, b in zip(KEYS, Q_KEY)], *[z(c) for c in features]
    )
    t = scaled.where(F.col("role") == "train").select(
        *block, *[F.col(a).alias(b) for a, b in zip(KEYS, T_KEY)], *[z(c) for c in features]
    )
    return knn_join(q, t, [z(c) for c in features], k, Q_KEY, T_KEY, block)


def knn_means(scaled: DataFrame, neigh: DataFrame, ks: Sequence[int], block: Sequence[str] = ("fold",)) -> DataFrame:
    """Rounded mean band of the first k neighbours, one column ``knn_k{k}`` per k."""
    block = list(block)
    targets = scaled.where(F.col("role") == "train").select(
        *block, *[F.col(a).alias(b) for a, b in zip(KEYS, T_KEY)], F.col("band_count").alias("_y")
    )
    joined = neigh.join(targets, [*block, *T_KEY], "inner")
    return joined.groupBy(*block, *Q_KEY).agg(
        *[F.bround(F.avg(F.when(F.col("rank") <= kk, F.col("_y"))), 0).cast("bigint").alias(f"knn_k{kk}") for kk in ks]
    )


def band_predictions(scaled: DataFrame, ks: Sequence[int], block: Sequence[str] = ("fold",), features: Sequence[str] = FEATURES) -> DataFrame:
    """Long table of test rows x k: actual, knn_pred, baseline_pred and the method used.

    When a block has fewer than k training rows, the knn prediction falls back to the
    baseline rule and the method says so.
    """
    block = list(block)
    ks = sorted(set(ks))
    neigh = neighbours(scaled, max(ks), features, block)
    means = knn_means(scaled, neigh, ks, block)
    train = scaled.where(F.col("role") == "train")
    test = scaled.where(F.col("role") == "test")
    lookup = median_band_lookup(train, by=block)
    base = predict_band_median(test, lookup, by=block).withColumnRenamed("pred", "baseline_pred").drop("level")
    sizes = train.groupBy(*block).agg(F.count(F.lit(1)).alias("_n_train"))
    rows = (
        base.join(means.select(*block, *[F.col(a).alias(b) for a, b in zip(Q_KEY, KEYS)], *[f"knn_k{kk}" for kk in ks]), [*block, *KEYS], "left")
        .join(F.broadcast(sizes), block, "left")
    )
    per_k = F.explode(F.array(*[F.struct(F.lit(kk).alias("k"), F.col(f"knn_k{kk}").alias("knn")) for kk in ks]))
    rows = rows.select("*", per_k.alias("_k")).select("*", "_k.k", "_k.knn")
    enough = F.coalesce(F.col("_n_train"), F.lit(0)) >= F.col("k")
    return rows.select(
        *block,
        *KEYS,
        "regime",
        "cum_lag",
        F.col("band_count").alias("actual"),
        F.col("k").cast("int").alias("k"),
        F.when(enough, F.col("knn")).otherwise(F.col("baseline_pred")).cast("bigint").alias("knn_pred"),
        F.col("baseline_pred").cast("bigint").alias("baseline_pred"),
        F.when(enough, F.lit("knn")).otherwise(F.lit("fallback")).alias("method"),
    )


def grid_search(preds: DataFrame, folds: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """MAE of the knn model per (fold, k) beside the baseline's, on the selection folds."""
    rows = preds.where(F.col("fold").isin(*folds))
    return rows.groupBy("fold", "k").agg(
        F.avg(F.abs(F.col("knn_pred") - F.col("actual"))).alias("mae_knn"),
        F.avg(F.abs(F.col("baseline_pred") - F.col("actual"))).alias("mae_baseline"),
        F.count(F.lit(1)).alias("n"),
    )


def select_best_k(grid: DataFrame) -> DataFrame:
    """The k with the lowest unweighted mean of fold MAEs; ties go to the smaller k."""
    cv = grid.groupBy("k").agg(F.avg("mae_knn").alias("cv_mae"))
    w = Window.orderBy("cv_mae", "k")
    return cv.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        F.col("k").cast("int").alias("best_k"), "cv_mae"
    )


def backtest(preds: DataFrame, best: DataFrame) -> DataFrame:
    """Out-of-fold predictions of every fold at the chosen k (a scalar subquery)."""
    return preds.where(F.col("k") == best.select("best_k").scalar())


class BandRun:
    """The materialised steps of one back-test: scaled rows, predictions, grid and best k."""

    def __init__(self, spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, quarantine: bool = False):
        self.job = job
        self.features = features_table(spark, root, job, quarantine)
        self.scaled, self.scaler = fold_rows(self.features, job)
        self.preds = materialize(band_predictions(self.scaled, job.grid_ks))
        self.grid = grid_search(self.preds, [f for f in range(1, job.n_folds)])
        self.best = select_best_k(self.grid)
        self.backtest = backtest(self.preds, self.best)

    def fold(self, f: int) -> DataFrame:
        return self.backtest.where(F.col("fold") == f)

    @property
    def last(self) -> DataFrame:
        return self.fold(self.job.n_folds)


def fold_summary(bt: DataFrame, n_folds: int = 4) -> DataFrame:
    """Per fold both MAEs, delta and ok (strictly better); fold 0 is the unweighted mean."""
    per = bt.groupBy("fold").agg(
        F.avg(F.abs(F.col("baseline_pred") - F.col("actual"))).alias("mae_baseline"),
        F.avg(F.abs(F.col("knn_pred") - F.col("actual"))).alias("mae_knn"),
    )
    per = per.withColumn("delta", F.col("mae_knn") - F.col("mae_baseline")).withColumn(
        "ok", F.coalesce(F.col("mae_knn") < F.col("mae_baseline"), F.lit(False))
    )
    overall = per.agg(
        F.lit(0).alias("fold"),
        F.avg("mae_baseline").alias("mae_baseline"),
        F.avg("mae_knn").alias("mae_knn"),
        (F.count(F.lit(1)) == n_folds) & F.bool_and("ok"),
    ).toDF("fold", "mae_baseline", "mae_knn", "ok")
    overall = overall.withColumn("delta", F.col("mae_knn") - F.col("mae_baseline"))
    return per.select(F.col("fold").cast("int"), "mae_baseline", "mae_knn", "delta", "ok").unionByName(
        overall.select(F.col("fold").cast("int"), "mae_baseline", "mae_knn", "delta", "ok")
    )


def gate_band_model(last: DataFrame, summary: DataFrame, max_mae: float = 8.5, max_delta_pct: float = -10.0, min_dir: float = 0.65) -> DataFrame:
    """Promote when, on the last fold, MAE < 8.5, delta_pct <= -10, direction >= 0.65, and
    every fold is strictly better.  ``failures`` lists the failed criteria in that order."""
    all_ok = summary.where(F.col("fold") == 0).select("ok").scalar()
    dir_acc = metrics.directional_accuracy(last).select("dir_acc").scalar()
    stats = last.agg(
        F.avg(F.abs(F.col("knn_pred") - F.col("actual"))).alias("mae_knn"),
        F.avg(F.abs(F.col("baseline_pred") - F.col("actual"))).alias("mae_baseline"),
    )
    delta = safe_pct_change(F.col("mae_knn"), F.col("mae_baseline"))
    checks = [
        ("mae", F.col("mae_knn") < max_mae),
        ("delta_pct", F.col("delta_pct") <= max_delta_pct),
        ("directional", F.col("dir_acc") >= min_dir),
        ("all_folds", F.col("all_folds_ok")),
    ]
    out = stats.select("mae_knn", "mae_baseline", delta.alias("delta_pct"), dir_acc.alias("dir_acc"), F.coalesce(all_ok, F.lit(False)).alias("all_folds_ok"))
    failures = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(None).cast("string")).otherwise(F.lit(name)) for name, c in checks]),
        lambda x: x.isNotNull(),
    )
    return out.withColumn("failures", failures).withColumn("promote", F.size("failures") == 0).select(
        "mae_knn", "delta_pct", "dir_acc", "all_folds_ok", "promote", "failures", "mae_baseline"
    )


# --- registered jobs -----------------------------------------------------------------------


def standard_scale_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Per fold and feature: the train mean and scale, and each fold row's z value."""
    rows, scaler = fold_rows(features_table(spark, root, job), job)
    long = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"), F.col(f"scale_{c}").alias("scale"), F.col(z(c)).alias("z"))
                for c in FEATURES
            ]
        )
    )
    rows = rows.join(F.broadcast(scaler), "fold", "inner")
    return rows.select("fold", *KEYS, long.alias("f")).select("fold", *KEYS, "f.feature", "f.mean", "f.scale", "f.z")


def knn_join_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    scaled, _ = fold_rows(features_table(spark, root, job), job, folds=[job.n_folds])
    return neighbours(scaled, job.band_k).drop("fold")


def knn_band_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    scaled, _ = fold_rows(features_table(spark, root, job), job, folds=[job.n_folds])
    preds = band_predictions(scaled, [job.band_k])
    return preds.select(*KEYS, "actual", F.col("knn_pred").alias("pred"), "method")


def knn_grid_search_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    scaled, _ = fold_rows(features_table(spark, root, job), job, folds=list(range(1, job.n_folds)))
    return grid_search(band_predictions(scaled, job.grid_ks), list(range(1, job.n_folds)))


def select_best_k_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return select_best_k(knn_grid_search_table(spark, root, job))


def walk_forward_backtest_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    run = BandRun(spark, root, job)
    return run.backtest.select("fold", *KEYS, "regime", "actual", "knn_pred", "baseline_pred")


def fold_summary_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return fold_summary(BandRun(spark, root, job).backtest, job.n_folds)


def _last_fold(spark: SparkSession, root: str, job: C.JobConfig) -> DataFrame:
    return BandRun(spark, root, job).last


PREDS = {"knn": "knn_pred", "baseline": "baseline_pred"}


def error_metrics_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return metrics.error_metrics(_last_fold(spark, root, job), PREDS, by="regime")


def compare_by_regime_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return _compare_by(_last_fold(spark, root, job), "regime").select(
        "regime", "mae_baseline", "mae_knn", "delta", (F.col("delta") < 0).alias("improved"), "n"
    )


def compare_by_hour_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return _compare_by(_last_fold(spark, root, job), "hour").select(
        "hour", "mae_baseline", "mae_knn", "delta", (F.col("delta") > 0).alias("degraded"), (F.col("delta") > 0.5).alias("worse"), "n"
    )


def _compare_by(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.avg(F.abs(F.col("baseline_pred") - F.col("actual"))).alias("mae_baseline"),
        F.avg(F.abs(F.col("knn_pred") - F.col("actual"))).alias("mae_knn"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("delta", F.col("mae_knn") - F.col("mae_baseline"))


def directional_accuracy_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return metrics.directional_accuracy(_last_fold(spark, root, job))


def within_tolerance_rate_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return metrics.within_tolerance_rate(_last_fold(spark, root, job), PREDS)


def active_hours_mae_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return metrics.active_hours_mae(_last_fold(spark, root, job), PREDS)


def gate_band_model_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    run = BandRun(spark, root, job)
    return gate_band_model(run.last, fold_summary(run.backtest, job.n_folds)).drop("mae_baseline")


def _passes(c):
    """A criterion that cannot be evaluated (NULL) fails."""
    return F.coalesce(c, F.lit(False))


def gate_acceptance(last: DataFrame, scaled_last: DataFrame, max_mae: float = 3.0, min_dir: float = 0.60, min_iqr: float = 0.50, min_gain: float = 0.5) -> DataFrame:
    """The protocol's limits (MAE < 3, direction > 60%, IQR coverage > 50%) and, separately,
    the earlier rule that the knn model must cut MAE by at least 0.5."""
    dir_acc = metrics.directional_accuracy(last).select("dir_acc").scalar()
    train = scaled_last.where(F.col("role") == "train")
    test = scaled_last.where(F.col("role") == "test")
    iqr = metrics.iqr_coverage(train, test).select("coverage").scalar()
    stats = last.agg(
        F.avg(F.abs(F.col("knn_pred") - F.col("actual"))).alias("mae_knn"),
        F.avg(F.abs(F.col("baseline_pred") - F.col("actual"))).alias("_mae_base"),
    )
    out = stats.select("mae_knn", dir_acc.alias("dir_acc"), iqr.alias("iqr"), "_mae_base")
    out = out.select(
        "mae_knn",
        "dir_acc",
        "iqr",
        _passes(F.col("mae_knn") < max_mae).alias("mae_ok"),
        _passes(F.col("dir_acc") > min_dir).alias("dir_ok"),
        _passes(F.col("iqr") > min_iqr).alias("iqr_ok"),
        _passes(F.col("_mae_base") - F.col("mae_knn") >= min_gain).alias("gain_ok"),
    )
    return out.withColumn("accepted", F.col("mae_ok") & F.col("dir_ok") & F.col("iqr_ok")).select(
        "mae_knn", "dir_acc", "iqr", "mae_ok", "dir_ok", "iqr_ok", "accepted", "gain_ok"
    )


def gate_acceptance_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    run = BandRun(spark, root, job)
    return gate_acceptance(run.last, run.scaled.where(F.col("fold") == job.n_folds))


def hybrid_band(last: DataFrame, min_volume: int = 5, baseline_hours: Sequence[int] = (18, 19)) -> DataFrame:
    """The baseline at low volume (cum_lag < min_volume) or in the last hours, else knn."""
    use_base = (F.col("cum_lag") < min_volume) | F.col("hour").isin(*baseline_hours)
    return last.select(
        *KEYS,
        "actual",
        F.when(use_base, F.col("baseline_pred")).otherwise(F.col("knn_pred")).alias("pred"),
        F.when(use_base, F.lit("baseline")).otherwise(F.lit("knn")).alias("chosen"),
    )


def hybrid_band_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    scaled, _ = fold_rows(features_table(spark, root, job), job, folds=[job.n_folds])
    preds = band_predictions(scaled, [job.band_k])
    return hybrid_band(preds, job.hybrid_min_volume, job.hybrid_baseline_hours)


def out_of_range_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    feats = features_table(spark, root, job)
    wf = splits.walk_forward_folds(feats, job.n_folds, job.fold_size).where(F.col("fold") == job.n_folds)
    rows = splits.with_folds(feats, wf)
    return out_of_range_report(rows.where(F.col("role") == "train"), rows.where(F.col("role") == "test"), FEATURES)


# --- ridge challenger ------------------------------------------------------------------------

_RIDGE_OUT = T.StructType([T.StructField("fold", T.IntegerType()), T.StructField("coef", T.ArrayType(T.DoubleType()))])


def ridge_band(scaled: DataFrame, lam: float = 1.0, features: Sequence[str] = FEATURES) -> DataFrame:
    """L2-penalised linear regression per fold on standardised features, intercept free.

    Spark aggregates each fold's sufficient statistics (n, sums, cross-products); only that
    fixed-size summary is solved in pandas, one group per fold.
    """
    zs = [F.col(z(c)).cast("double") for c in features]
    d = len(zs)
    y = F.col("band_count").cast("double")
    train = scaled.where((F.col("role") == "train") & F.col("band_count").isNotNull())
    stats = train.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(c) for c in zs]).alias("sx"),
        F.sum(y).alias("sy"),
        F.array(*[F.sum(a * b) for a in zs for b in zs]).alias("sxx"),
        F.array(*[F.sum(a * y) for a in zs]).alias("sxy"),
    )
    coefs = stats.groupBy("fold").applyInPandas(lambda pdf: solve_ridge_from_sums(pdf, lam, d), schema=_RIDGE_OUT)
    test = scaled.where(F.col("role") == "test").join(F.broadcast(coefs), "fold", "inner")
    pred = F.col("coef")[0]
    for i, c in enumerate(zs):
        pred = pred + F.col("coef")[i + 1] * c
    return test.select(F.col("fold").cast("int"), *KEYS, F.col("band_count").alias("actual"), pred.alias("pred"))


def ridge_band_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    scaled, _ = fold_rows(features_table(spark, root, job), job)
    return ridge_band(scaled, job.ridge_lambda)


# --- ablation ------------------------------------------------------------------------------

FEATURE_SETS = {
    "f2": ["hour", "days_since_refresh"],
    "f5": ["hour", "days_since_refresh", "weekday_sin", "weekday_cos", "cum_lag"],
    "f6": ["hour", "days_since_refresh", "weekday_sin", "weekday_cos", "cum_lag", "source_flag"],
    "f7": FEATURES,
}


def ablation_study(feats: DataFrame, job: C.JobConfig = C.DEFAULT_JOB, k: int | None = None) -> DataFrame:
    """Fold-4 back-test of the knn model for each feature set on dense and sparse panels.

    All eight variants share one neighbour search blocked by (panel, features): a feature
    left out of a set is zero on both sides, so it adds nothing to any distance.
    """
    k = k or job.ablation_k
    parts = []
    for panel_name, rows in (("dense", feats), ("sparse", feats.where(F.col("band_count") > 0))):
        scaled, _ = fold_rows(rows, job, folds=[job.n_folds])
        parts.append(scaled.withColumn("panel", F.lit(panel_name)))
    scaled = parts[0].unionByName(parts[1])
    variants = F.explode(F.array(*[F.lit(name) for name in FEATURE_SETS]))
    scaled = scaled.withColumn("features", variants)
    for c in FEATURES:
        used = [name for name, cols in FEATURE_SETS.items() if c in cols]
        scaled = scaled.withColumn(z(c), F.when(F.col("features").isin(*used), F.col(z(c))).otherwise(F.lit(0.0)))
    scaled = materialize(scaled)
    preds = band_predictions(scaled, [k], block=("panel", "features", "fold"))
    dir_rows = preds.where(F.col("actual") != F.col("baseline_pred"))
    hit = F.signum(F.col("knn_pred") - F.col("baseline_pred")) == F.signum(F.col("actual") - F.col("baseline_pred"))
    dirs = dir_rows.groupBy("features", "panel").agg((F.count_if(hit) / F.count(F.lit(1))).alias("dir_acc"))
    stats = preds.groupBy("features", "panel").agg(
        F.avg(F.abs(F.col("knn_pred") - F.col("actual"))).alias("mae_knn"),
        F.avg(F.abs(F.col("baseline_pred") - F.col("actual"))).alias("mae_baseline"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.join(dirs, ["features", "panel"], "left").select("features", "panel", "mae_knn", "mae_baseline", "dir_acc", "n")


def ablation_study_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return ablation_study(features_table(spark, root, job), job)


# --- validation file, refit, persistence and the whole training job ---------------------------

VALIDATION_COLUMNS = ["fold", "day", "hour", "source", "regime", "actual", "knn_pred", "baseline_pred", "err_knn", "err_baseline"]


def validation_rows(bt: DataFrame) -> DataFrame:
    return bt.select(
        F.col("fold").cast("int"),
        "day",
        "hour",
        "source",
        "regime",
        "actual",
        "knn_pred",
        "baseline_pred",
        F.abs(F.col("knn_pred") - F.col("actual")).alias("err_knn"),
        F.abs(F.col("baseline_pred") - F.col("actual")).alias("err_baseline"),
    )


def write_validation_csv(rows: DataFrame, path: str) -> None:
    """Comma-separated with a header line, dates yyyy-MM-dd."""
    rows.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("regime", T.StringType()),
        T.StructField("actual", T.LongType()),
        T.StructField("knn_pred", T.LongType()),
        T.StructField("baseline_pred", T.LongType()),
        T.StructField("err_knn", T.LongType()),
        T.StructField("err_baseline", T.LongType()),
    ]
)


def read_validation_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VALIDATION_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def band_validation_export_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    rows = validation_rows(BandRun(spark, root, job).backtest)
    path = run_folder(spark, "band_validation")
    write_validation_csv(rows, path)
    return read_validation_csv(spark, path)


def refit(feats: DataFrame, k: int) -> dict:
    """The deployable model: scaler and training table fitted on every row.

    The scaler is stored once: sums of floating-point numbers depend on the order in which tasks
    finish, so a second evaluation could differ in its last digits.
    """
    scaler = materialize(fit_standard_scaler(feats, FEATURES), "band_scaler")
    train = apply_standard_scaler(feats, scaler, FEATURES).select(*KEYS, "band_count", *[z(c) for c in FEATURES])
    return {"scaler": scaler, "train": train, "ranges": fit_minmax_scaler(feats, FEATURES), "k": k, "features": FEATURES}


def predict_with_model(model: dict, rows: DataFrame) -> DataFrame:
    """Rounded mean band of the k nearest training rows of each row of ``rows``."""
    scaled = apply_standard_scaler(rows, model["scaler"], model["features"])
    q = scaled.select(*[F.col(a).alias(b) for a, b in zip(KEYS, Q_KEY)], *[z(c) for c in model["features"]])
    t = model["train"].select(*[F.col(a).alias(b) for a, b in zip(KEYS, T_KEY)], *[z(c) for c in model["features"]])
    neigh = knn_join(q, t, [z(c) for c in model["features"]], model["k"], Q_KEY, T_KEY)
    y = model["train"].select(*[F.col(a).alias(b) for a, b in zip(KEYS, T_KEY)], F.col("band_count").alias("_y"))
    return (
        neigh.join(y, T_KEY, "inner")
        .groupBy(*Q_KEY)
        .agg(F.bround(F.avg("_y"), 0).cast("bigint").alias("pred"))
        .select(*[F.col(a).alias(b) for a, b in zip(Q_KEY, KEYS)], "pred")
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows with the same multiplicities."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def refit_and_check(spark: SparkSession, feats: DataFrame, k: int) -> DataFrame:
    """Refit, save and reload the model, and predict with the reloaded one.

    The reloaded tables (training rows, scaler) must equal the fitted ones row for row and
    keep k and the feature order; the predictor is deterministic (ties go to the smaller
    key), so the reloaded model then predicts exactly as the fitted one on every row.
    """
    model = refit(feats, k)
    model["train"] = materialize(model["train"], "band_model_train")
    path = run_folder(spark, "band_model")
    model_store.save_model(model, path)
    loaded = model_store.load_model(spark, path)
    if (
        loaded["k"] != model["k"]
        or loaded["features"] != list(model["features"])
        or not same_rows(loaded["train"], model["train"])
        or not same_rows(loaded["scaler"], model["scaler"])
    ):
        raise RuntimeError("the reloaded band model differs from the fitted one")
    return predict_with_model(loaded, feats)


def refit_band_model_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    feats = materialize(features_table(spark, root, job))
    best_k = select_best_k_table(spark, root, job).first()["best_k"]
    return refit_and_check(spark, feats, best_k)


def train_band_model(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """The whole training job: features, folds, search for k, back-test, validation file,
    refit with save and reload, and the promotion gate (the model is saved whatever it says)."""
    run = BandRun(spark, root, job, quarantine=True)
    best = run.best.first()
    write_validation_csv(validation_rows(run.backtest), run_folder(spark, "band_validation"))
    refit_and_check(spark, run.features, best["best_k"])
    summary = fold_summary(run.backtest, job.n_folds)
    gate = gate_band_model(run.last, summary)
    gate.write.mode("overwrite").parquet(run_folder(spark, "band_gate"))
    return gate.select(
        F.lit(best["best_k"]).cast("int").alias("best_k"),
        "mae_baseline",
        "mae_knn",
        "delta_pct",
        "dir_acc",
        "all_folds_ok",
        "promote",
        "failures",
    )
