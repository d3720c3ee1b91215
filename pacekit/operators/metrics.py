"""Error metrics and paired comparisons, aggregated on Spark from scored rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.functions.columns import floored_relative_error, safe_pct_change
from pacekit.functions.stats import student_t_p_value


def long_predictions(scored: DataFrame, preds: Mapping[str, str], actual: str = "actual", keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, model): model, pred, actual, plus ``keep`` columns."""
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("pred")) for m, c in preds.items()])
    return scored.select(*keep, F.col(actual).cast("double").alias("actual"), F.explode(models).alias("_m")).select(
        *keep, "actual", "_m.model", "_m.pred"
    )


def error_metrics(scored: DataFrame, preds: Mapping[str, str], actual: str = "actual", by: str | None = None) -> DataFrame:
    """MAE, floored MAPE and n per model, over all rows (grp 'all') and per ``by`` value.

    Rows with a NULL prediction or actual are left out per model.
    """
    keep = [by] if by else []
    rows = long_predictions(scored, preds, actual, keep).where(F.col("pred").isNotNull() & F.col("actual").isNotNull())
    if by:
        rows = rows.withColumn("grp", F.explode(F.array(F.lit("all"), F.col(by).cast("string"))))
    else:
        rows = rows.withColumn("grp", F.lit("all"))
    return (
        rows.where(F.col("grp").isNotNull())
        .groupBy("model", "grp")
        .agg(
            F.avg(F.abs(F.col("pred") - F.col("actual"))).alias("mae"),
            (F.lit(100.0) * F.avg(floored_relative_error(F.col("pred"), F.col("actual")))).alias("mape"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def paired_errors(scored: DataFrame, base: str, chal: str, actual: str = "actual") -> DataFrame:
    """Rows where actual and both predictions exist, with both absolute and relative errors."""
    rows = scored.where(F.col(actual).isNotNull() & F.col(base).isNotNull() & F.col(chal).isNotNull())
    a = F.col(actual).cast("double")
    return rows.select(
        "*",
        F.abs(F.col(base) - a).alias("_err_base"),
        F.abs(F.col(chal) - a).alias("_err_chal"),
        floored_relative_error(F.col(base), a).alias("_rel_base"),
        floored_relative_error(F.col(chal), a).alias("_rel_chal"),
    )


def compare_pair(scored: DataFrame, base: str, chal: str, actual: str = "actual", by: Sequence[str] = ()) -> DataFrame:
    """mae_base, mae_chal, diff, delta_pct, mape_diff and n over paired rows, per ``by``."""
    rows = paired_errors(scored, base, chal, actual)
    g = rows.groupBy(*by) if by else rows.groupBy()
    return g.agg(
        F.avg("_err_base").alias("mae_base"),
        F.avg("_err_chal").alias("mae_chal"),
        (F.lit(100.0) * (F.avg("_rel_chal") - F.avg("_rel_base"))).alias("mape_diff"),
        F.count(F.lit(1)).alias("n"),
    ).select(
        *by,
        "mae_base",
        "mae_chal",
        (F.col("mae_chal") - F.col("mae_base")).alias("diff"),
        safe_pct_change(F.col("mae_chal"), F.col("mae_base")).alias("delta_pct"),
        "mape_diff",
        "n",
    )


def paired_t_test(rows: DataFrame, d: str, alpha: float = 0.05) -> DataFrame:
    """One-row paired t-test on the difference column ``d`` (two-sided).

    t = mean(d) / (sd(d) / sqrt(n)) with the sample deviation; t and p are NULL when n < 2
    or the deviation is 0.
    """
    stats = rows.agg(
        F.count(F.col(d)).alias("n"),
        F.avg(F.col(d)).alias("mean_d"),
        F.stddev_samp(F.col(d)).alias("_sd"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sd") > 0)
    t = F.when(ok, F.col("mean_d") / (F.col("_sd") / F.sqrt(F.col("n"))))
    out = stats.withColumn("t", t).withColumn("df", (F.col("n") - 1).cast("int"))
    out = out.withColumn("p", F.when(F.col("t").isNotNull(), student_t_p_value(F.col("t"), F.col("df"))))
    return out.select(
        "n", "mean_d", "t", "df", "p", F.coalesce(F.col("p") < alpha, F.lit(False)).alias("significant")
    )


def directional_accuracy(scored: DataFrame, base: str = "baseline_pred", chal: str = "knn_pred", actual: str = "actual") -> DataFrame:
    """Share of rows where the challenger moves from the baseline towards the actual value.

    Eligible rows have actual != baseline; a challenger equal to the baseline is a miss.
    """
    eligible = scored.where(F.col(actual) != F.col(base))
    hit = F.signum(F.col(chal) - F.col(base)) == F.signum(F.col(actual) - F.col(base))
    return eligible.agg(F.count(F.lit(1)).alias("n_eligible"), F.count_if(hit).alias("n_hit")).withColumn(
        "dir_acc", F.when(F.col("n_eligible") > 0, F.col("n_hit") / F.col("n_eligible"))
    )


def within_tolerance_rate(scored: DataFrame, preds: Mapping[str, str], actual: str = "actual", tol: float = 3) -> DataFrame:
    rows = long_predictions(scored, preds, actual)
    return (
        rows.groupBy("model")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.abs(F.col("pred") - F.col("actual")) <= tol).alias("n_within"))
        .withColumn("rate", F.when(F.col("n") > 0, F.col("n_within") / F.col("n")))
    )


def active_hours_mae(scored: DataFrame, preds: Mapping[str, str], actual: str = "actual") -> DataFrame:
    rows = long_predictions(scored, preds, actual).where(F.col("actual") > 0)
    return rows.groupBy("model").agg(
        F.avg(F.abs(F.col("pred") - F.col("actual"))).alias("mae"), F.count(F.lit(1)).alias("n")
    )


def iqr_cells(train: DataFrame, value: str = "band_count", keys: Sequence[str] = ("hour", "regime")) -> DataFrame:
    """Interpolated 25th and 75th percentiles of ``value`` per cell of the train rows."""
    return train.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile(value, 0.25).alias("p25"), F.percentile(value, 0.75).alias("p75")
    )


def iqr_coverage(train: DataFrame, test: DataFrame, value: str = "band_count", keys: Sequence[str] = ("hour", "regime")) -> DataFrame:
    """Share of test rows inside [p25, p75] of their train cell; empty cells are uncovered."""
    cells = iqr_cells(train, value, keys)
    cells = cells.select(*[F.col(k).alias(f"_c_{k}") for k in keys], "p25", "p75")
    cond = None
    for k in keys:
        c = test[k].eqNullSafe(cells[f"_c_{k}"])
        cond = c if cond is None else cond & c
    rows = test.join(cells, cond, "left")
    covered = (F.col(value) >= F.col("p25")) & (F.col(value) <= F.col("p75"))
    return rows.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(covered).alias("n_covered")).withColumn(
        "coverage", F.when(F.col("n_test") > 0, F.col("n_covered") / F.col("n_test"))
    )
