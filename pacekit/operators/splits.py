"""Temporal splits of panel rows by day.

Days are ranked once over the distinct days only (their number follows the calendar, not the
data), and the small day -> role table is joined back to the rows.  Errors that depend on the
data, such as too few days for the folds, are raised inside the plan with ``raise_error``, so
the split stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_days(df: DataFrame, day: str = "day") -> DataFrame:
    """Distinct days with their 0-based index and the number of days, in date order."""
    days = df.select(day).distinct()
    return days.select(
        day,
        (F.row_number().over(Window.orderBy(day)) - 1).cast("int").alias("day_idx"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).cast("int").alias("n_days"),
    )


def holdout_days(df: DataFrame, last_n: int = 30) -> DataFrame:
    """(day, role): the last ``last_n`` distinct days are test, the others train."""
    r = ranked_days(df)
    role = F.when(F.col("day_idx") >= F.col("n_days") - last_n, "test").otherwise("train")
    return r.select("day", role.alias("role"))


def holdout_split(df: DataFrame, last_n: int = 30) -> DataFrame:
    """Every row with its role; rows of the last ``last_n`` days, any source, are test."""
    return df.join(holdout_days(df, last_n), "day", "left")


def head_days(df: DataFrame, train_n: int = 100, test_n: int = 30) -> DataFrame:
    """(day, role): the first ``train_n`` days train, the last ``test_n`` test, others 'none'.

    Overlapping parts are an error, never a silent reassignment.
    """
    r = ranked_days(df)
    overlap = F.lit(train_n + test_n) > F.col("n_days")
    role = (
        F.when(overlap, F.raise_error(F.lit(f"head split of {train_n}+{test_n} days needs that many days")))
        .when(F.col("day_idx") < train_n, "train")
        .when(F.col("day_idx") >= F.col("n_days") - test_n, "test")
        .otherwise("none")
    )
    return r.select("day", "day_idx", role.cast("string").alias("role"))


def head_split(df: DataFrame, train_n: int = 100, test_n: int = 30) -> DataFrame:
    return df.join(head_days(df, train_n, test_n).drop("day_idx"), "day", "left")


def walk_forward_folds(df: DataFrame, n_folds: int = 4, size: int = 10) -> DataFrame:
    """(fold, day, day_idx, role) for expanding-window folds.

    With N days indexed from 0, fold f (1..n_folds) tests [s, s + size) with
    s = N - (n_folds - f + 1) * size and trains on [0, s).  Needs N >= (n_folds + 1) * size.
    """
    r = ranked_days(df)
    need = (n_folds + 1) * size
    checked = r.withColumn(
        "n_days",
        F.when(
            F.col("n_days") < need,
            F.raise_error(F.lit(f"walk-forward folds need at least {need} days")),
        )
        .otherwise(F.col("n_days"))
        .cast("int"),
    )
    folds = checked.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
    start = F.col("n_days") - (F.lit(n_folds) - F.col("fold") + 1) * size
    role = (
        F.when(F.col("day_idx") < start, "train")
        .when(F.col("day_idx") < start + size, "test")
    )
    return (
        folds.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .select(F.col("fold").cast("int").alias("fold"), "day", "day_idx", "role")
    )


def with_folds(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Rows of ``df`` repeated for each fold they belong to, with the fold and role."""
    return df.join(folds.select("fold", "day", "role"), "day", "inner")


def split_integrity(panel_days: DataFrame, split: DataFrame) -> DataFrame:
    """Days in both train and test ('shared') and panel days in neither ('missing')."""
    train = split.where(F.col("role") == "train").select("day").distinct()
    test = split.where(F.col("role") == "test").select("day").distinct()
    shared = train.intersect(test).withColumn("check", F.lit("shared"))
    missing = panel_days.select("day").distinct().subtract(train.union(test)).withColumn("check", F.lit("missing"))
    found = shared.unionByName(missing)
    checks = found.sparkSession.createDataFrame([("shared",), ("missing",)], "check string")
    summary = found.groupBy("check").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    return (
        checks.join(summary, "check", "left")
        .select(
            "check",
            F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
            "first_day",
            "last_day",
        )
        .withColumn("ok", F.col("n_days") == 0)
    )
