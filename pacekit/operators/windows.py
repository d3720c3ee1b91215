"""Window operators over the hourly panel.

All of them partition by (source, day) and order by hour, so Spark plans one exchange and
one sort for a whole chain of them.  A (source, day) partition holds at most one row per
working hour, whatever the size of the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit import config as C


def by_day(keys: tuple = ("source", "day")) -> Window:
    return Window.partitionBy(*keys).orderBy("hour")


def day_total_and_running(df: DataFrame, band: str = "band", keys: tuple = ("source", "day")) -> DataFrame:
    """``day_total`` = the day's sum of ``band``; ``cum_count`` = running sum through the hour."""
    w = by_day(keys)
    return df.withColumn(
        "day_total", F.sum(band).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).withColumn("cum_count", F.sum(band).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def band_from_cumulative(df: DataFrame, cum: str = "cum_count", keys: tuple = ("source", "day")) -> DataFrame:
    """Recover each row's own count from a running total.

    ``band_count`` = ``cum`` minus the previous present row's ``cum`` of the same day; the
    day's first row keeps its ``cum``; a negative difference becomes 0 and sets
    ``raw_negative``.  A NULL ``cum`` gives NULL, and so does the row after it.
    """
    w = by_day(keys)
    prev = F.lag(F.col(cum)).over(w)
    first = F.lag(F.lit(1)).over(w).isNull()
    diff = F.when(first, F.col(cum)).otherwise(F.col(cum) - prev)
    return df.withColumn("_diff", diff).select(
        *df.columns,
        F.when(F.col("_diff") < 0, F.lit(0).cast("bigint")).otherwise(F.col("_diff")).cast("bigint").alias("band_count"),
        F.coalesce(F.col("_diff") < 0, F.lit(False)).alias("raw_negative"),
    )


def cumulative_lag(df: DataFrame, cum: str = "cum_count", keys: tuple = ("source", "day")) -> DataFrame:
    """The running total on entering the hour: the previous row's total, 0 on the first row."""
    return df.withColumn("cum_lag", F.coalesce(F.lag(F.col(cum)).over(by_day(keys)), F.lit(0)).cast("bigint"))


def early_hours_total(
    df: DataFrame,
    band: str = "band_count",
    hours: tuple = C.EARLY_HOURS,
    keys: tuple = ("source", "day"),
) -> DataFrame:
    """Sum of the day's bands at ``hours``, forced to 0 on rows before the last of them ends.

    Rows before hour ``max(hours) + 1`` cannot know the total yet, so they get 0 and the
    feature never leaks the future into the past.
    """
    w = Window.partitionBy(*keys)
    total = F.sum(F.when(F.col("hour").isin(*hours), F.col(band)).otherwise(F.lit(0))).over(w)
    return df.withColumn(
        "early_total",
        F.when(F.col("hour") < max(hours) + 1, F.lit(0)).otherwise(F.coalesce(total, F.lit(0))).cast("bigint"),
    )


def day_index(df: DataFrame, day: str = "day", out: str = "day_idx") -> DataFrame:
    """0-based rank of each row's day among the distinct days of ``df``, shared by sources.

    Only the distinct days are ranked in a single ordered window (their number follows the
    calendar), and the small day -> index table is joined back.
    """
    days = df.select(day).distinct()
    ranked = days.withColumn(out, (F.row_number().over(Window.orderBy(day)) - 1).cast("int"))
    return df.join(ranked, day, "left")
