"""Calendars and the dense source x day x hour grid, generated without joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import date_literal


def _check_window(start: dt.date, end: dt.date) -> None:
    # sequence() counts down when start > end; an inverted window is a caller error.
    if start > end:
        raise ValueError(f"window start {start} is after its end {end}")


def active_sources(registry: DataFrame) -> DataFrame:
    """The declared list of sources that are switched on."""
    return registry.where(F.col("active")).select("source").distinct()


def source_days(
    registry: DataFrame, start: dt.date, end: dt.date, weekdays: tuple = C.BUSINESS_WEEKDAYS
) -> DataFrame:
    """Every active source x kept weekday in [start, end], as (source, day, weekday).

    Each source row generates its own days, so silent sources still get rows and no join
    between the source list and a calendar is needed.
    """
    _check_window(start, end)
    return (
        active_sources(registry)
        .select("source", F.explode(F.sequence(date_literal(start), date_literal(end))).alias("day"))
        .withColumn("weekday", F.dayofweek("day"))
        .where(F.col("weekday").isin(*weekdays))
    )


def with_hours(days: DataFrame, first: int = C.FIRST_HOUR, last: int = C.LAST_HOUR) -> DataFrame:
    """Expand every (source, day) row into one row per working hour."""
    return days.withColumn("hour", F.explode(F.sequence(F.lit(first), F.lit(last))))
