"""Column expressions shared by the operators.  All stay inside Catalyst and codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekit import config as C


def regime_label(days_since: Column, bounds: tuple = C.REGIME_BOUNDS) -> Column:
    """0..bounds[0] post_refresh, up to bounds[1] absorption, anything else or NULL steady."""
    lo, hi = bounds
    return (
        F.when(days_since.between(0, lo), F.lit(C.POST_REFRESH))
        .when(days_since.between(lo + 1, hi), F.lit(C.ABSORPTION))
        .otherwise(F.lit(C.STEADY))
    )


def regime_merge(regime: Column) -> Column:
    """post_refresh and absorption become 'recent'; anything else, NULL included, 'steady'."""
    return F.when(regime.isin(C.POST_REFRESH, C.ABSORPTION), F.lit(C.RECENT)).otherwise(
        F.lit(C.STEADY)
    )


def cumulative_share(cum_count: Column, day_total: Column) -> Column:
    """Share of the day reached; 0.0 rather than NULL on an empty day."""
    return F.when(day_total == 0, F.lit(0.0)).otherwise(cum_count / day_total)


def weekday_sin(weekday: Column, origin: int = 2, period: int = 5) -> Column:
    return F.sin(F.lit(2 * math.pi) * (weekday - F.lit(origin)) / F.lit(period))


def weekday_cos(weekday: Column, origin: int = 2, period: int = 5) -> Column:
    return F.cos(F.lit(2 * math.pi) * (weekday - F.lit(origin)) / F.lit(period))


def source_indicator(source: Column, positive: str) -> Column:
    return source.eqNullSafe(F.lit(positive)).cast("int")


def floored_relative_error(pred: Column, actual: Column) -> Column:
    """|pred - actual| / max(actual, 1): a zero actual divides by one."""
    return F.abs(pred - actual) / F.when(actual < 1, F.lit(1)).otherwise(actual)


def operating_time(ts: Column, start: float = 8.0, stop: float = 19.5) -> Column:
    """Monday to Friday and start <= hour + minute/60 < stop; seconds are ignored."""
    clock = F.hour(ts) + F.minute(ts) / F.lit(60.0)
    weekday = F.dayofweek(ts)
    return weekday.between(2, 6) & (clock >= F.lit(start)) & (clock < F.lit(stop))


def safe_pct_change(new: Column, old: Column) -> Column:
    """100 * (new - old) / old, NULL when old is 0 or NULL."""
    return F.when(old != 0, F.lit(100.0) * (new - old) / old)


def ts_literal(value) -> Column:
    """A zone-less timestamp literal, so that filters on TIMESTAMP_NTZ columns push down."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(str(value)).cast("date")
