"""Backward as-of join: the latest event on or before each day, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    left: DataFrame, events: DataFrame, by: str, on: str, event_col: str, out: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Attach to every ``left`` row the greatest ``events[event_col]`` that is <= ``left[on]``.

    Inclusive, with no tolerance; NULL when no event precedes.  ``events`` holds (by,
    event_col).  ``carried`` columns of the chosen event come along, so a row can tell which event
    answered; of events at the same time, the one with the greatest carried values does.  Both sides are tagged and unioned, then a running ``max`` over a range frame
    ordered by ``on`` carries the latest event forward.  The window is partitioned by ``by``
    and holds one row per distinct day and event of that key, so its size follows the
    calendar, not the raw data.
    """
    marks = events.select(
        F.col(by), F.col(event_col).alias(on), F.struct(F.col(event_col).alias(out), *carried).alias("_mark"), F.lit(False).alias("_left")
    )
    keys = left.select(by, on).distinct().select(
        by, on, F.lit(None).cast(marks.schema["_mark"].dataType).alias("_mark"), F.lit(True).alias("_left")
    )
    w = Window.partitionBy(by).orderBy(on).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (
        keys.unionByName(marks)
        .withColumn("_mark", F.max("_mark").over(w))
        .where(F.col("_left"))
        .select(by, on, f"_mark.{out}", *[f"_mark.{c}" for c in carried])
    )
    return left.join(latest, [by, on], "left")
