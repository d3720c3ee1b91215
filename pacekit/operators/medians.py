"""Exact medians from counts of values, without gathering a group's values in one place."""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.session import materialize

#: Different values of one group that a task may sort to find the middle one.
SORTED_VALUES = 1_000_000
#: Parts into which a larger group's range of values is cut at a time.
PARTS = 1_024


def median_of_counts(counts: DataFrame, by: Sequence[str], value: str, n: str = "n") -> DataFrame:
    """(by..., median, n) of values given as (by..., value, n), each value once in its group.

    A group takes as many rows as it has different values.
    """
    group = Window.partitionBy(*by)
    reached = F.sum(n).over(group.orderBy(value))
    rows = counts.withColumn("_reached", reached).withColumn("_total", F.sum(n).over(group))
    # the values in the two middle places, which are one if the total is odd
    lower = F.min(F.when(2 * F.col("_reached") >= F.col("_total"), F.col(value)))
    upper = F.min(F.when(2 * F.col("_reached") > F.col("_total"), F.col(value)))
    return rows.groupBy(*by).agg((lower * 0.5 + upper * 0.5).alias("median"), F.max("_total").alias("n"))


def selected_medians(counts: DataFrame, by: Sequence[str], value: str, n: str = "n", most: int = SORTED_VALUES) -> DataFrame:
    """As ``median_of_counts``, for groups of any number of different values.

    While a group has more than ``most`` of them, its range is cut into equal parts, the rows in each
    part are counted, and only the part that holds the wanted place is looked into.  So no task
    sorts a whole group.  An even number of rows has two middle places, which are sought apart.
    """
    group = [F.col(c) for c in by]
    of_group = lambda rows: reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows])
    counts = materialize(counts.select(*by, F.col(value).alias("_value"), F.col(n).alias("_n")), "value_counts")
    if (counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0) <= most:
        return median_of_counts(counts, by, "_value", "_n")
    totals = counts.groupBy(*by).agg(
        F.sum("_n").alias("_total"), F.count("*").alias("_left"), F.min("_value").alias("_low"), F.max("_value").alias("_high")
    )
    half = F.floor(F.col("_total") / 2)
    places = F.array(F.floor((F.col("_total") + 1) / 2), half + 1)
    sought = totals.select(*[c.alias(f"_{name}") for name, c in zip(by, group)], "_total", "_left", "_low", "_high", F.posexplode(places).alias("_side", "_place"))
    sought = materialize(sought, "median_places")
    keys = [f"_{c}" for c in by] + ["_side", "_total"]
    inside = lambda: counts.join(sought, of_group(by)).where(F.col("_value").between(F.col("_low"), F.col("_high")))
    while (sought.where("_low < _high").agg(F.max("_left")).first()[0] or 0) > most:
        part = F.least(F.lit(PARTS - 1), F.floor(F.try_divide(F.col("_value") - F.col("_low"), F.col("_high") - F.col("_low")) * PARTS))
        parts = inside().groupBy(*keys, "_place", part.alias("_part")).agg(
            F.sum("_n").alias("_rows"), F.count("*").alias("_left"), F.min("_value").alias("_low"), F.max("_value").alias("_high")
        )
        reached = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part"))
        holds = (F.col("_reached") >= F.col("_place")) & (F.col("_reached") - F.col("_rows") < F.col("_place"))
        found = parts.withColumn("_reached", reached).where(holds)
        place = F.col("_place") - F.col("_reached") + F.col("_rows")
        sought = materialize(found.select(*keys, "_left", "_low", "_high", place.alias("_place")), "median_places")
    reached = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_value"))
    middle = inside().withColumn("_reached", reached).where("_reached >= _place").groupBy(*keys).agg(F.min("_value").alias("_middle"))
    return middle.groupBy(*[F.col(f"_{c}").alias(c) for c in by]).agg(F.sum(F.col("_middle") * 0.5).alias("median"), F.max("_total").alias("n"))


def growing_medians(rows: DataFrame, by: Sequence[str], value: str, from_step: str, last_step: int) -> DataFrame:
    """(by..., step, median, n): for each step, the median of all rows that count from it or an earlier one.

    A row counts from ``from_step`` to ``last_step``.  Rows are first reduced to counts of values, so
    repeating them for each step costs the number of different values, not of rows.
    """
    counts = rows.where(F.col(value).isNotNull() & (F.col(from_step) <= last_step)).groupBy(*by, value, from_step).agg(F.count("*").alias("n"))
    steps = F.explode(F.sequence(F.col(from_step), F.lit(last_step))).alias("step")
    counts = counts.select(*by, value, "n", steps).groupBy(*by, "step", value).agg(F.sum("n").alias("n"))
    return median_of_counts(counts, [*by, "step"], value)
