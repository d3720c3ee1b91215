"""The coming weeks: which regime each source will be in, and how many agreements to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import regime_label, ts_literal
from pacekit.operators.asof import asof_latest
from pacekit.operators.calendar import source_days, with_hours
from pacekit.operators.lookups import median_band_lookup, predict_band_median
from pacekit.plans.live import LiveInputs
from pacekit.plans.panel import refresh_days
from pacekit.sources.tables import read_table


def regime_calendar(
    loads: DataFrame, plans: DataFrame, registry: DataFrame, as_of: dt.datetime, start: dt.date, end: dt.date, cfg: C.PanelConfig = C.DEFAULT_PANEL
) -> DataFrame:
    """Each active source's latest refresh, its age and regime on the weekdays from start to end.

    Up to ``as_of`` the load log tells what happened, and plans are ignored; from then on plans
    count.  ``planned`` marks days whose latest refresh only a plan gives.
    """
    happened = refresh_days(loads.where(F.col("loaded_at") <= ts_literal(as_of)), cfg).withColumn("planned", F.lit(False))
    to_come = refresh_days(plans.where(F.col("planned_at") > ts_literal(as_of)).withColumnRenamed("planned_at", "loaded_at"), cfg).withColumn("planned", F.lit(True))
    events = happened.unionByName(to_come).groupBy("source", "refresh_day").agg(F.bool_and("planned").alias("planned"))
    days = source_days(registry, start, end, cfg.weekdays).drop("weekday")
    known = asof_latest(days, events, "source", "day", "refresh_day", "last_refresh_day", ["planned"])
    age = F.datediff("day", "last_refresh_day").cast("int")
    return known.select(
        "source", "day", "last_refresh_day", F.coalesce("planned", F.lit(False)).alias("planned"), age.alias("days_since_refresh"), regime_label(age, cfg.regime_bounds).alias("regime")
    )


def plan_expected_bands(calendar: DataFrame, band_lookup: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Expected agreements of every working hour of the calendar's days, as the live view expects them."""
    hours = with_hours(calendar.select("source", "day", "regime"), cfg.first_hour, cfg.last_hour)
    return predict_band_median(hours, band_lookup).select("source", "day", "hour", "regime", F.col("pred").alias("expected"))


def regime_calendar_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    loads, plans, registry = (read_table(spark, root, name) for name in ("loads", "planned_loads", "source_registry"))
    return regime_calendar(loads, plans, registry, job.as_of, job.plan_start, job.plan_end, job.panel)


def plan_expected_bands_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None) -> DataFrame:
    lookup = median_band_lookup(LiveInputs(spark, root, job, panel_path).history())
    return plan_expected_bands(regime_calendar_table(spark, root, job), lookup, job.panel)
