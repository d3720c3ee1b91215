"""Past days: their pacing tables and projections as they would have been, how each intake of new clients
raised them, which of them began like today, and panels that late agreements outdated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import date_literal, weekday_cos, weekday_sin
from pacekit.operators.calendar import active_sources
from pacekit.operators.filters import counted_agreements
from pacekit.operators.lookups import projection
from pacekit.operators.medians import growing_medians
from pacekit.operators.windows import band_from_cumulative, day_index
from pacekit.plans.live import LiveInputs
from pacekit.plans.panel import panel_from_tables, refresh_days, replace_days
from pacekit.session import materialize, run_folder
from pacekit.sources.tables import read_table


def replay_pace_days(panel: DataFrame, days: int = C.DEFAULT_JOB.replay_days) -> DataFrame:
    """The pacing table of the panel's last ``days`` days, each with what the days before it expect.

    All days are computed in one pass: a panel row counts for every later day, and the medians of
    all days come from running counts of values.  No day's expected counts see that day or a later one.
    """
    rows = materialize(day_index(band_from_cumulative(panel)), "replayed_panel")
    last = rows.agg(F.max("day_idx")).first()[0]
    if last is None:
        last = -1
    first = max(0, last - days + 1)
    seen = rows.withColumn("_from", F.greatest(F.col("day_idx") + 1, F.lit(first)))
    by_regime = growing_medians(seen, ["hour", "regime"], "band_count", "_from", last).withColumnsRenamed({"step": "day_idx", "median": "_regime_median"}).drop("n")
    by_hour = growing_medians(seen, ["hour"], "band_count", "_from", last).withColumnsRenamed({"step": "day_idx", "median": "_hour_median"}).drop("n")
    replayed = rows.where(F.col("day_idx") >= first).join(by_regime, ["day_idx", "hour", "regime"], "left").join(by_hour, ["day_idx", "hour"], "left")
    expected = F.coalesce(F.bround("_regime_median", 0), F.bround("_hour_median", 0), F.lit(0)).cast("bigint")
    delta = F.col("band_count") - F.col("expected")
    return replayed.withColumn("expected", expected).select(
        "source", "day", "hour", "regime", "expected", F.col("band_count").alias("actual"), delta.alias("delta"),
        F.when(delta > 0, "above").when(delta < 0, "below").otherwise("ok").alias("status"),
    )


def projection_reliability(panel: DataFrame, days: int = C.DEFAULT_JOB.replay_days, percent: float = C.DEFAULT_JOB.reliable_percent) -> DataFrame:
    """How far each hour's projected close was off on the panel's last ``days`` days, by source.

    Each day is projected with the median shares of the days before it, all sources together.  An
    hour is reliable if its mean error, and that of every later hour, is below ``percent``.
    """
    rows = materialize(day_index(panel), "projected_panel")
    last = rows.agg(F.max("day_idx")).first()[0]
    if last is None:
        last = -1
    first = max(0, last - days + 1)
    seen = rows.withColumn("_from", F.greatest(F.col("day_idx") + 1, F.lit(first)))
    shares = growing_medians(seen, ["hour", "regime"], "cum_share", "_from", last).select(F.col("step").alias("day_idx"), "hour", "regime", F.col("median").alias("share"))
    error = F.abs(projection(F.col("cum_count"), F.col("share")) - F.col("day_total"))
    hours = (
        rows.where(F.col("day_idx") >= first)
        .join(shares, ["day_idx", "hour", "regime"], "left")
        .select("source", "hour", error.alias("error"), (error / F.greatest("day_total", F.lit(1))).alias("relative"))
        .groupBy("source", "hour")
        .agg(F.count("error").alias("n"), F.count_if(F.col("error").isNull()).alias("missing"), F.avg("error").alias("mae"), (100 * F.avg("relative")).alias("mape"))
    )
    later = Window.partitionBy("source").orderBy(F.col("hour").desc())
    return hours.withColumn("reliable", F.bool_and(F.coalesce(F.col("mape") < percent, F.lit(False))).over(later))


def intake_response(panel: DataFrame, refreshes: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Mean daily agreements after each bulk intake of new clients, by regime, and against the source's steady days.

    An intake's days end when the next one begins.  lift is NULL for a source whose steady days
    had no agreements, or that had no such days.
    """
    days = panel.where(F.col("hour") == cfg.last_hour)
    parts = days.groupBy("source", "last_refresh_day", "regime").agg(F.count("*").alias("n_days"), F.sum("day_total").alias("total"))
    source, steady = Window.partitionBy("source"), F.col("regime") == C.STEADY
    usual = F.try_divide(F.sum(F.when(steady, F.col("total"))).over(source), F.sum(F.when(steady, F.col("n_days"))).over(source))
    mean = F.col("total") / F.col("n_days")
    return (
        parts.withColumn("usual", usual)
        .withColumnRenamed("last_refresh_day", "refresh_day")
        .join(refreshes, ["source", "refresh_day"])
        .select("source", "refresh_day", "regime", F.col("max_new_clients").alias("new_clients"), "n_days", mean.alias("mean_total"), F.try_divide(mean, F.col("usual")).alias("lift"))
    )


def similar_days(
    history: DataFrame, today: DataFrame, regimes: DataFrame, registry: DataFrame, day: dt.date, k: int = C.DEFAULT_JOB.similar_days
) -> DataFrame:
    """The ``k`` earlier days of each source that began most like ``day``, and the totals they reached.

    Days are compared by their age since the last intake, their weekday and their agreements of
    the early hours, each in units of its spread over the source's own past.  Ties go to the
    earlier day.  today: (source, hour, n), of which only the early hours count.
    """
    early = max(C.EARLY_HOURS)
    features = lambda age, early_total: {
        "age": F.coalesce(age, F.lit(C.IMPUTED_DAYS_SINCE)), "sin": weekday_sin(F.col("weekday")), "cos": weekday_cos(F.col("weekday")), "early": early_total,
    }
    begun = today.where(F.col("hour") <= early).groupBy("source").agg(F.sum("n").alias("_begun"))
    now = active_sources(registry).join(regimes, "source", "left").join(begun, "source", "left").withColumn("weekday", F.dayofweek(date_literal(day)))
    now = now.select("source", *[c.alias(f"_{name}") for name, c in features(F.col("days_since_refresh"), F.coalesce("_begun", F.lit(0))).items()])
    past = history.where((F.col("hour") == early) & (F.col("day") < date_literal(day)))
    of_day = features(F.col("days_since_refresh"), F.col("cum_count"))
    past = past.select("source", "day", "day_total", "cum_count", *[c.alias(name) for name, c in of_day.items()])
    source = Window.partitionBy("source")
    spread = lambda name: F.coalesce(F.nullif(F.stddev_pop(name).over(source), F.lit(0.0)), F.lit(1.0))
    spreads = past.select("*", *[spread(name).alias(f"{name}_spread") for name in of_day])
    apart = sum((F.pow((F.col(name) - F.col(f"_{name}")) / F.col(f"{name}_spread"), F.lit(2)) for name in of_day), F.lit(0.0))
    rank = F.row_number().over(source.orderBy("d2", "day"))
    return (
        spreads.join(now, "source").withColumn("d2", F.round(apart, 9)).withColumn("rank", rank).where(F.col("rank") <= k)
        .select("source", "rank", F.col("day").alias("similar_day"), "d2", F.col("cum_count").alias("early_total"), "day_total")
    )


def projection_reliability_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return projection_reliability(panel_from_tables(spark, root, job.panel), job.replay_days, job.reliable_percent)


def intake_response_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return intake_response(panel_from_tables(spark, root, job.panel), refresh_days(read_table(spark, root, "loads"), job.panel), job.panel)


def similar_days_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None) -> DataFrame:
    live = LiveInputs(spark, root, job, panel_path)
    return similar_days(live.history(), live.today(), live.regimes, live.registry, live.as_of.date(), job.similar_days)


def replay_pace_days_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    """Store the replayed days by day, and return the stored table; a rerun into the same table replaces its days."""
    path = run_folder(spark, "pace_days")
    replayed = replay_pace_days(panel_from_tables(spark, root, job.panel), job.replay_days)
    replace_days(replayed, path)
    return spark.read.schema(replayed.schema).parquet(path).select(*replayed.columns)


def stale_panel_days(
    agreements: DataFrame, agents: DataFrame, rules: DataFrame, registry: DataFrame, cfg: C.PanelConfig = C.DEFAULT_PANEL, extraction_hour: int = C.DEFAULT_JOB.extraction_hour
) -> DataFrame:
    """Source-days whose counts grew after their extraction in the next morning.

    Each agreement of an hour counts from the first of its rows to arrive, so one that was sent
    again later changes nothing.  ``complete_at`` is when the last of them had arrived.
    """
    counted = counted_agreements(agreements, agents, rules, cfg).join(active_sources(registry), "source", "left_semi")
    day = F.to_date("issued_at")
    arrived = (
        counted.where(F.dayofweek("issued_at").isin(*cfg.weekdays))
        .groupBy("source", day.alias("day"), F.hour("issued_at").alias("hour"), "agreement_id")
        .agg(F.min("ingested_at").alias("arrived_at"))
    )
    extracted_at = (F.date_add("day", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {extraction_hour} HOURS"))
    days = arrived.groupBy("source", "day").agg(
        F.count_if(F.col("arrived_at") < extracted_at).alias("first_total"), F.count("*").alias("final_total"), F.max("arrived_at").alias("complete_at")
    )
    return days.where("final_total > first_total").select(
        "source", "day", "first_total", "final_total", (F.col("final_total") - F.col("first_total")).alias("missed"), "complete_at"
    )


def stale_panel_days_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    tables = (read_table(spark, root, name) for name in ("agreements", "agents", "exclusion_rules", "source_registry"))
    return stale_panel_days(*tables, job.panel, job.extraction_hour)
