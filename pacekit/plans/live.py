"""The live pacing view: at a given moment, is each source on pace, and where will it close?

Nothing here reads the wall clock: every operator takes the moment ``as_of`` explicitly, so
the same code serves a dashboard refresh, a back-fill and the streaming job.  Expected
counts and shares come from panel rows of earlier days only, and loads after ``as_of``
are not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import cumulative_share, date_literal, regime_label, ts_literal
from pacekit.operators.calendar import active_sources
from pacekit.operators.filters import counted_agreements
from pacekit.operators.lookups import median_band_lookup, predict_band_median
from pacekit.operators.medians import selected_medians
from pacekit.operators.windows import band_from_cumulative
from pacekit.plans.panel import build_panel, read_panel
from pacekit.session import materialize, run_folder
from pacekit.sources.tables import read_table

PACE_COLUMNS = ["source", "hour", "expected", "actual", "delta", "status"]


def current_regime(loads: DataFrame, registry: DataFrame, as_of: dt.datetime, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Each active source's latest refresh seen at ``as_of``, its age and regime, plus 'all'."""
    seen = loads.where(
        (F.col("loader_id") == cfg.refresh_loader)
        & (F.col("new_clients") > cfg.refresh_min_new)
        & (F.col("loaded_at") <= ts_literal(as_of))
    ).select("source", F.to_date("loaded_at").alias("d"))
    per_source = seen.groupBy("source").agg(F.max("d").alias("last_refresh_day"))
    sources = active_sources(registry).join(per_source, "source", "left")
    overall = seen.agg(F.lit("all").alias("source"), F.max("d").alias("last_refresh_day"))
    rows = sources.unionByName(overall)
    age = F.datediff(date_literal(as_of.date()), F.col("last_refresh_day")).cast("int")
    return rows.select(
        "source", "last_refresh_day", age.alias("days_since_refresh"), regime_label(age, cfg.regime_bounds).alias("regime")
    )


def history_panel(agreements, agents, rules, loads, registry, as_of: dt.datetime, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Panel rows of the days before ``as_of``, with each hour's own count as ``band_count``."""
    end = as_of.date() - dt.timedelta(days=1)
    panel = build_panel(agreements, agents, rules, loads, registry, cfg.with_window(cfg.start, end))
    return band_from_cumulative(panel)


def stored_history(spark: SparkSession, panel_path: str, as_of: dt.datetime) -> DataFrame:
    """Rows of a stored panel (as written by the panel jobs) for the days before ``as_of``.

    A dashboard refresh then reads the small stored panel, pruned to earlier day partitions,
    and scans raw agreements for the current day only.
    """
    panel = read_panel(spark, panel_path).where(F.col("day") < date_literal(as_of.date()))
    return band_from_cumulative(panel)


def today_counts(agreements, agents, rules, as_of: dt.datetime, cfg: C.PanelConfig = C.DEFAULT_PANEL) -> DataFrame:
    """Counted agreement rows issued on the day of ``as_of`` up to ``as_of``."""
    day = as_of.date()
    rows = counted_agreements(agreements, agents, rules, cfg.with_window(day, day))
    return rows.where(F.col("issued_at") <= ts_literal(as_of)).select(
        "source", "agreement_id", F.hour("issued_at").alias("hour")
    )


def hourly_counts(counted_today: DataFrame) -> DataFrame:
    """Distinct agreements per (source, hour) of the day; an id issued in two hours counts in both."""
    return counted_today.groupBy("source", "hour").agg(F.count_distinct("agreement_id").alias("n"))


def _status(hour: Column, current: int, delta: Column) -> Column:
    return (
        F.when(hour == current, "in_progress")
        .when(hour > current, "future")
        .when(delta > 0, "above")
        .when(delta < 0, "below")
        .otherwise("ok")
    )


def pace_bands(
    today: DataFrame,
    band_lookup: DataFrame,
    regimes: DataFrame,
    registry: DataFrame,
    as_of: dt.datetime,
    cfg: C.PanelConfig = C.DEFAULT_PANEL,
) -> DataFrame:
    """Twelve bands per active source: expected, actual, delta and status at ``as_of``.

    ``today`` has the day's counts (source, hour, n); hours without agreements may be missing.
    Closed hours are 'above', 'ok' or 'below' by the sign of delta; the current hour is
    'in_progress' and later hours 'future', both with NULL actual and delta.
    """
    current = as_of.hour
    grid = active_sources(registry).join(regimes.select("source", "regime"), "source", "left").withColumn(
        "hour", F.explode(F.sequence(F.lit(cfg.first_hour), F.lit(cfg.last_hour)))
    )
    expected = predict_band_median(grid, band_lookup).select("source", "hour", F.col("pred").alias("expected"))
    actual = today.select("source", "hour", F.col("n").alias("_n"))
    rows = grid.select("source", "hour").join(expected, ["source", "hour"], "left").join(actual, ["source", "hour"], "left")
    closed = F.col("hour") < current
    actual_col = F.when(closed, F.coalesce(F.col("_n"), F.lit(0))).cast("bigint")
    delta = actual_col - F.col("expected")
    return rows.select(
        "source",
        F.col("hour").cast("int").alias("hour"),
        F.col("expected").cast("bigint").alias("expected"),
        actual_col.alias("actual"),
        delta.cast("bigint").alias("delta"),
        _status(F.col("hour"), current, delta).alias("status"),
    )


def pace_alerts(bands: DataFrame, delta: int = C.DEFAULT_JOB.alert_delta, hours: int = C.DEFAULT_JOB.alert_hours) -> DataFrame:
    """Runs of at least ``hours`` closed hours of a source whose delta is ``delta`` or less.

    In a run the hour and the row's place among the source's low hours grow together, so their
    difference names the run.  Hours in progress and to come have no delta and are never low.
    """
    place = F.row_number().over(Window.partitionBy("source").orderBy("hour"))
    run = Window.partitionBy("source", "_run")
    low = bands.where(F.col("delta") <= delta).withColumn("_run", F.col("hour") - place)
    low = low.withColumn("run_start", F.min("hour").over(run)).withColumn("run_length", F.count("*").over(run).cast("int"))
    return low.where(F.col("run_length") >= hours).select("source", "hour", "expected", "actual", "delta", "run_start", "run_length")


def share_cells(history: DataFrame) -> DataFrame:
    """Exact median cum_share per (hour, regime), sources pooled, zeros included."""
    counts = history.where(F.col("cum_share").isNotNull()).groupBy("hour", "regime", "cum_share").agg(F.count("*").alias("n"))
    return selected_medians(counts, ["hour", "regime"], "cum_share").select("hour", "regime", F.col("median").alias("share"))


def live_projection(
    today: DataFrame,
    shares: DataFrame,
    regimes: DataFrame,
    registry: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Running count of today's agreements through the current hour, and the close.

    The running count sums the distinct agreements of each hour, as the panel's does.
    projected_close = round(cum_count / share) half to even, with the median share of the
    current hour and the source's regime; NULL when that share is missing or <= 0.
    """
    current = as_of.hour
    counts = today.where(F.col("hour") <= current).groupBy("source").agg(F.sum("n").alias("_n"))
    cell = shares.where(F.col("hour") == current).select("regime", "share")
    rows = (
        active_sources(registry)
        .join(regimes.select("source", "regime"), "source", "left")
        .join(counts, "source", "left")
        .join(F.broadcast(cell), "regime", "left")
    )
    cum = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return rows.select(
        "source",
        F.lit(current).cast("int").alias("current_hour"),
        cum.alias("cum_count"),
        "share",
        F.when(F.col("share") > 0, F.bround(cum / F.col("share"), 0)).cast("bigint").alias("projected_close"),
    )


def closed_hours_projection(
    today: DataFrame, shares: DataFrame, regimes: DataFrame, registry: DataFrame, as_of: dt.datetime, cfg: C.PanelConfig = C.DEFAULT_PANEL
) -> DataFrame:
    """The day's close as projected after each closed hour.

    Shares are those of whole hours, so a running count that ends inside an hour reads low; here
    agreements of the hour in progress change nothing.
    """
    closed = F.sequence(F.lit(cfg.first_hour), F.lit(min(as_of.hour - 1, cfg.last_hour)))
    if as_of.hour <= cfg.first_hour:
        closed = F.array().cast("array<int>")
    grid = active_sources(registry).join(regimes.select("source", "regime"), "source", "left").withColumn("hour", F.explode(closed))
    running = Window.partitionBy("source").orderBy("hour")
    rows = grid.join(today, ["source", "hour"], "left").withColumn("cum_count", F.sum(F.coalesce("n", F.lit(0))).over(running))
    return rows.join(shares, ["hour", "regime"], "left").select(
        "source", "hour", "cum_count", "share", F.when(F.col("share") > 0, F.bround(F.col("cum_count") / F.col("share"), 0)).cast("bigint").alias("projected_close")
    )


ALL = "all"


def summed_history(history: DataFrame) -> DataFrame:
    """Panel rows of all sources together, one for each (day, hour).

    A day has the regime of the source that was refreshed last.
    """
    summed = history.groupBy("day", "hour").agg(
        F.sum("band_count").alias("band_count"), F.sum("cum_count").alias("_cum"), F.sum("day_total").alias("_total"), F.min("days_since_refresh").alias("_age")
    )
    return summed.select("day", "hour", "band_count", cumulative_share(F.col("_cum"), F.col("_total")).alias("cum_share"), regime_label(F.col("_age")).alias("regime"))


def all_sources_payload(history: DataFrame, bands: DataFrame, projection: DataFrame, regimes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The pacing document of all sources together.

    Its counts are the sums of the sources' own; its expected counts and shares come from summed
    days, since a sum of medians is not the median of sums.
    """
    summed = summed_history(history)
    regime = regimes.where(F.col("source") == ALL)
    actual = bands.groupBy("hour").agg(F.sum("actual").alias("actual")).crossJoin(F.broadcast(regime.select("source", "regime")))  # one row
    delta = F.col("actual") - F.col("pred")
    all_bands = predict_band_median(actual, median_band_lookup(summed)).select(
        "source", "hour", F.col("pred").alias("expected"), "actual", delta.alias("delta"), _status(F.col("hour"), as_of.hour, delta).alias("status")
    )
    share = share_cells(summed).where(F.col("hour") == as_of.hour).select("regime", "share")
    total = projection.agg(F.lit(ALL).alias("source"), F.coalesce(F.sum("cum_count"), F.lit(0)).alias("cum_count"))
    all_projection = total.join(regime.select("source", "regime"), "source").join(share, "regime", "left").select(
        "source", F.lit(as_of.hour).alias("current_hour"), "cum_count",
        F.when(F.col("share") > 0, F.bround(F.col("cum_count") / F.col("share"), 0)).cast("bigint").alias("projected_close"),
    )
    return pace_payload(all_bands, all_projection, regimes, as_of)


def pace_payload(bands: DataFrame, projection: DataFrame, regimes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One nested document per source: meta, running count, projection and ordered bands."""
    ordered = bands.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("hour", "expected", "actual", "delta", "status"))).alias("bands")
    )
    rows = projection.join(ordered, "source", "left").join(regimes.select("source", "regime", "days_since_refresh"), "source", "left")
    return rows.select(
        "source",
        F.struct(
            F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("generated_at"),
            F.col("regime").alias("regime"),
            F.col("days_since_refresh").cast("int").alias("days_since_refresh"),
        ).alias("meta"),
        F.struct(
            F.col("current_hour").alias("current_hour"),
            F.col("cum_count").alias("cum_count"),
            F.col("projected_close").alias("projected_close"),
            F.col("bands").alias("bands"),
        ).alias("data"),
        F.array().cast("array<string>").alias("errors"),
    )


def write_payload_json(payload: DataFrame, path: str) -> None:
    """JSON text, one document per line, with NULL fields written out as null."""
    payload.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(path)


# --- registered jobs -----------------------------------------------------------------------


class LiveInputs:
    """The input tables and the derived lookups of the live view at one moment."""

    def __init__(self, spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None):
        self.spark = spark
        self.panel_path = panel_path
        self.as_of = job.as_of
        self.cfg = job.panel
        self.agreements = read_table(spark, root, "agreements")
        self.agents = read_table(spark, root, "agents")
        self.rules = read_table(spark, root, "exclusion_rules")
        self.loads = read_table(spark, root, "loads")
        self.registry = read_table(spark, root, "source_registry")
        self.regimes = current_regime(self.loads, self.registry, self.as_of, self.cfg)

    def history(self) -> DataFrame:
        """Panel rows before ``as_of``: from the stored panel when one is given, else rebuilt."""
        if self.panel_path:
            return stored_history(self.spark, self.panel_path, self.as_of)
        return history_panel(self.agreements, self.agents, self.rules, self.loads, self.registry, self.as_of, self.cfg)

    def today(self) -> DataFrame:
        return hourly_counts(today_counts(self.agreements, self.agents, self.rules, self.as_of, self.cfg))


def current_regime_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB) -> DataFrame:
    return LiveInputs(spark, root, job).regimes


def live_pace_report_table(
    spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None
) -> DataFrame:
    live = LiveInputs(spark, root, job, panel_path)
    lookup = median_band_lookup(live.history())
    return pace_bands(live.today(), lookup, live.regimes, live.registry, live.as_of, live.cfg)


def live_projection_table(
    spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None
) -> DataFrame:
    live = LiveInputs(spark, root, job, panel_path)
    return live_projection(live.today(), share_cells(live.history()), live.regimes, live.registry, live.as_of)


def pace_payload_table(
    spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None
) -> DataFrame:
    live = LiveInputs(spark, root, job, panel_path)
    # Bands and projection both need these, and the documents are both written and returned.
    history, today = materialize(live.history(), "live_history"), materialize(live.today(), "live_today")
    regimes = materialize(live.regimes, "live_regimes")
    bands = pace_bands(today, median_band_lookup(history), regimes, live.registry, live.as_of, live.cfg)
    proj = live_projection(today, share_cells(history), regimes, live.registry, live.as_of)
    payload = materialize(pace_payload(bands, proj, regimes, live.as_of), "pace_documents")
    write_payload_json(payload, run_folder(spark, "pace_payload"))
    return payload


def all_sources_pace_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None) -> DataFrame:
    live = LiveInputs(spark, root, job, panel_path)
    history, today = materialize(live.history(), "live_history"), live.today()
    bands = pace_bands(today, median_band_lookup(history), live.regimes, live.registry, live.as_of, live.cfg)
    proj = live_projection(today, share_cells(history), live.regimes, live.registry, live.as_of)
    return all_sources_payload(history, bands, proj, live.regimes, live.as_of)


def closed_hours_projection_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None) -> DataFrame:
    live = LiveInputs(spark, root, job, panel_path)
    return closed_hours_projection(live.today(), share_cells(live.history()), live.regimes, live.registry, live.as_of, live.cfg)


def pace_alerts_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None) -> DataFrame:
    return pace_alerts(live_pace_report_table(spark, root, job, panel_path), job.alert_delta, job.alert_hours)
