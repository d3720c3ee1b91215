"""The live view with expected counts from the saved hourly model instead of medians.

The job that trains the model and the one that shows the view meet only in the stored model: the view
finds the newest complete version, loads it, and names inputs that the model has never seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit import config as C
from pacekit.functions.columns import date_literal
from pacekit.operators.calendar import active_sources
from pacekit.operators.scaling import out_of_range_features
from pacekit.operators.windows import day_total_and_running
from pacekit.plans.band_model import predict_with_model, refit
from pacekit.plans.features import build_features
from pacekit.plans.live import LiveInputs
from pacekit.session import materialize, run_folder
from pacekit.sources import model_store


def todays_features(
    today: DataFrame, regimes: DataFrame, registry: DataFrame, as_of: dt.datetime, positive_source: str, cfg: C.PanelConfig = C.DEFAULT_PANEL
) -> DataFrame:
    """The model's features of each active source and hour of the day, up to the current one.

    For later hours the running count before the hour is not known yet.
    """
    hours = [h for h in cfg.hours if h <= as_of.hour]
    grid = active_sources(registry).join(regimes, "source", "left").withColumn("hour", F.explode(F.array(*[F.lit(h) for h in hours]).cast("array<int>")))
    rows = grid.join(today, ["source", "hour"], "left").withColumn("band", F.coalesce("n", F.lit(0)).cast("bigint"))
    rows = rows.withColumn("day", date_literal(as_of.date())).withColumn("weekday", F.dayofweek("day"))
    return build_features(day_total_and_running(rows), positive_source)


def model_pace_report(model: dict, features: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Expected, actual and delta of each hour, and the features outside the model's training range."""
    features = materialize(features, "pace_features")
    closed = F.col("hour") < as_of.hour
    warned = features.withColumn("out_of_range", out_of_range_features(model["ranges"], model["features"]))
    return warned.join(predict_with_model(model, features), ["source", "day", "hour"], "left").select(
        "source", "hour", F.col("pred").alias("expected"), F.when(closed, F.col("band_count")).alias("actual"),
        F.when(closed, F.col("band_count") - F.col("pred")).alias("delta"), "out_of_range",
    )


def train_pace_model(history: DataFrame, folder: str, job: C.JobConfig = C.DEFAULT_JOB) -> str:
    """Fit the hourly model on the panel rows of earlier days and store it as the folder's newest version."""
    return model_store.publish_model(refit(build_features(history, job.live_positive_source), job.band_k), folder)


def model_pace_report_table(spark: SparkSession, root: str, job: C.JobConfig = C.DEFAULT_JOB, panel_path: str | None = None) -> DataFrame:
    live, folder = LiveInputs(spark, root, job, panel_path), run_folder(spark, "pace_model")
    train_pace_model(materialize(live.history().drop("band_count", "raw_negative"), "live_history"), folder, job)
    features = todays_features(live.today(), live.regimes, live.registry, live.as_of, job.live_positive_source, live.cfg)
    return model_pace_report(model_store.newest_model(spark, folder), features, live.as_of)
