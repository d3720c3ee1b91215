"""Lookups, projections, scalers, metrics, gates and the live view on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacekit.operators import metrics
from pacekit.operators.lookups import (
    lookup_share_with_fallback,
    median_band_lookup,
    median_share_lookup,
    predict_band_median,
    projection,
)
from pacekit.operators.scaling import apply_minmax_scaler, apply_standard_scaler, fit_minmax_scaler, fit_standard_scaler, out_of_range_report
from pacekit.plans import band_model, live
from pacekit.sources.tables import SOURCE_REGISTRY

D = dt.date


def test_medians_round_half_to_even(spark):
    rows = [(8, "a", v) for v in (0, 1)] + [(9, "a", v) for v in (2, 3)] + [(10, "a", v) for v in (3, 4)]
    df = spark.createDataFrame(rows, "hour int, regime string, band_count bigint")
    got = {(r.level, r.hour): r.median for r in median_band_lookup(df).collect()}
    assert got[("hour_regime", 8)] == 0 and got[("hour_regime", 9)] == 2 and got[("hour_regime", 10)] == 4


def test_band_baseline_fallbacks(spark):
    train = spark.createDataFrame([(8, "a", 5), (8, "a", 7), (9, "b", 3)], "hour int, regime string, band_count bigint")
    test = spark.createDataFrame([(8, "a"), (8, "b"), (12, "a")], "hour int, regime string")
    got = {(r.hour, r.regime): (r.pred, r.level) for r in predict_band_median(test, median_band_lookup(train)).collect()}
    assert got == {(8, "a"): (6, "hour_regime"), (8, "b"): (6, "hour"), (12, "a"): (0, "default")}


def test_projection(spark):
    df = spark.createDataFrame([(6, 0.25), (6, 0.0), (6, None)], "c bigint, s double")
    assert [r[0] for r in df.select(projection(F.col("c"), F.col("s"))).collect()] == [24.0, None, None]


def test_weekday_fallback(spark):
    train = spark.createDataFrame(
        [(8, "a", 2, 0.0), (8, "a", 3, 1.0)], "hour int, regime string, weekday int, cum_share double"
    )
    lookup = median_share_lookup(train)
    test = spark.createDataFrame([(8, "a", 2, 6)], "hour int, regime string, weekday int, cum_count bigint")
    row = lookup_share_with_fallback(
        test, lookup, [("hour_regime_weekday", ["hour", "regime", "weekday"]), ("hour_regime", ["hour", "regime"])]
    ).first()
    assert row.share == 0.5 and row.level == "hour_regime"
    assert row.cum_count / row.share == 12


def test_standard_scaling_uses_population_deviation(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    query = spark.createDataFrame([(4.0,)], "x double")
    z = apply_standard_scaler(query, fit_standard_scaler(train, ["x"]), ["x"]).first()["x_z"]
    assert z == pytest.approx(2.449490, abs=1e-6)


def test_minmax_scaling_clips_and_reports(spark):
    train = spark.createDataFrame([(10.0,), (20.0,)], "x double")
    query = spark.createDataFrame([(5.0,), (15.0,), (25.0,)], "x double")
    got = [r["x_mm"] for r in apply_minmax_scaler(query, fit_minmax_scaler(train, ["x"]), ["x"]).collect()]
    assert got == [0.0, 0.5, 1.0]
    report = {r.feature: r.n_out for r in out_of_range_report(train, query, ["x"]).collect()}
    assert report == {"x": 2, "any": 2}


def test_mape_floor(spark):
    df = spark.createDataFrame([(2.0, 0), (8.0, 10)], "p double, actual bigint")
    row = metrics.error_metrics(df, {"m": "p"}).first()
    assert row.mae == 2.0 and row.mape == pytest.approx(110.0)


def test_directional_accuracy(spark):
    df = spark.createDataFrame([(2, 3, 4), (2, 2, 4), (2, 1, 2), (2, 3, 1)], "baseline_pred bigint, knn_pred bigint, actual bigint")
    row = metrics.directional_accuracy(df).first()
    assert (row.n_eligible, row.n_hit) == (3, 1) and row.dir_acc == pytest.approx(1 / 3)


def test_paired_t_test(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "d double")
    row = metrics.paired_t_test(df, "d").first()
    assert row.t == pytest.approx(3.872983, abs=1e-6) and row.df == 3
    assert row.p == pytest.approx(0.030466, abs=1e-6) and row.significant


def test_paired_t_test_without_spread(spark):
    row = metrics.paired_t_test(spark.createDataFrame([(1.0,), (1.0,)], "d double"), "d").first()
    assert row.t is None and row.p is None and not row.significant


def test_fold_summary_ties_fail(spark):
    rows = [(f, 1, 1, 1) for f in (1, 2, 3)] + [(4, 2, 2, 3)]
    bt = spark.createDataFrame(rows, "fold int, actual bigint, knn_pred bigint, baseline_pred bigint")
    got = {r.fold: r.ok for r in band_model.fold_summary(bt).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 0: False}


def test_pace_at_half_past_eleven(spark):
    registry = spark.createDataFrame([("A", "a", D(2024, 1, 1), True)], SOURCE_REGISTRY)
    lookup = median_band_lookup(spark.createDataFrame([(h, "steady", 3) for h in range(8, 20)], "hour int, regime string, band_count bigint"))
    regimes = spark.createDataFrame([("A", "steady")], "source string, regime string")
    counts = [(8, n) for n in range(2)] + [(9, n) for n in range(10, 13)] + [(10, n) for n in range(20, 25)]
    today = spark.createDataFrame([("A", i, h) for h, i in counts], "source string, agreement_id bigint, hour int")
    bands = live.pace_bands(live.hourly_counts(today), lookup, regimes, registry, dt.datetime(2024, 1, 30, 11, 30))
    got = [r.status for r in bands.orderBy("hour").collect()]
    assert got == ["below", "ok", "above", "in_progress"] + ["future"] * 8
