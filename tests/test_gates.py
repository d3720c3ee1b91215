"""Promotion gates on hand-built rows that reach every verdict, and the saved band model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacekit.plans import band_model, close_model, projections


@pytest.mark.parametrize(
    ("actual", "knn", "folds_ok", "failures"),
    [
        (10, 12, True, []),
        (10, 12, False, ["all_folds"]),
        (10, 12, None, ["all_folds"]),
        (0, 18, True, ["mae", "delta_pct"]),
        (10, 19, True, ["mae", "delta_pct", "directional"]),
        (10, 28, True, ["mae", "delta_pct", "directional"]),
    ],
)
def test_band_gate(spark, actual, knn, folds_ok, failures):
    # the baseline says 19; a model that repeats it has not moved in the right direction
    last = spark.createDataFrame([(actual, knn, 19)] * 3, "actual bigint, knn_pred bigint, baseline_pred bigint")
    summary = spark.createDataFrame([(0, folds_ok), (1, True)], "fold int, ok boolean")
    row = band_model.gate_band_model(last, summary).first()
    assert row.failures == failures and row.promote == (not failures)


@pytest.mark.parametrize(
    ("delta", "thin", "verdict"),
    [(-5.0, 0.10, "adopt"), (-4.9, 0.0, "keep_too_little_gain"), (-5.0, 0.11, "keep_too_sparse"), (-4.9, 0.5, "keep_too_little_gain")],
)
def test_weekday_verdict(spark, delta, thin, verdict):
    rows = spark.createDataFrame([(delta, thin)], "delta double, thin double")
    assert rows.select(projections.weekday_verdict(F.col("delta"), F.col("thin"))).first()[0] == verdict


@pytest.mark.parametrize(
    ("hour_only", "knn", "best", "verdict"),
    [
        (194, 194, "hour_only", "promote"),
        (219, 194, "knn_2d", "promote"),
        (219, 195, "knn_2d", "keep_below_threshold"),
        (200, 200, "hour_only", "keep_none_improves"),
    ],
)
def test_short_window_gate(spark, hour_only, knn, best, verdict):
    # errors against 100: the baseline's is 100, and 95 is not yet clearly better
    models = spark.createDataFrame([(100.0, 200.0, float(hour_only), float(knn)), (None, 1.0, 1.0, 1.0)], "actual double, baseline double, hour_only double, knn_2d double")
    row = close_model.gate_short_window(models).first()
    assert (row.best, row.verdict) == (best, verdict)


def test_close_gate(spark):
    kinds = "regime string, hour int, actual double, pred double, pred_base double"
    better = [("a", 9, 50.0, 55.0, 60.0), ("b", 10, 50.0, 55.0, 60.0)]
    row = close_model.gate_close_model(spark.createDataFrame(better, kinds)).first()
    assert (row.mae, row.delta_pct, row.regimes_improved, row.promote, row.degraded_hours) == (5.0, -50.0, 2, True, [])
    one_worse = [better[0], ("b", 10, 50.0, 61.0, 60.0), ("b", 11, 50.0, None, 60.0)]
    row = close_model.gate_close_model(spark.createDataFrame(one_worse, kinds)).first()
    assert (row.regimes_improved, row.promote, row.degraded_hours) == (1, False, [10])


def test_reloaded_band_model_is_the_fitted_one(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    rows = [("s", day, hour, (3 * i + hour) % 17, *[float((i * 7 + hour * k) % 11) / 7 for k in range(1, 8)]) for i, day in enumerate(days) for hour in (8, 9, 10)]
    kinds = "source string, day date, hour int, band_count bigint, " + ", ".join(f"f{k} double" for k in range(1, 8))
    values = {c: F.col(f"f{k}") for k, c in enumerate(band_model.FEATURES, 1)}
    keep = [F.col(c) for c in (*band_model.KEYS, "band_count") if c not in values]
    feats = spark.createDataFrame(rows, kinds).select(*keep, *[v.alias(c) for c, v in values.items()]).repartition(7)
    assert band_model.refit_and_check(spark, feats, 3).count() == len(rows)


@pytest.mark.parametrize(
    ("knn", "baseline", "verdicts"),
    [
        (2, 3, (True, True, True, True, True)),
        (3, 4, (False, True, True, False, True)),  # an error of three is too much
        (2, 2, (True, False, True, False, False)),  # a model that repeats the baseline has no direction
        (2, 1, (True, False, True, False, False)),
    ],
)
def test_acceptance_gate(spark, knn, baseline, verdicts):
    last = spark.createDataFrame([(10, 10 + knn, 10 + baseline)] * 4, "actual bigint, knn_pred bigint, baseline_pred bigint")
    hours = [("train", 9, "steady", n) for n in (9, 10, 11)] + [("test", 9, "steady", 10)]
    row = band_model.gate_acceptance(last, spark.createDataFrame(hours, "role string, hour int, regime string, band_count bigint")).first()
    assert (row.mae_ok, row.dir_ok, row.iqr_ok, row.accepted, row.gain_ok) == verdicts


def test_acceptance_needs_counts_in_the_middle_half(spark):
    last = spark.createDataFrame([(10, 11, 13)], "actual bigint, knn_pred bigint, baseline_pred bigint")
    hours = [("train", 9, "steady", n) for n in (9, 10, 11)] + [("test", 9, "steady", n) for n in (10, 99)]
    row = band_model.gate_acceptance(last, spark.createDataFrame(hours, "role string, hour int, regime string, band_count bigint")).first()
    assert (row.iqr, row.iqr_ok, row.accepted, row.gain_ok) == (0.5, False, False, True)


@pytest.mark.parametrize(
    ("actual", "two", "three", "verdict"),
    [
        (100, 105, 105, "simplify"),
        (1000, 1021, 1020, "keep_out_of_thresholds"),
        (10, 12, 15, "keep_out_of_thresholds"),  # a small error, but a fifth of the total
        (100, 106, 105, "keep_degraded"),
    ],
)
def test_regime_merge_gate(spark, actual, two, three, verdict):
    rows = spark.createDataFrame([(float(actual), float(two), float(three))], "actual double, pred_two double, pred_three double")
    assert projections.gate_regime_merge(rows).first().verdict == verdict


def test_validation_file_reads_back(spark, tmp_path):
    rows = [(1, dt.date(2024, 1, 2), 9, "a,b", None, 5, 7, 4), (2, dt.date(2024, 1, 3), 10, 'q"x', "steady", 0, 0, 1)]
    bt = spark.createDataFrame(rows, "fold int, day date, hour int, source string, regime string, actual bigint, knn_pred bigint, baseline_pred bigint")
    written = band_model.validation_rows(bt)
    band_model.write_validation_csv(written, str(tmp_path / "rows"))
    back = band_model.read_validation_csv(spark, str(tmp_path / "rows"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, written.collect()))
    assert [(r.err_knn, r.err_baseline) for r in back.orderBy("fold").collect()] == [(2, 1), (0, 1)]
