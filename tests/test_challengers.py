"""The ridge, two-feature and ablation challengers against NumPy on small made-up panels."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacekit.config import JobConfig
from pacekit.operators import neighbours
from pacekit.plans import band_model, close_model


def feature_rows(spark, n_days=9, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_days):
        for s in "ab":
            for hour in (8, 9, 10):
                count = int(rng.integers(0, 12))
                rows.append((s, dt.date(2024, 1, 1) + dt.timedelta(days=i), hour, i, "steady", count, int(rng.integers(0, 20)), float(np.sin(i)), float(np.cos(i)), int(rng.integers(0, 30)), int(s == "a"), int(rng.integers(0, 9))))
    kinds = "source string, day date, hour int, day_idx int, regime string, band_count bigint, days_since_refresh int, weekday_sin double, weekday_cos double, cum_lag bigint, source_flag int, early_total bigint"
    return spark.createDataFrame(rows, kinds)


def nearest_mean(train, test, features, k, key=("source", "day", "hour"), target="band_count", pick=lambda y: np.round(np.mean(y))):
    """Brute force over all pairs, ties to the smaller key."""
    x, q = train[features].to_numpy(float), test[features].to_numpy(float)
    order = train[list(key)].apply(tuple, axis=1).tolist()
    for row in q:
        d = ((x - row) ** 2).sum(axis=1).round(9)
        best = sorted(range(len(x)), key=lambda i: (d[i], order[i]))[:k]
        yield float(pick(train[target].to_numpy()[best]))


def test_ridge_solves_the_normal_equations(spark):
    job = JobConfig(n_folds=2, fold_size=2)
    scaled, _ = band_model.fold_rows(feature_rows(spark), job)
    got = band_model.ridge_band(scaled, 1.5).toPandas().sort_values(["fold", "source", "day", "hour"])
    rows, want = scaled.toPandas(), []
    cols = [band_model.z(c) for c in band_model.FEATURES]
    for fold in (1, 2):
        train, test = (rows[(rows.fold == fold) & (rows.role == role)].sort_values(["source", "day", "hour"]) for role in ("train", "test"))
        x = np.column_stack([np.ones(len(train)), train[cols].to_numpy(float)])
        penalty = 1.5 * np.diag([0.0] + [1.0] * len(cols))
        weights = np.linalg.solve(x.T @ x + penalty, x.T @ train.band_count.to_numpy(float))
        want += (np.column_stack([np.ones(len(test)), test[cols].to_numpy(float)]) @ weights).tolist()
    assert len(want) == 24 and got.pred.tolist() == pytest.approx(want)


def test_two_feature_model(spark):
    rows = feature_rows(spark).withColumn("cum_count", F.col("cum_lag") + F.col("band_count")).withColumn("role", F.when(F.col("day_idx") < 7, "train").otherwise("test"))
    got = close_model.knn_two_feature(rows, k=4).toPandas().sort_values(["source", "day", "hour"])
    data = rows.toPandas().sort_values(["source", "day", "hour"])
    train, test = data[data.role == "train"].copy(), data[data.role == "test"].copy()
    lo, hi = train.cum_count.min(), train.cum_count.max()
    for part in (train, test):
        part["h"], part["c"] = (part.hour - 8) / 11, ((part.cum_count - lo) / (hi - lo)).clip(0, 1)
    assert got.pred.tolist() == list(nearest_mean(train, test, ["h", "c"], 4, pick=np.median))
    few = close_model.knn_two_feature(rows.where("role = 'test' OR day_idx = 0"), k=7).toPandas()  # six training rows
    medians = data[data.day_idx == 0].groupby("hour").band_count.median()
    assert few.pred.tolist() == [medians[h] for h in few.hour]


def test_ablation_takes_only_its_features(spark):
    job = JobConfig(n_folds=2, fold_size=2, ablation_k=3)
    feats = feature_rows(spark, seed=5)
    got = {(r.panel, r.features): r for r in band_model.ablation_study(feats, job).collect()}
    assert set(got) == {(p, f) for p in ("dense", "sparse") for f in band_model.FEATURE_SETS}
    for panel, part in (("dense", feats), ("sparse", feats.where("band_count > 0"))):
        rows = band_model.fold_rows(part, job, folds=[2])[0].toPandas()
        train, test = rows[rows.role == "train"], rows[rows.role == "test"]
        for name, features in band_model.FEATURE_SETS.items():
            predicted = np.array(list(nearest_mean(train, test, [band_model.z(c) for c in features], 3)))
            assert (got[panel, name].n, got[panel, name].mae_knn) == (len(test), pytest.approx(np.abs(predicted - test.band_count).mean()))


def test_more_sources_do_not_mean_more_comparisons(spark, monkeypatch):
    """Eight times the training rows cost a query at most 1.5 times the pairs."""

    def panel(sources, seed):
        rng = np.random.default_rng(seed)
        pace = rng.uniform(1, 6, (sources, 1, 1))
        count = rng.poisson(pace, (sources, 30, 12)).cumsum(axis=2)
        hour, day = np.broadcast_to(np.arange(12), count.shape), np.broadcast_to(np.arange(30)[:, None], count.shape)
        early = np.where(hour > 1, count[:, :, 1:2], 0)
        features = [hour, day * 7 % 23, np.sin(day % 5), np.cos(day % 5), count, np.broadcast_to(np.arange(sources)[:, None, None] == 0, count.shape), early]
        x = np.column_stack([f.ravel() for f in features]) / (3.5, 7, 0.7, 0.7, 16, 0.3, 4)
        return spark.createDataFrame([(i, *row) for i, row in enumerate(x.tolist())], "t_id int, " + ", ".join(f"f{i} double" for i in range(7)))

    rank, pairs = neighbours.top_k_pairs, []

    def counted(found, *args):
        pairs.append(found.count())
        return rank(found, *args)

    monkeypatch.setattr(neighbours, "top_k_pairs", counted)
    queries = panel(8, 2).sample(0.03, 3).withColumnRenamed("t_id", "q_id")
    totals = []
    for sources in (8, 64):
        pairs.clear()
        assert neighbours.knn_join(queries, panel(sources, 1), [f"f{i}" for i in range(7)], 10, ["q_id"], ["t_id"], part_rows=5000).count() == 10 * queries.count()
        totals.append(sum(pairs))
    assert totals[1] < 1.5 * totals[0]
