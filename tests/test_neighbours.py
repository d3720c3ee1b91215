"""The exact neighbour join against a brute force over small generated inputs."""

from __future__ import annotations

import numpy as np
import pytest

from pacekit.operators.neighbours import knn_join


def brute_force(queries, train, k, blocks=False):
    """For each query, the k train keys with smallest rounded squared distance, ties by key."""
    out = {}
    for q in queries:
        qb, qk, qv = q
        if any(v is None for v in qv):
            continue
        cands = []
        for t in train:
            tb, tk, tv = t
            if (blocks and tb != qb) or any(v is None for v in tv):
                continue
            d = 0.0
            for a, b in zip(qv, tv):
                d = d + (a - b) * (a - b)
            cands.append((round(d, 9), tk))
        cands.sort()
        out[qk] = [tk for _, tk in cands[:k]]
    return out


def run(spark, queries, train, k, blocks=False):
    qdf = spark.createDataFrame([(b, key, *v) for b, key, v in queries], "blk int, q_id bigint, x double, y double, w double")
    tdf = spark.createDataFrame([(b, key, *v) for b, key, v in train], "blk int, t_id bigint, x double, y double, w double")
    res = knn_join(qdf, tdf, ["x", "y", "w"], k, ["q_id"], ["t_id"], ["blk"] if blocks else [])
    got = {}
    for r in res.orderBy("q_id", "rank").collect():
        got.setdefault(r.q_id, []).append(r.t_id)
    return got


def test_tie_goes_to_smaller_key(spark):
    qdf = spark.createDataFrame([(1, 1.0)], "q_id bigint, x double")
    tdf = spark.createDataFrame([(1, 0.0), (2, 2.0), (3, 2.0)], "t_id bigint, x double")
    got = [r.t_id for r in knn_join(qdf, tdf, ["x"], 2, ["q_id"], ["t_id"]).orderBy("rank").collect()]
    assert got == [1, 2]


@pytest.mark.parametrize("seed,blocks", [(1, False), (2, True), (3, False)])
def test_matches_brute_force(spark, seed, blocks):
    rng = np.random.default_rng(seed)

    def vec():
        # Integer grids make many exact ties and repeated vectors, as panel features do.
        v = [float(rng.integers(0, 6)), float(rng.integers(0, 40)) / 4.0, float(rng.normal())]
        if rng.random() < 0.03:
            v[1] = None
        return v

    train = [(int(rng.integers(0, 3)), i, vec()) for i in range(400)]
    # A hot vector: many identical training rows.
    train += [(0, 1000 + i, [1.0, 2.0, 0.5]) for i in range(60)]
    queries = [(int(rng.integers(0, 4)), i, vec()) for i in range(60)] + [(0, 999, [1.0, 2.0, 0.5])]
    k = 7
    want = brute_force(queries, train, k, blocks)
    got = run(spark, queries, train, k, blocks)
    want = {q: v for q, v in want.items() if v}
    assert got == want


def test_fewer_candidates_than_k(spark):
    train = [(0, i, [float(i), 0.0, 0.0]) for i in range(3)]
    queries = [(0, 1, [10.0, 0.0, 0.0])]
    assert run(spark, queries, train, 5) == {1: [2, 1, 0]}


def test_dense_cell_is_refined_and_stays_exact(spark):
    rng = np.random.default_rng(7)
    # Most distinct vectors crowd into a tiny region; a few spread out widely.
    train = [(0, i, [float(rng.normal(0, 0.01)), float(rng.normal(0, 0.01)), 0.0]) for i in range(300)]
    train += [(0, 1000 + i, [float(rng.uniform(-50, 50)), float(rng.uniform(-50, 50)), 0.0]) for i in range(40)]
    queries = [(0, i, [float(rng.normal(0, 0.02)), float(rng.normal(0, 0.02)), 0.0]) for i in range(20)]
    queries += [(0, 100 + i, [float(rng.uniform(-50, 50)), float(rng.uniform(-50, 50)), 0.0]) for i in range(10)]
    qdf = spark.createDataFrame([(b, key, *v) for b, key, v in queries], "blk int, q_id bigint, x double, y double, w double")
    tdf = spark.createDataFrame([(b, key, *v) for b, key, v in train], "blk int, t_id bigint, x double, y double, w double")
    res = knn_join(qdf, tdf, ["x", "y", "w"], 5, ["q_id"], ["t_id"], leaf_rows=5, part_rows=40)
    got = {}
    for r in res.orderBy("q_id", "rank").collect():
        got.setdefault(r.q_id, []).append(r.t_id)
    assert got == brute_force(queries, train, 5)


def test_sparse_outliers_widen_their_cells_and_stay_exact(spark):
    rng = np.random.default_rng(11)
    # A tight cluster forces fine cells; the outliers then have fewer than k training rows
    # in their own neighbourhood and must widen the search level by level.
    train = [(b, b * 1000 + i, [float(rng.normal(0, 0.005)), float(rng.normal(0, 0.005)), float(rng.normal(0, 0.005))])
             for b in (0, 1) for i in range(250)]
    train += [(b, 5000 + b * 100 + i, [float(rng.uniform(-80, 80)), float(rng.uniform(-80, 80)), float(rng.uniform(-5, 5))])
              for b in (0, 1) for i in range(12)]
    queries = [(b, b * 100 + i, [float(rng.uniform(-120, 120)), float(rng.uniform(-120, 120)), float(rng.uniform(-9, 9))])
               for b in (0, 1) for i in range(15)]
    queries += [(0, 900 + i, [float(rng.normal(0, 0.01)), float(rng.normal(0, 0.01)), 0.0]) for i in range(5)]
    # Far outside every training row, and in a block with no training rows at all.
    queries += [(1, 990, [500.0, -500.0, 40.0]), (2, 991, [0.0, 0.0, 0.0])]
    k = 6
    want = {q: v for q, v in brute_force(queries, train, k, blocks=True).items() if v}
    qdf = spark.createDataFrame([(b, key, *v) for b, key, v in queries], "blk int, q_id bigint, x double, y double, w double")
    tdf = spark.createDataFrame([(b, key, *v) for b, key, v in train], "blk int, t_id bigint, x double, y double, w double")
    res = knn_join(qdf, tdf, ["x", "y", "w"], k, ["q_id"], ["t_id"], ["blk"], leaf_rows=6, part_rows=30)
    got = {}
    for r in res.orderBy("q_id", "rank").collect():
        got.setdefault(r.q_id, []).append(r.t_id)
    assert got == want
