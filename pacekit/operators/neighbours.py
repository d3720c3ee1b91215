"""Exact k-nearest-neighbour join, without comparing every query with every training row.

The training rows form a binary tree that follows them: a node with too many rows is cut at the
median of the feature in which it is widest, so crowded regions get many small leaves and empty
ones few large leaves.  Every leaf, and every node above it, has a box: the range of each feature.

1. Training rows with identical feature vectors in the same block can only ever be chosen
   in key order, so each vector keeps its first k rows (a ranked window whose partial limit
   runs before the shuffle, so a hot vector never gathers in one task).  Queries with the
   same vector share one search.
2. Nodes above PART_ROWS rows are cut level by level in Spark; each smaller one is then cut to its
   leaves in one task.  A node's number is that of its parent, doubled, plus 0 or 1.
3. A query vector goes down the tree, some levels with each join.  No training row of a box can be
   nearer than the box's nearest point, nor farther than its farthest corner; boxes that begin
   beyond the farthest corner of one with k rows are left out.
4. The rows of the nearest leaves that hold k rows together give a k-th distance, and only leaves
   whose boxes begin within it are looked at after that.

Distances are squared Euclidean sums in a fixed feature order, rounded to nine decimals;
ties go to the smaller training key.  Rows with a NULL feature never take part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.session import materialize

DISTANCE_DIGITS = 9
#: Most training rows of a node that one task cuts to leaves.
PART_ROWS = 1 << 15
#: Levels of the tree that a query vector goes down with one join.
LEVELS = 5
# Added to rounded distances before they bound a search, so that rounding to nine decimals can
# never leave a true neighbour outside.
_MARGIN = 1e-6


def squared_distance(q: Sequence[Column], t: Sequence[Column]) -> Column:
    """Sum of squared differences, added left to right in the given order, rounded."""
    return F.round(_sum_of_squares([a - b for a, b in zip(q, t)]), DISTANCE_DIGITS)


def _sum_of_squares(gaps: Sequence[Column]) -> Column:
    return reduce(lambda total, term: total + term, [g * g for g in gaps])


def top_k_pairs(pairs: DataFrame, by: Sequence[str], tie_key: Sequence[str], k: int) -> DataFrame:
    """Rank candidate pairs by ``d2`` (ties by ``tie_key``) within ``by`` and keep ranks 1..k.

    ``row_number() <= k`` plans a partial group limit before the shuffle, so each task sends
    at most k pairs per group, however many candidates a hot group has.
    """
    w = Window.partitionBy(*by).orderBy("d2", *tie_key)
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _cut_large_nodes(t: DataFrame, block: Sequence[str], tf: Sequence[str], part_rows: int) -> DataFrame:
    """Give every training row its node, cutting nodes until none has more than ``part_rows`` rows."""
    t = t.withColumn("_node", F.lit(1).cast("long"))
    while True:
        widths = F.array(*[F.max(c) - F.min(c) for c in tf])
        middles = F.array(*[F.struct(F.percentile_approx(c, 0.5).alias("median"), F.min(c).alias("lo"), F.max(c).alias("hi")) for c in tf])
        nodes = t.groupBy(*block, "_node").agg(F.count("*").alias("_n"), widths.alias("_widths"), middles.alias("_middles"))
        widest = F.array_max("_widths")
        large = nodes.where((F.col("_n") > part_rows) & (widest > 0)).withColumn("_dim", F.array_position("_widths", widest).cast("int"))
        cut = F.element_at("_middles", F.col("_dim"))
        half = (cut["lo"] + cut["hi"]) / 2
        at = F.when(cut["median"] < cut["hi"], cut["median"]).when(half < cut["hi"], half).otherwise(cut["lo"])
        large = materialize(large.select(*block, "_node", "_dim", at.alias("_at")), "knn_cuts")
        if large.isEmpty():
            return t
        right = (F.element_at(F.array(*tf), F.col("_dim")) > F.col("_at")).cast("long")
        node = F.when(F.col("_dim").isNull(), F.col("_node")).otherwise(F.col("_node") * 2 + right)
        t = materialize(t.join(large, [*block, "_node"], "left").withColumn("_node", node).drop("_dim", "_at"), "knn_nodes")


def _to_leaves(tf: Sequence[str], leaf_rows: int):
    """Cut the rows of one node further, until a leaf has at most ``leaf_rows`` rows or one vector."""

    def cut(rows: pa.Table) -> pa.Table:
        x = np.column_stack([rows.column(c).to_numpy() for c in tf])
        node = rows.column("_node").to_numpy().copy()
        open_nodes = [np.arange(len(x))]
        while open_nodes:
            own = open_nodes.pop()
            widths = np.ptp(x[own], axis=0)
            values = x[own, widths.argmax()]
            if len(own) <= leaf_rows or not widths.max() > 0:
                continue
            below = values[values < values.max()]
            right = values > min(np.quantile(values, 0.5, method="lower"), below.max())
            node[own] = 2 * node[own] + right
            open_nodes += [own[right], own[~right]]
        return rows.set_column(rows.column_names.index("_node"), "_node", pa.array(node))

    return cut


def _boxes(t: DataFrame, block: Sequence[str], tf: Sequence[str], depth: int) -> DataFrame:
    """The nodes at ``depth`` and the leaves above it that hang below a node LEVELS higher."""
    own = F.length(F.bin("_node")) - 1
    up = lambda d: F.call_function("shiftright", F.col("_node"), F.greatest(own - d, F.lit(0)))
    ranges = [f(c).alias(f"_{name}{i}") for i, c in enumerate(tf) for name, f in (("lo", F.min), ("hi", F.max))]
    return t.groupBy(*block, up(depth - LEVELS).alias("_parent"), up(depth).alias("_box")).agg(F.count("*").alias("_n"), *ranges)


def _down(vectors: DataFrame, boxes: DataFrame, block: Sequence[str], qf: Sequence[str], k: int) -> DataFrame:
    """Replace each vector's nodes by the boxes below them that can hold one of its k nearest rows."""
    joined = vectors.drop("_n", "_near").withColumnRenamed("_box", "_parent").join(boxes, [*block, "_parent"])
    sides = [(F.col(f"_lo{i}") - F.col(c), F.col(c) - F.col(f"_hi{i}")) for i, c in enumerate(qf)]
    near = _sum_of_squares([F.greatest(below, above, F.lit(0.0)) for below, above in sides])
    far = _sum_of_squares([F.greatest(F.abs(below), F.abs(above)) for below, above in sides])
    joined = joined.select("_vector", *block, *qf, "_box", "_n", near.alias("_near"), "_limit", F.when(F.col("_n") >= k, far).alias("_far"))
    limit = F.least("_limit", F.min("_far").over(Window.partitionBy("_vector")))
    return joined.withColumn("_limit", limit).where(F.col("_limit").isNull() | (F.col("_near") <= F.col("_limit") + _MARGIN)).drop("_far")


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int,
    q_key: Sequence[str],
    t_key: Sequence[str],
    block: Sequence[str] = (),
    leaf_rows: int | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """The exact ``k`` nearest ``train`` rows of every ``queries`` row.

    ``queries`` has ``block``, ``q_key`` and ``features``; ``train`` has ``block``,
    ``t_key`` and ``features``.  Candidates are limited to equal ``block`` values.  Returns
    (block..., q_key..., rank, t_key..., d2) with rank 1..k; a query with fewer than k
    candidates gets all of them.  A leaf has at most ``leaf_rows`` training rows (by default twice
    k), or k rows with the same vector.
    """
    q_key, t_key, block = list(q_key), list(t_key), list(block)
    implicit = not block
    if implicit:
        # One implicit block, so that every step below stays an equi-join.
        queries, train, block = queries.withColumn("_blk", F.lit(0)), train.withColumn("_blk", F.lit(0)), ["_blk"]
    qf, tf = ([f"_{side}{i}" for i in range(len(features))] for side in "qt")

    q = queries.select(*block, *q_key, *[F.col(c).cast("double").alias(a) for c, a in zip(features, qf)])
    q = materialize(q.where(~_any_null(qf)), "knn_queries")
    vectors = materialize(q.select(*block, *qf).distinct().withColumn("_vector", F.monotonically_increasing_id()), "knn_vectors")

    # At most k training rows per identical vector and block.
    t = train.select(*block, *t_key, *[F.col(c).cast("double").alias(a) for c, a in zip(features, tf)])
    same = Window.partitionBy(*block, *tf).orderBy(*t_key)
    t = t.where(~_any_null(tf)).withColumn("_dup", F.row_number().over(same)).where(F.col("_dup") <= k).drop("_dup")
    t = _cut_large_nodes(materialize(t, "knn_train"), block, tf, part_rows)
    t = materialize(t.groupBy(*block, "_node").applyInArrow(_to_leaves(tf, leaf_rows or 2 * k), t.schema), "knn_leaves")
    depth = t.agg(F.max(F.length(F.bin("_node")))).first()[0] or 1

    candidates = vectors.withColumn("_box", F.lit(1).cast("long")).withColumn("_limit", F.lit(None).cast("double"))
    for below in range(LEVELS, depth - 1 + LEVELS, LEVELS) if depth > 1 else [LEVELS]:
        candidates = _down(candidates, _boxes(t, block, tf, below), block, qf, k)
    nearer = Window.partitionBy("_vector").orderBy("_near", "_box").rowsBetween(Window.unboundedPreceding, -1)
    candidates = candidates.withColumn("_first", F.coalesce(F.sum("_n").over(nearer), F.lit(0)) < k)
    candidates = materialize(candidates.drop("_limit"), "knn_candidates")

    def nearest(boxes: DataFrame) -> DataFrame:
        rows = t.withColumnRenamed("_node", "_box")
        d2 = squared_distance([F.col(c) for c in qf], [F.col(c) for c in tf])
        return boxes.join(rows, [*block, "_box"]).select("_vector", *t_key, d2.alias("d2"))

    first = materialize(top_k_pairs(nearest(candidates.where("_first")), ["_vector"], t_key, k), "knn_first").drop("rank")
    kth = first.groupBy("_vector").agg(F.when(F.count("*") >= k, F.max("d2")).alias("_kth"))
    rest = candidates.where("NOT _first").join(kth, "_vector").where(F.col("_kth").isNull() | (F.col("_near") <= F.col("_kth") + _MARGIN))
    found = top_k_pairs(first.unionByName(nearest(rest)), ["_vector"], t_key, k)
    # Back to every query row sharing the vector.
    out = q.join(vectors, [*block, *qf]).join(found, "_vector").select(*block, *q_key, F.col("rank").cast("int").alias("rank"), *t_key, "d2")
    return out.drop("_blk") if implicit else out


def block_sizes(train: DataFrame, block: Sequence[str]) -> DataFrame:
    """Training rows per block, with or without missing features."""
    return train.groupBy(*block).agg(F.count(F.lit(1)).alias("block_size"))
