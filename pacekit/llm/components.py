"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.llm.steps import store


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among them and itself.

    With ``larger_only`` only neighbours above the node move, else only it and those below.
    """
    if larger_only:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Links move towards the smallest node of their surroundings until nothing changes, which takes
    a number of rounds that grows with the logarithm of the longest chain.  No round gathers the
    neighbours of a node in one place.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "component_links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = store(_to_smallest(_to_smallest(edges, larger_only=True), larger_only=False), "component_links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
