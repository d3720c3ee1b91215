"""A Merkle tree over a data set, with a proof for every document.

A leaf is the digest of a document's columns.  The leaves of each language, by doc_id, are joined two
by two (an odd last one alone) until one digest is left, and the languages' digests likewise up to the
root.  A proof holds the siblings on the way from a leaf to the root; whoever has the document, its
proof and the root can tell whether the document is the one that was recorded.

Only every eighth level of the tree is stored.  A proof needs the levels between as well: they are
computed again for each aligned subtree of up to 256 stored nodes, give its siblings, and are
dropped.  So the stored tree is 1/255 of the leaves above their own level, and no task ever holds
more than one subtree.

NULL columns count as ``-``.  Documents without a language are a language of their own, the first.
Repeated rows each have a leaf; rows with equal doc_id are in the order of their leaves, NULL ids
first.  An empty table has no tree and no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.llm.steps import store

#: Levels of a subtree; only the nodes at its top are stored.
LEVELS = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(**changed: Column) -> Column:
    """The digest of a row's columns, each as its length in bytes, a colon and its value."""
    values = [changed.get(c, F.col(c)).cast("string") for c in COLUMNS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _height(n: Column) -> Column:
    """Levels above n leaves until one node is left."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _ordered_leaves(docs: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """(tree, i, height, node, row): every leaf with its place among the leaves of its language.

    Rows are sorted across the cluster; a place is the rows of the language in earlier partitions
    plus those before it in its own, so no task counts a whole language.
    """
    leaves = store(docs.select("lang", "doc_id", leaf().alias("node"), F.struct("doc_id", *carried).alias("row")), "merkle_leaves")
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("node")]
    place = F.monotonically_increasing_id()  # the partition, then the row in it
    ordered = store(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), "merkle_ordered")
    part = F.shiftright("place", 33)
    runs = ordered.groupBy("lang", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("lang").orderBy("part")
    runs = runs.select(F.col("lang").alias("_lang"), "part", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"))
    langs = ordered.groupBy("lang").agg(_height(F.count("*")).alias("height"))
    langs = langs.withColumn("tree", F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())))  # one row for each language
    runs = langs.join(runs, F.col("lang").eqNullSafe(F.col("_lang"))).drop("lang")
    placed = ordered.join(runs, (part == F.col("part")) & F.col("lang").eqNullSafe(F.col("_lang")))
    return store(placed.select("tree", (F.col("place") + F.col("shift")).alias("i"), "height", "node", "row"), "merkle_places")


def _parents(nodes: Column) -> Column:
    at = lambda i: F.coalesce(F.get(nodes, i), F.lit(""))
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.concat(at(2 * i), at(2 * i + 1))))


def _subtrees(nodes: DataFrame, *more: str) -> DataFrame:
    """(tree, i, height, rows, levels): aligned subtrees of the nodes with all their levels, lowest first."""
    rows = F.sort_array(F.collect_list(F.struct("i", "node", *more)))
    grouped = nodes.groupBy("tree", F.shiftright("i", LEVELS).alias("i")).agg(F.any_value("height").alias("height"), rows.alias("rows"))
    steps = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), F.least("height", F.lit(LEVELS)))
    add = lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
    return grouped.withColumn("levels", F.aggregate(steps, F.array("rows.node"), add))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """(tree, i, height, node) of every eighth level, from the leaves to the tops of all trees."""
    levels = [leaves]
    while levels[-1].where("height > 0").limit(1).count():
        rest = F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height")
        levels.append(store(_subtrees(levels[-1]).select("tree", "i", rest, F.element_at("levels", -1)[0].alias("node")), "merkle_level"))
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame, *more: str) -> DataFrame:
    """(tree, i, node, more..., top, proof) of the lowest level, given (tree, top, proof) of each tree's top.

    A proof has the sibling of each step up to the root (empty if there is none) and whether it
    stands on the left.
    """
    shift = lambda j, k: F.call_function("shiftright", j, k)
    above = levels[-1].join(tops, "tree").drop("height")
    for k in reversed(range(len(levels) - 1)):
        kept = ["i", "node", *(more if k == 0 else ())]

        def proof(j: Column) -> Column:
            sibling = lambda level, step: F.struct(
                F.coalesce(F.get(level, shift(j, step).bitwiseXOR(F.lit(1))), F.lit("")).alias("sibling"),
                (shift(j, step).bitwiseAND(F.lit(1)) == 1).alias("left"),
            )
            return F.concat(F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), sibling), F.col("proof"))

        rows = F.transform("rows", lambda row, j: F.struct(*[row[c].alias(c) for c in kept], proof(j).alias("proof")))
        above = _subtrees(levels[k], *kept[2:]).join(above.select("tree", "i", "top", "proof"), ["tree", "i"]).select("tree", "top", F.inline(rows))
    return above


def merkle_proofs(docs: DataFrame, *carried: str) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) for every row of ``docs``, and the ``carried`` columns."""
    leaves = _ordered_leaves(docs, carried)
    levels = stored_levels(leaves)
    languages = levels[-1].select(F.lit(0).alias("tree"), (F.col("tree") - 1).cast("long").alias("i"), _height(F.count("*").over(Window.partitionBy())).alias("height"), "node")
    upper = stored_levels(languages)
    tops = upper[-1].select("tree", F.col("node").alias("top"), F.array().cast("array<struct<sibling:string,left:boolean>>").alias("proof"))
    subroots = _proofs(upper, tops).select((F.col("i") + 1).cast("int").alias("tree"), F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    return _proofs(levels, subroots, "row").select("row.doc_id", F.col("node").alias("leaf"), "top.subroot", "top.root", "proof", *[F.col("row")[c].alias(c) for c in carried])


def folded_root(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the recorded one only if the leaf is."""
    return F.aggregate(
        proof, node, lambda below, step: digest(F.when(step["left"], F.concat(step["sibling"], below)).otherwise(F.concat(below, step["sibling"])))
    )


def proof_digest(proof: Column) -> Column:
    return digest(F.concat_ws("", proof["sibling"]))
