"""Mixing documents so that each source contributes a wanted number of words.

Every document gets a rate, the number of times it should stand in the mix.  Of all rates that
give each source its target, entropy balancing takes those nearest to one copy each: the rate of
a document is an exponential of its size, with one multiplier for each source, up to a ceiling.
The multipliers solve one convex problem for each source.  Newton steps over counts by source
and size find them, so after the sizes are known no step reads documents again.  The rates are
then rounded into whole copies, from the longest documents to the shortest.

NULL texts have size 0; documents of size 0 never add words.  A NULL source is a source of its
own.  Everything here is built from DataFrame functions, sums are exact, and reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekit.llm.steps import read_table, store

WEIGHTS = (5, 2, 1)
CEILING = 3
#: Rates are multiples of one over this.
STEPS = 16_384
#: Documents of one source and size that are numbered together.
CELL_ROWS = 10_000
NEWTON_ROUNDS, STEPS_PER_ROUND, TOLERANCE = 40, 3, 1e-7

_EXACT = "decimal(38,6)"


def word_count(text: Column) -> Column:
    """Words that end at blanks (space, tab, line feed, VT, FF, CR); NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, ceiling: int = CEILING) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in the order of their names, NULL last, take the weights in turn and share all words
    by them.  A target stops at ``ceiling`` times the source's size, and what it leaves goes to
    the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # sources that reach the ceiling first come first; one stops there if an equal share of what
    # is left, after all before it have stopped, would carry it over
    full = F.col("source_size") * ceiling
    by_room = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    ranked = (
        totals.withColumn("total", F.sum("source_size").over(everyone))
        .withColumn("full_before", F.sum(full).over(by_room) - full)
        .withColumn("weight_left", F.sum("weight").over(everyone) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("stops", full * F.col("weight_left") <= (F.col("total") - F.col("full_before")) * F.col("weight"))
    )
    left = F.col("total") - F.sum(F.when(F.col("stops"), full).otherwise(0)).over(everyone)
    share = left * F.col("weight") / F.sum(F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))).over(everyone)
    return ranked.select("source", "source_size", F.when(F.col("stops"), full.cast("double")).otherwise(share).alias("target"))


def _rate(ceiling: int) -> Column:
    return F.least(F.lit(float(ceiling)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))


def _newton_step(state: DataFrame, counts: DataFrame, ceiling: int) -> DataFrame:
    """Move each source's multiplier towards its target, inside bounds that always hold it."""
    words = F.col("n") * F.col("size") * F.col("rate")
    slope = F.when(F.col("rate") < ceiling, words * F.col("size") / F.col("mean")).otherwise(0)
    sums = (
        counts.join(state, F.col("_source").eqNullSafe(F.col("source")))
        .withColumn("rate", _rate(ceiling))
        .groupBy("_source")
        .agg(F.sum(words.cast(_EXACT)).cast("double").alias("got"), F.sum(slope.cast(_EXACT)).cast("double").alias("slope"))
    )
    low = F.when(F.col("got") <= F.col("target"), F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("got") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
    # the logarithm of the words is nearly a straight line in the multiplier
    moved = F.col("tilt") - F.log(F.col("got") / F.col("target")) * F.col("got") / F.col("slope")
    inside = (F.col("slope") > 0) & (moved > F.col("low_now")) & (moved < F.col("high_now"))
    # sums are exact to a millionth of a word for each size, which shows in very small sources
    error = F.abs(F.col("got") - F.col("target")) / (F.col("target") + 100)
    return (
        state.join(sums, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("low_now", low)
        .withColumn("high_now", high)
        .select(
            "source", "source_size", "target", "mean", F.col("low_now").alias("low"), F.col("high_now").alias("high"),
            F.when(error < TOLERANCE, F.col("tilt"))
            .when(inside, moved).otherwise((F.col("low_now") + F.col("high_now")) / 2).alias("tilt"),
            error.alias("error"),
        )
    )


def balanced_rates(counts: DataFrame, targets: DataFrame, ceiling: int = CEILING) -> DataFrame:
    """(source, size, n, rate): exponentially tilted rates that give each source its target.

    counts: (source, size, n).  Documents of size 0 keep the rate 1.
    """
    keyed = counts.withColumnRenamed("source", "_source")
    spread = keyed.where("size > 0").groupBy("_source").agg(
        F.min("size").alias("least"), (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean")
    )
    change = F.log(F.col("target") / F.col("source_size"))
    # at these multipliers even the smallest document has the average rate, or the ceiling
    low = F.least(F.lit(0.0), change) * F.col("mean") / F.col("least")
    high = F.when(change > 0, F.lit(math.log(ceiling)) * F.col("mean") / F.col("least")).otherwise(0.0)
    state = (
        targets.join(spread, F.col("source").eqNullSafe(F.col("_source")))
        .where("target > 0")
        .select(
            "source", "source_size", "target", "mean", low.alias("low"), high.alias("high"),
            F.when(F.col("target") >= F.col("source_size") * ceiling * (1 - 1e-12), high).otherwise(F.greatest(low, F.least(high, change))).alias("tilt"),
        )
    )
    for _ in range(NEWTON_ROUNDS):
        for _ in range(STEPS_PER_ROUND):
            state = _newton_step(state, keyed, ceiling)
        state = store(state, "mixing_multipliers")
        if (state.agg(F.max("error")).first()[0] or 0) < TOLERANCE:
            break
    else:
        raise RuntimeError("no multipliers found that give every source its target")
    rate = F.when(F.col("size") > 0, _rate(ceiling)).otherwise(1.0)
    return keyed.join(state, F.col("_source").eqNullSafe(F.col("source")), "left").select(
        F.col("_source").alias("source"), "size", "n", F.coalesce(rate, F.lit(1.0)).alias("rate")
    )


def whole_copies(rates: DataFrame) -> DataFrame:
    """(source, size, n, copies, extra): documents of a size get ``copies``, ``extra`` of them one more.

    The sizes of a source are settled from the largest down, so that the extra copies given so far
    are always the wanted number, rounded.  What one size has too many or too few, the next ones
    make up for with documents that are no longer, so a source's words end up within half of its longest
    document of what the rates give.
    """
    down = Window.partitionBy("source").orderBy(F.col("size").desc())
    wanted = F.sum(F.col("n") * (F.col("steps") % STEPS)).over(down)
    given = F.floor((F.col("wanted") + STEPS // 2) / STEPS)
    settled = rates.withColumn("wanted", wanted).withColumn("given", given)
    return settled.select(
        "source", "size", "n", F.floor(F.col("steps") / STEPS).alias("copies"), (F.col("given") - F.coalesce(F.lag("given").over(down), F.lit(0))).alias("extra")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, ceiling: int = CEILING) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every row (doc_id, source, text) of docs.

    No document gets more than ``ceiling`` copies.
    """
    sizes = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing_sizes")
    counts = store(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing_counts")
    targets = store(source_targets(counts.select("source", (F.col("size") * F.col("n")).alias("size")), weights, ceiling), "mixing_targets")
    rates = balanced_rates(counts, targets, ceiling).withColumn("steps", F.round(F.col("rate") * STEPS).cast("long"))
    copies = whole_copies(rates).join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
    copies = store(
        copies.select(
            F.col("source").alias("_source"), F.col("size").alias("_size"), "copies", "extra", "source_size", "target",
            F.greatest(F.lit(1), F.ceil(F.col("n") / CELL_ROWS)).alias("cells"),
        ),
        "mixing_copies",
    )
    # The first documents of a size get the extra copies, in an order that is as good as random.  Large
    # groups are numbered in cells, each a part of that order.
    placed = sizes.join(copies, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    placed = placed.withColumn("order", F.shiftrightunsigned(F.xxhash64("doc_id"), 32)).withColumn("cell", F.shiftright(F.col("order") * F.col("cells"), 32))
    many = placed.where("cells > 1").groupBy("_source", "_size", "cell").agg(F.count("*").alias("rows"))
    before = many.select(
        F.col("_source").alias("_s"), F.col("_size").alias("_n"), F.col("cell").alias("_c"),
        (F.sum("rows").over(Window.partitionBy("_source", "_size").orderBy("cell")) - F.col("rows")).alias("before"),
    )
    number = F.row_number().over(Window.partitionBy("_source", "_size", "cell").orderBy("order", "doc_id"))
    here = F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_size") == F.col("_n")) & (F.col("cell") == F.col("_c"))
    return (
        placed.withColumn("number", number)
        .join(before, here, "left")
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("copies") + (F.col("number") + F.coalesce("before", F.lit(0)) <= F.col("extra")).cast("long")).alias("copies"),
        )
    )


def source_mix_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its size, its source's size and target, and the words the mix takes from it."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
