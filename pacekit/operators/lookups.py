"""Median lookup tables and lookups with fallback.

A lookup is a small DataFrame keyed by hour and optionally regime and weekday.  Its size is
bounded by the key domain (12 hours x 3 regimes x 5 weekdays per level), not by the data, so
joining it to the rows it serves is broadcast-safe.  Medians are exact, never approximate: those of
counts keep one counter for each different count, merged map-side; those of shares, which may all
differ, are selected without gathering an hour's shares in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.functions.columns import regime_merge
from pacekit.operators.medians import selected_medians


def median_band_lookup(train: DataFrame, band: str = "band_count", by: Sequence[str] = ()) -> DataFrame:
    """Rounded (half to even) median band per (hour, regime) and per hour, sources pooled.

    ``by`` (such as a fold) is kept in both levels, so every fold gets its own lookup from
    one aggregation.
    """
    by = list(by)
    rows = train.where(F.col(band).isNotNull())
    grouped = rows.groupingSets([[*by, "hour", "regime"], [*by, "hour"]], *by, "hour", "regime").agg(
        F.median(band).alias("_median"), F.count(F.lit(1)).alias("n"), F.grouping("regime").alias("_g")
    )
    level = F.when(F.col("_g") == 0, "hour_regime").otherwise("hour")
    return grouped.select(
        *by,
        level.alias("level"),
        "hour",
        F.when(F.col("_g") == 0, F.col("regime")).alias("regime"),
        F.bround("_median", 0).cast("bigint").alias("median"),
        "n",
    )


def median_share_lookup(train: DataFrame, share: str = "cum_share") -> DataFrame:
    """Exact unrounded median share under four key sets.

    Levels: hour_regime (hour, regime), hour_merged (hour, merged regime, written in the
    regime column), hour_regime_weekday (hour, regime, weekday) and hour (hour).  Rows are first
    reduced to counts of equal shares, which all four levels add up.
    """
    none = F.lit(None)
    cell = lambda level, regime=none, weekday=none: F.struct(
        F.lit(level).alias("level"), F.col("hour"), regime.cast("string").alias("regime"), weekday.cast("int").alias("weekday")
    )
    regime, weekday = F.col("regime"), F.col("weekday")
    cells = [cell("hour_regime", regime), cell("hour_merged", regime_merge(regime)), cell("hour_regime_weekday", regime, weekday), cell("hour")]
    shares = train.where(F.col(share).isNotNull()).groupBy("hour", "regime", "weekday", F.col(share).alias("share")).agg(F.count("*").alias("n"))
    shares = shares.select(F.explode(F.array(*cells)).alias("cell"), "share", "n").select("cell.*", "share", "n")
    keys = ["level", "hour", "regime", "weekday"]
    counts = shares.groupBy(*keys, "share").agg(F.sum("n").alias("n"))
    return selected_medians(counts, keys, "share").select(*keys, F.col("median").alias("share"), "n")


def level_cells(lookup: DataFrame, level: str, keys: Sequence[str], value: str, prefix: str) -> DataFrame:
    """One level of a lookup, renamed ``{prefix}{col}`` to join without ambiguity."""
    cells = lookup.where(F.col("level") == level).select(*keys, value, "n")
    return F.broadcast(cells.select(*[F.col(c).alias(f"{prefix}{c}") for c in cells.columns]))


def join_cells(rows: DataFrame, cells: DataFrame, row_keys: Sequence[str], prefix: str, by: Sequence[str] = ()) -> DataFrame:
    """Left join on equal ``by`` keys and NULL-safe equal cell keys (NULL regime is a cell)."""
    cond = None
    for k in by:
        c = rows[k] == cells[f"{prefix}{k}"]
        cond = c if cond is None else cond & c
    for k in row_keys:
        c = rows[k].eqNullSafe(cells[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    joined = rows.join(cells, cond, "left")
    return joined.drop(*[f"{prefix}{k}" for k in [*by, *row_keys]])


def predict_band_median(
    test: DataFrame, lookup: DataFrame, min_obs: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Baseline expected count: (hour, regime) median, else the hour's median, else 0."""
    by = list(by)
    hr = level_cells(lookup, "hour_regime", [*by, "hour", "regime"], "median", "_hr_")
    h = level_cells(lookup, "hour", [*by, "hour"], "median", "_h_")
    rows = join_cells(join_cells(test, hr, ["hour", "regime"], "_hr_", by), h, ["hour"], "_h_", by)
    use_hr = F.col("_hr_median").isNotNull() & (F.col("_hr_n") >= min_obs)
    pred = F.when(use_hr, F.col("_hr_median")).when(F.col("_h_median").isNotNull(), F.col("_h_median")).otherwise(F.lit(0))
    level = F.when(use_hr, "hour_regime").when(F.col("_h_median").isNotNull(), "hour").otherwise("default")
    return rows.withColumn("pred", pred.cast("bigint")).withColumn("level", level).drop(
        "_hr_median", "_hr_n", "_h_median", "_h_n"
    )


def lookup_share_with_fallback(
    rows: DataFrame, lookup: DataFrame, levels: Sequence[tuple[str, Sequence[str]]]
) -> DataFrame:
    """Try share lookups from finest to coarsest; a level answers when its share is > 0.

    Adds ``share`` (NULL if no level answers) and ``level`` (its name, or 'none').
    """
    out = rows
    shares: list[Column] = []
    for i, (name, keys) in enumerate(levels):
        prefix = f"_l{i}_"
        out = join_cells(out, level_cells(lookup, name, keys, "share", prefix), keys, prefix)
        shares.append((name, F.col(f"{prefix}share")))
    share_expr = None
    level_expr = None
    for name, s in shares:
        ok = s > 0
        share_expr = F.when(ok, s) if share_expr is None else share_expr.when(ok, s)
        level_expr = F.when(ok, F.lit(name)) if level_expr is None else level_expr.when(ok, F.lit(name))
    out = out.withColumn("share", share_expr).withColumn("level", level_expr.otherwise(F.lit("none")))
    drop = [c for c in out.columns if c.startswith("_l") and c[2:3].isdigit()]
    return out.drop(*drop)


def projection(cum_count: Column, share: Column) -> Column:
    """Day-close projection cum_count / share; NULL when the share is missing or <= 0."""
    return F.when(share > 0, cum_count / share)
