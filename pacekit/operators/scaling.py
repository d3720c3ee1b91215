"""Feature scalers fitted on training rows, optionally per group such as a fold.

A fitted scaler is a DataFrame with one row per group, so applying it is a join against a
table whose size is the number of groups (folds), never the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_standard_scaler(train: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and population standard deviation per feature; a constant feature gets scale 1."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    stats = (train.groupBy(*by) if by else train.groupBy()).agg(*aggs)
    return stats.select(
        *by,
        *[F.col(f"mean_{c}") for c in features],
        *[F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}")).alias(f"scale_{c}") for c in features],
    )


def apply_standard_scaler(
    rows: DataFrame, scaler: DataFrame, features: Sequence[str], by: Sequence[str] = (), suffix: str = "_z"
) -> DataFrame:
    """Add ``{feature}{suffix}`` = (x - mean) / scale, unclipped.

    With ``by`` the scaler (one row per group) is broadcast-joined on the group keys; without
    it, its single row (two numbers per feature) is read once and applied as literals.
    """
    if by:
        joined = rows.join(F.broadcast(scaler), list(by), "inner")
        mean = {c: F.col(f"mean_{c}") for c in features}
        scale = {c: F.col(f"scale_{c}") for c in features}
    else:
        joined = rows
        s = scaler.first()
        mean = {c: F.lit(s[f"mean_{c}"]) for c in features}
        scale = {c: F.lit(s[f"scale_{c}"]) for c in features}
    return joined.select(*rows.columns, *[((F.col(c) - mean[c]) / scale[c]).alias(f"{c}{suffix}") for c in features])


def fit_minmax_scaler(train: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    aggs = []
    for c in features:
        aggs += [F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
    return (train.groupBy(*by) if by else train.groupBy()).agg(*aggs)


def minmax_value(x, lo, hi):
    """(x - lo) / (hi - lo) clipped to [0, 1]; 0 when hi = lo; NULL stays NULL."""
    raw = F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))


def apply_minmax_scaler(rows: DataFrame, scaler: DataFrame, features: Sequence[str], suffix: str = "_mm") -> DataFrame:
    """Min-max scale with training bounds; ``scaler`` is the one-row output of the fit."""
    b = scaler.first()
    return rows.select(
        *rows.columns,
        *[minmax_value(F.col(c).cast("double"), _lit(b[f"lo_{c}"]), _lit(b[f"hi_{c}"])).alias(f"{c}{suffix}") for c in features],
    )


def _lit(v):
    return F.lit(v).cast("double")


def fixed_range(x, lo: float = 8.0, hi: float = 19.0):
    """(x - lo) / (hi - lo), neither fitted nor clipped."""
    return (x.cast("double") - F.lit(lo)) / F.lit(hi - lo)


def out_of_range_features(ranges: DataFrame, features: Sequence[str]) -> Column:
    """The names of a row's features strictly outside the training range, in their order.

    ``ranges`` is the one-row output of ``fit_minmax_scaler``; a NULL is not outside.
    """
    b = ranges.first()
    names = [F.when((F.col(c) < _lit(b[f"lo_{c}"])) | (F.col(c) > _lit(b[f"hi_{c}"])), F.lit(c)) for c in features]
    return F.array_compact(F.array(*names))


def out_of_range_report(train: DataFrame, test: DataFrame, features: Sequence[str]) -> DataFrame:
    """Test rows strictly outside the train [min, max], per feature and for any feature."""
    b = fit_minmax_scaler(train, features).first()
    flags = [(F.col(c) < _lit(b[f"lo_{c}"])) | (F.col(c) > _lit(b[f"hi_{c}"])) for c in features]
    flags = [F.coalesce(f, F.lit(False)) for f in flags]
    anyf = flags[0]
    for f in flags[1:]:
        anyf = anyf | f
    stats = test.agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.count_if(f).alias(c) for f, c in zip(flags, features)],
        F.count_if(anyf).alias("any"),
    )
    names = [*features, "any"]
    return stats.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_out")) for c in names])).alias("r"),
        "n_test",
    ).select("r.feature", "r.n_out", "n_test")
