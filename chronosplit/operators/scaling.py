"""Standardisation of the split matrix, per race or over any other scope.

The scaler is fitted per scope and checkpoint on all matrix rows, complete or
not: mean and population standard deviation of the non-null values, a zero
deviation replaced by 1.  Aggregation runs with map-side partial aggregates,
so a race holding most rows is still spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.config import MODEL_SPLITS, keyed


def scaler_stats_wide(matrix: DataFrame, splits=MODEL_SPLITS, scope: str = "race_id") -> DataFrame:
    """One row per scope: ``n_<s>``, ``mean_<s>``, ``scale_<s>`` for every checkpoint."""
    aggs = []
    for s in splits:
        c = F.col(f"`{s}`")
        sd = F.stddev_pop(c)
        aggs += [F.count(c).alias(f"n_{s}"), F.avg(c).alias(f"mean_{s}"),
                 F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"scale_{s}")]
    return matrix.groupBy(scope).agg(*aggs)


def scaler_stats(stats_wide: DataFrame, splits=MODEL_SPLITS, scope: str = "race_id") -> DataFrame:
    """Long form: (scope, split, n, mean, scale)."""
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.col(f"`n_{s}`").alias("n"),
                              F.col(f"`mean_{s}`").alias("mean"),
                              F.col(f"`scale_{s}`").alias("scale")) for s in splits])
    return stats_wide.select(scope, F.inline(rows))


def standardize(matrix: DataFrame, stats_wide: DataFrame, splits=MODEL_SPLITS,
                scope: str = "race_id") -> DataFrame:
    """z = (x - mean) / scale per scope and checkpoint; null stays null.

    The statistics hold one row per scope.
    """
    joined = matrix.join(stats_wide, scope)
    return joined.select(*keyed(scope), *[
        ((F.col(f"`{s}`") - F.col(f"`mean_{s}`")) / F.col(f"`scale_{s}`")).alias(s)
        for s in splits])


def unstandardize(z: F.Column, mean: F.Column, scale: F.Column) -> F.Column:
    return z * scale + mean
