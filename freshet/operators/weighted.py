"""Null-aware weighted means: weights count only where the value exists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_mean_expr(value: Column, weight: Column) -> Column:
    """Aggregate sum(w*x)/sum(w) over rows with non-null x (and w); null when none."""
    w = F.when(value.isNotNull() & weight.isNotNull(), weight)
    return F.try_divide(F.sum(w * value), F.sum(w))


def weighted_mean(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str],
                  weight: str) -> DataFrame:
    """One row per group with ``out = weighted mean of col`` for each ``out: col``."""
    return df.groupBy(*keys).agg(*[weighted_mean_expr(F.col(c), F.col(weight)).alias(o)
                                   for o, c in columns.items()])
