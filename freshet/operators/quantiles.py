"""Quantile operators: interquartile fences and the empirical quantile transform.

Exact quartiles use Spark's ``percentile`` aggregate (linear interpolation between order
statistics, as pandas and DuckDB ``quantile_cont``).  Its buffer is a map of distinct
value -> count that Spark merges map-side, so memory per group is bounded by the number of
distinct values, not by the rows of a heavy group.  ``percentile_approx`` gives
bounded-size sketches where an approximate rank suffices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iqr_fences(df: DataFrame, keys: Sequence[str], value: str, lq: float = 0.25,
               uq: float = 0.75, scale: float = 1.5) -> DataFrame:
    """(keys..., q_lo, q_hi, lo, hi) per group over non-null values."""
    q = F.percentile(F.col(value), F.array(F.lit(lq), F.lit(uq)))
    return (df.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, F.col("_q")[0].alias("q_lo"), F.col("_q")[1].alias("q_hi"))
            .withColumn("lo", F.col("q_lo") - scale * (F.col("q_hi") - F.col("q_lo")))
            .withColumn("hi", F.col("q_hi") + scale * (F.col("q_hi") - F.col("q_lo"))))


def iqr_filter(df: DataFrame, keys: Sequence[str], value: str, lq: float = 0.25,
               uq: float = 0.75, scale: float = 1.5) -> DataFrame:
    """Rows with non-null value inside their group's inclusive fence."""
    fences = iqr_fences(df, keys, value, lq, uq, scale).select(*keys, "lo", "hi")
    return (df.where(F.col(value).isNotNull()).join(fences, list(keys), "inner")
            .where(F.col(value).between(F.col("lo"), F.col("hi"))).drop("lo", "hi"))


def reference_quantiles(df: DataFrame, value: str, step: float = 0.001) -> Column:
    """Scalar subquery: the exact quantiles of ``value`` at levels 0, step, ..., 1."""
    n = int(round(1.0 / step))
    levels = F.array(*[F.lit(i / n) for i in range(n + 1)])
    return df.where(F.col(value).isNotNull()).select(F.percentile(value, levels)).scalar()


def to_uniform(x: Column, refs: Column) -> Column:
    """Piecewise-linear position of x among the reference quantiles (levels i/n): 0 below
    the first, 1 above the last, the mean level over a run of equal references."""
    n = F.size(refs) - 1
    below = F.size(F.filter(refs, lambda r: r < x))
    upto = F.size(F.filter(refs, lambda r: r <= x))
    # strictly inside a gap between distinct references: interpolate on that segment
    lo_v, hi_v = F.get(refs, below - 1), F.get(refs, below)
    frac = F.try_divide(x - lo_v, hi_v - lo_v)
    gap_u = ((below - 1) + frac) / n
    # equal to one or more references: middle of their levels
    tie_u = ((below + upto - 1) / 2.0) / n
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(upto == 0, F.lit(0.0))
            .when(below == F.size(refs), F.lit(1.0))
            .when(upto > below, tie_u)
            .otherwise(gap_u))


def from_uniform(u: Column, refs: Column) -> Column:
    """Inverse of :func:`to_uniform`: linear interpolation of the references at u."""
    n = F.size(refs) - 1
    pos = F.least(F.greatest(u, F.lit(0.0)), F.lit(1.0)) * n
    i = F.least(F.floor(pos).cast("int"), n - 1)
    lo_v, hi_v = F.get(refs, i), F.get(refs, i + 1)
    return F.when(u.isNull(), F.lit(None).cast("double")).otherwise(lo_v + (hi_v - lo_v) * (pos - i))
