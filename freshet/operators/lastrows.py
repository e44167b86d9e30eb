"""Summaries of the newest rows of a visible history, as one grouped aggregate.

Rolling, exponentially weighted and autocorrelation features are only ever needed at the
newest visible row, so instead of evaluating row-by-row window frames the history is
numbered from the end (position 1 = newest) and every feature becomes a conditional
aggregate over those positions.  ``row_number() <= max_rows`` lets Spark plan a
``WindowGroupLimit`` below the aggregate, and the aggregate reuses the window's
partitioning, so the whole family costs one shuffle on the group key.

A registry maps a feature suffix to a spec.  Built-in specs:

* ``("last",)``                 value at position 1 (null kept)
* ``("max", n)``, ``("min", n)``, ``("mean", n)``   over non-null values in 1..n
* ``("std", n)``                sample standard deviation in 1..n, null under 2 values
* ``("count", n)``              non-null values in 1..n
* ``("ewm", span)`` / ``("ewm_alpha", alpha)``      adjusted EWM with nulls keeping position
* ``("autocorr", 1)``           Pearson correlation of (v_i, v_i+1) pairs, null under 3
  pairs or zero variance
* any callable ``f(value, pos, next_value) -> aggregate Column``
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
NEXT = "_next"

# Features of the monthly volume history (suffix -> spec).
VOLUME_HISTORY_REGISTRY: dict[str, tuple] = {
    "last": ("last",),
    "roll_max5": ("max", 5),
    "roll_min5": ("min", 5),
    "roll_mean5": ("mean", 5),
    "roll_std7": ("std", 7),
    "ewm_mean7": ("ewm", 7),
    "autocorr1": ("autocorr", 1),
    "count7": ("count", 7),
}


def _within(v: Column, n: int) -> Column:
    return F.when(F.col(POS) <= n, v)


def _spec_to_agg(spec, v: Column, nxt: Column) -> Column:
    if callable(spec):
        return spec(v, F.col(POS), nxt)
    kind = spec[0]
    if kind == "last":
        return F.max(F.when(F.col(POS) == 1, F.struct(v.alias("v")))).getField("v")
    if kind == "max":
        return F.max(_within(v, spec[1]))
    if kind == "min":
        return F.min(_within(v, spec[1]))
    if kind == "mean":
        return F.avg(_within(v, spec[1]))
    if kind == "std":
        return F.stddev_samp(_within(v, spec[1]))
    if kind == "count":
        return F.count(_within(v, spec[1]))
    if kind in ("ewm", "ewm_alpha"):
        alpha = 2.0 / (spec[1] + 1.0) if kind == "ewm" else float(spec[1])
        w = F.pow(F.lit(1.0 - alpha), F.col(POS) - 1)
        return F.try_divide(F.sum(w * v), F.sum(F.when(v.isNotNull(), w)))
    if kind == "autocorr":
        pair = v.isNotNull() & nxt.isNotNull()
        a, b = F.when(pair, v), F.when(pair, nxt)
        # covar / (sd * sd) with try_divide: zero variance gives null instead of an error
        corr = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return F.when(F.count(a) >= 3, corr)
    raise ValueError(f"unknown feature spec {spec!r}")


def number_from_end(history: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    max_rows: int) -> DataFrame:
    """Keep the newest ``max_rows`` rows per group, numbered 1 (newest) upwards."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return history.withColumn(POS, F.row_number().over(w)).where(F.col(POS) <= max_rows)


def last_rows_features(history: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       columns: Mapping[str, str] | Sequence[str],
                       registry: Mapping[str, tuple | Callable] = VOLUME_HISTORY_REGISTRY,
                       max_rows: int = 100,
                       registries: Mapping[str, Mapping[str, tuple | Callable]] | None = None) -> DataFrame:
    """One row per group of ``keys`` with registry features of each value column.

    ``order`` sorts newest first and must be a total order within a group (ties make the
    positions undefined).  ``columns`` maps output prefix -> value column (a plain list
    uses the column name as prefix).  Output columns are ``<prefix>_<suffix>``.
    ``registries`` gives single prefixes a registry of their own.
    """
    if not isinstance(columns, Mapping):
        columns = {c: c for c in columns}
    frame = number_from_end(history, keys, order, max_rows)
    # value one position older within the kept rows (null at the oldest kept row); same
    # window partitioning as above, so no extra exchange
    w = Window.partitionBy(*keys).orderBy(POS)
    for prefix, value_col in columns.items():
        frame = frame.withColumn(f"{NEXT}_{prefix}", F.lead(F.col(value_col), 1).over(w))
    aggs = []
    for prefix, value_col in columns.items():
        v = F.col(value_col).cast("double")
        nxt = F.col(f"{NEXT}_{prefix}").cast("double")
        for suffix, spec in (registries or {}).get(prefix, registry).items():
            aggs.append(_spec_to_agg(spec, v, nxt).alias(f"{prefix}_{suffix}"))
    return frame.groupBy(*keys).agg(*aggs)


def running_features(values: DataFrame, keys: Sequence[str], order: str, value: str,
                     registry: Mapping[str, tuple], max_rows: int = 100) -> DataFrame:
    """Add registry features of the series up to and including each row, as ``<suffix>``.

    Where many points in time look back on one series, its summaries are computed once per row
    here and picked up by an as-of join, instead of once per point in time.  ``order`` sorts oldest
    first; rows without a value should be left out before.  Specs as in a registry: ``max``, ``min``,
    ``mean``, ``std`` and ``ewm_alpha``/``ewm``, and ``autocorr``, over the newest ``max_rows`` rows.
    """
    series = Window.partitionBy(*keys).orderBy(order)
    newest = lambda n: series.rowsBetween(1 - n, 0)
    v, older = F.col(value), F.col(NEXT)
    plain = {"max": F.max, "min": F.min, "mean": F.avg, "std": F.stddev_samp}

    def feature(kind: str, n: float):
        if kind in plain:
            return plain[kind](v).over(newest(int(n)))
        if kind in ("ewm", "ewm_alpha"):
            keep = 1.0 - (2.0 / (n + 1.0) if kind == "ewm" else n)
            sums = F.aggregate(
                F.collect_list(v).over(newest(max_rows)), F.struct(F.lit(0.0).alias("v"), F.lit(0.0).alias("w")),
                lambda s, x: F.struct((s["v"] * keep + x).alias("v"), (s["w"] * keep + 1.0).alias("w")))
            return sums["v"] / sums["w"]
        if kind == "autocorr":
            pairs = newest(max_rows - 1)  # the oldest row kept has no older one
            mine = F.when(older.isNotNull(), v)
            spread = F.stddev_pop(mine).over(pairs) * F.stddev_pop(older).over(pairs)
            return F.when(F.count(older).over(pairs) >= 3,
                          F.try_divide(F.covar_pop(mine, older).over(pairs), spread))
        raise ValueError(f"unknown feature spec {kind!r}")

    paired = values.withColumn(NEXT, F.lag(value).over(series))
    return paired.select(*values.columns, *[feature(*spec).alias(name) for name, spec in registry.items()])
