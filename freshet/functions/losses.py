"""Forecast scoring expressions: pinball, multi-level quantile and expectile losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantile levels of the submitted forecast and of the multi-level loss.
FORECAST_LEVELS = (0.1, 0.5, 0.9)
MULTI_LEVELS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
# z-score of the 0.9 quantile of a standard normal: half-width of a central 80% interval.
Z80 = 1.281552


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pinball(actual, pred, alpha: float) -> Column:
    """alpha*d for d >= 0 else (alpha-1)*d, d = actual - pred."""
    d = col(actual) - col(pred)
    return F.when(d >= 0, alpha * d).otherwise((alpha - 1.0) * d)


def mean_pinball(actual, preds, levels=FORECAST_LEVELS) -> Column:
    """2 x mean of pinball losses over the levels (the reported forecast score)."""
    terms = [pinball(actual, p, a) for p, a in zip(preds, levels)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return 2.0 * total / len(terms)


def multi_quantile_loss(actual, pred_array, levels=MULTI_LEVELS) -> Column:
    """Mean over levels of 2*max((q-1)e, q e), e = actual - pred, for an array column."""
    qs = F.array(*[F.lit(float(q)) for q in levels])
    per_level = F.zip_with(
        col(pred_array), qs,
        lambda p, q: 2.0 * F.greatest((q - 1.0) * (col(actual) - p), q * (col(actual) - p)))
    return F.aggregate(per_level, F.lit(0.0), lambda acc, x: acc + x) / len(levels)


def expectile_loss(actual, pred, q: float) -> Column:
    """q r^2 for r >= 0 else (1-q) r^2, r = actual - pred."""
    r = col(actual) - col(pred)
    return F.when(r >= 0, q * r * r).otherwise((1.0 - q) * r * r)


def expectile_grad_hess(actual, pred, q: float) -> tuple[Column, Column]:
    """Gradient and hessian of the asymmetric squared loss with respect to pred."""
    r = col(actual) - col(pred)
    c = F.when(r >= 0, F.lit(q)).otherwise(F.lit(1.0 - q))
    return -2.0 * c * r, 2.0 * c


def interpolate_levels(known_levels, known_values, target_levels) -> list[Column]:
    """Linear interpolation of quantile values at new levels, extended linearly beyond the
    outer known levels.  ``known_values`` are columns aligned with ``known_levels``."""
    out = []
    pairs = list(zip(known_levels, known_values))
    for q in target_levels:
        lo, hi = pairs[0], pairs[1]
        for i in range(len(pairs) - 1):
            if pairs[i][0] <= q <= pairs[i + 1][0]:
                lo, hi = pairs[i], pairs[i + 1]
                break
        else:
            if q > pairs[-1][0]:
                lo, hi = pairs[-2], pairs[-1]
        (q0, v0), (q1, v1) = lo, hi
        out.append(col(v0) + (col(v1) - col(v0)) * ((q - q0) / (q1 - q0)))
    return out
