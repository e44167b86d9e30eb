"""Numeric cleaning expressions: sentinels, text numbers, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_sentinel(c, *sentinels: float) -> Column:
    """Null for NaN and for any of the given missing-value markers."""
    x = F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))
    cond = None
    for s in sentinels:
        hit = x == F.lit(float(s))
        cond = hit if cond is None else (cond | hit)
    return F.when(cond, F.lit(None).cast("double")).otherwise(x) if cond is not None else x


def number_from_text(c) -> Column:
    """Read text such as ``' 8,210 '`` as a double; unreadable text gives null."""
    cleaned = F.trim(F.regexp_replace(col(c).cast("string"), ",", ""))
    return cleaned.try_cast("double")


def safe_div(num, den) -> Column:
    """num / den, null when den is null or zero (no ANSI error)."""
    return F.try_divide(col(num), col(den))


def clamp(c, lo: float | None = None, hi: float | None = None) -> Column:
    """``c`` limited to [lo, hi]; a null stays null (``least``/``greatest`` skip nulls,
    so a clamp written with them turns a missing value into a bound)."""
    x = col(c)
    out = x
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    return out
