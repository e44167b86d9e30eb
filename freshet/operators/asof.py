"""As-of join: for each left row, the newest right row of the same keys before it.

Spark has no public as-of join.  This one unions both sides into one frame ordered by
(keys, time, side) and carries the newest right payload forward with
``last(payload, ignorenulls=True)`` over a running window -- one shuffle on the keys, no
pairs of rows are ever formed.  With ``strict=True`` a right row at exactly the left time
is not visible (it sorts after the left row); with ``strict=False`` it is.

The window holds all rows of one key, so callers with a heavy key should first reduce the
right side to the time resolution of the left side (for example the newest reading per
station and day when the left times are days); :func:`newest_per_period` does that with a
map-side-combined ``max(struct)`` aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_T, _SIDE, _PAY = "_asof_t", "_asof_side", "_asof_payload"


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
              right_time: str, payload: Sequence[str], strict: bool = True,
              prefix: str = "") -> DataFrame:
    """Left rows with the newest right ``payload`` (plus its time as ``<prefix><right_time>``)
    whose time is before (``strict``) or at/before the left time; nulls when none.

    Payload columns travel together in one struct, so a right row is taken whole."""
    by = list(by)
    pay_struct = F.struct(F.col(right_time).alias(right_time), *[F.col(c) for c in payload])
    pay_type = right.select(pay_struct.alias(_PAY)).schema[_PAY].dataType
    left_cols = left.columns
    # strict: a right row at the same time sorts after the left row (invisible to it);
    # otherwise before it
    l_side, r_side = (0, 1) if strict else (1, 0)
    l_part = left.select(*[F.col(c) for c in left_cols],
                         F.col(left_time).alias(_T), F.lit(l_side).alias(_SIDE),
                         F.lit(None).cast(pay_type).alias(_PAY))
    r_part = right.select(
        *[F.col(c) if c in by else F.lit(None).cast(left.schema[c].dataType).alias(c)
          for c in left_cols],
        F.col(right_time).cast(left.schema[left_time].dataType).alias(_T),
        F.lit(r_side).alias(_SIDE), pay_struct.alias(_PAY))
    both = l_part.unionByName(r_part)
    w = (Window.partitionBy(*by).orderBy(F.col(_T), F.col(_SIDE))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_asof_seen", F.last(_PAY, ignorenulls=True).over(w))
    out = carried.where(F.col(_SIDE) == l_side)
    extra = [F.col("_asof_seen").getField(right_time).alias(prefix + right_time)] + [
        F.col("_asof_seen").getField(c).alias(prefix + c) for c in payload]
    return out.select(*[F.col(c) for c in left_cols], *extra)


def newest_per_period(df: DataFrame, keys: Sequence[str], time_col: str, period: Column,
                      payload: Sequence[str]) -> DataFrame:
    """Newest row per (keys, period) -- reduces a heavy right side before an as-of join."""
    best = F.max(F.struct(F.col(time_col).alias(time_col), *[F.col(c) for c in payload]))
    return (df.withColumn("_period", period).groupBy(*keys, "_period").agg(best.alias("_b"))
            .select(*keys, *[F.col("_b").getField(c).alias(c) for c in (time_col, *payload)]))
