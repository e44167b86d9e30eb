"""Per-key raster images from points, as grouped aggregates over exploded pixels.

An image is a long table (key, y, x, value) of its non-zero pixels.  Splatting explodes
each point to its four neighbour pixels; soft discs explode each point to the pixels of
its bounding square; pixels then aggregate with ``sum`` or ``max`` per (key, y, x), which
Spark combines map-side.  Work is proportional to points x touched pixels, independent of
the image size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PIXEL_VALUE = 255.0


def bilinear_splat(points: DataFrame, keys: Sequence[str], size: int, x: str = "px",
                   y: str = "py", value: str = "value") -> DataFrame:
    """Each point adds value x bilinear weight to its 4 neighbour pixels (indices clipped
    to the image); pixel sums are clipped to 0..255.  A point exactly on a pixel centre
    gives that pixel its full value."""
    x0, y0 = F.floor(F.col(x)), F.floor(F.col(y))
    fx, fy = F.col(x) - x0, F.col(y) - y0
    corners = F.array(*[
        F.struct((y0 + dy).cast("int").alias("iy"), (x0 + dx).cast("int").alias("ix"),
                 (wy * wx).alias("w"))
        for dy, wy in ((0, 1 - fy), (1, fy)) for dx, wx in ((0, 1 - fx), (1, fx))])
    clip = lambda c: F.least(F.greatest(c, F.lit(0)), F.lit(size - 1))
    px = (points.select(*keys, F.col(value).alias("_v"), F.explode(corners).alias("c"))
          .where(F.col("c.w") > 0)
          .select(*keys, clip(F.col("c.iy")).alias("y"), clip(F.col("c.ix")).alias("x"),
                  (F.col("_v") * F.col("c.w")).alias("_a")))
    return (px.groupBy(*keys, "y", "x").agg(F.sum("_a").alias("value"))
            .withColumn("value", F.least(F.greatest(F.col("value"), F.lit(0.0)),
                                         F.lit(MAX_PIXEL_VALUE))))


def soft_discs(points: DataFrame, keys: Sequence[str], size: int, radius: float,
               margin: float = 1.0, x: str = "px", y: str = "py",
               value: str = "value") -> DataFrame:
    """Disc of ``radius`` pixels around each point with a linear soft edge of ``margin``:
    weight clip((radius - d) / margin, 0, 1); a pixel takes the maximum of value x weight
    over the discs covering it."""
    cand = (points.select(*keys, F.col(x).alias("_x"), F.col(y).alias("_y"),
                          F.col(value).alias("_v"))
            .withColumn("y", F.explode(F.sequence(F.floor(F.col("_y") - radius).cast("int"),
                                                  F.ceil(F.col("_y") + radius).cast("int"))))
            .withColumn("x", F.explode(F.sequence(F.floor(F.col("_x") - radius).cast("int"),
                                                  F.ceil(F.col("_x") + radius).cast("int"))))
            .where(F.col("x").between(0, size - 1) & F.col("y").between(0, size - 1)))
    d = F.sqrt(F.pow(F.col("x") - F.col("_x"), 2) + F.pow(F.col("y") - F.col("_y"), 2))
    w = F.least(F.greatest((radius - d) / (margin + 1e-18), F.lit(0.0)), F.lit(1.0))
    return (cand.withColumn("_a", F.col("_v") * w).where(F.col("_a") > 0)
            .groupBy(*keys, "y", "x").agg(F.max("_a").alias("value")))
