"""Spatial operators built from equi-joins on grid cells plus exact column expressions.

No operator here pairs every left row with every right row.  Candidate pairs come from an
equi-join on lat/lon cells: the right side (points) sits in one cell, the left side
(discs or polygon bounding boxes) lists the few cells it overlaps, and the exact predicate
(haversine distance, ray casting, segment distance, edge crossing) runs on the candidates
only.  Work therefore grows with the number of true neighbours, not with |left| x |right|.

Polygons are closed rings ``array<struct<lon double, lat double>>`` (first = last vertex),
tested in planar lon/lat unless a projection is given.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.geo import (EARTH_RADIUS_KM, haversine_km, lat_span_deg, lambert_xy,
                                   lon_span_deg)
from freshet.operators.partitions import on_all_partitions

EPS = 1e-12


def _cells(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def _point_cell(v: Column, size: float) -> Column:
    return F.floor(v / size).cast("long")


def pairs_within_km(left: DataFrame, right: DataFrame, max_km: float | Column,
                    left_lat: str = "latitude", left_lon: str = "longitude",
                    right_lat: str = "station_lat", right_lon: str = "station_lon",
                    inclusive: bool = True, distance_col: str = "distance_km",
                    on: Sequence[str] = (), cell_km: float | None = None) -> DataFrame:
    """All (left, right) pairs whose great-circle distance is <= max_km (< when not
    ``inclusive``), with the distance.  ``on`` adds equality keys present on both sides
    (for example a day); other column names of the two sides must not clash.  ``max_km`` may
    be an expression over the left columns; ``cell_km`` then gives the size of the search cells."""
    size = max(lat_span_deg(max_km if cell_km is None else cell_km) * 1.0001, 1e-6)
    dlat = F.degrees(F.lit(max_km) / EARTH_RADIUS_KM)
    lat, lon = F.col(left_lat), F.col(left_lon)
    dlon = lon_span_deg(F.greatest(F.abs(lat - dlat), F.abs(lat + dlat)), max_km)
    l_cells = (left
               .withColumn("_clat", F.explode(_cells(lat - dlat, lat + dlat, size)))
               .withColumn("_clon", F.explode(_cells(lon - dlon, lon + dlon, size))))
    r_cells = (right.withColumn("_clat", _point_cell(F.col(right_lat), size))
               .withColumn("_clon", _point_cell(F.col(right_lon), size)))
    joined = l_cells.join(r_cells, [*on, "_clat", "_clon"], "inner").drop("_clat", "_clon")
    d = haversine_km(left_lat, left_lon, right_lat, right_lon)
    cond = (F.col(distance_col) <= max_km) if inclusive else (F.col(distance_col) < max_km)
    return joined.withColumn(distance_col, d).where(cond)


def nearest_k(pairs: DataFrame, group: Sequence[str], k: int,
              order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` pairs per group in ``order`` (a total order), ranked 1..k.
    ``row_number() <= k`` plans as a WindowGroupLimit, so each group keeps k rows early."""
    w = Window.partitionBy(*group).orderBy(*order)
    return pairs.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _segments(ring: Column) -> Column:
    """Indices 0..n-2 of the ring's edges (vertex i to i+1)."""
    return F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0)))


def point_on_ring(ring: Column, x: Column, y: Column, eps: float = 1e-9) -> Column:
    """True when (x, y) lies on an edge of the ring (collinear within eps, inside the
    edge's bounding box)."""
    def on_edge(i):
        a, b = F.get(ring, i), F.get(ring, i + 1)
        ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        return ((F.abs(cross) <= eps)
                & (x >= F.least(ax, bx) - eps) & (x <= F.greatest(ax, bx) + eps)
                & (y >= F.least(ay, by) - eps) & (y <= F.greatest(ay, by) + eps))
    return F.exists(_segments(ring), on_edge)


def point_in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Ray casting: true when (x, y) is strictly inside (boundary points may go either
    way; combine with :func:`point_on_ring` for inside-or-on)."""
    def step(acc, i):
        a, b = F.get(ring, i), F.get(ring, i + 1)
        ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
        crosses = ((ay > y) != (by > y)) & (
            x < (bx - ax) * (y - ay) / F.when(by - ay == 0, F.lit(EPS)).otherwise(by - ay) + ax)
        return F.when(crosses, ~acc).otherwise(acc)
    return F.aggregate(_segments(ring), F.lit(False), step)


def point_inside_or_on(ring: Column, x: Column, y: Column) -> Column:
    return F.when(ring.isNull(), F.lit(False)).otherwise(
        point_in_ring(ring, x, y) | point_on_ring(ring, x, y))


def project_ring(ring: Column, projector=lambert_xy) -> Column:
    """Ring of projected (lon -> x, lat -> y) vertices, metres."""
    def proj(p):
        x, y = projector(p["lat"], p["lon"])
        return F.struct(x.alias("lon"), y.alias("lat"))
    return F.transform(ring, proj)


def distance_to_ring(ring_xy: Column, x: Column, y: Column) -> Column:
    """Smallest planar distance from (x, y) to the ring's edges (same units as ring)."""
    def seg(i):
        a, b = F.get(ring_xy, i), F.get(ring_xy, i + 1)
        ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
        dx, dy = bx - ax, by - ay
        len2 = dx * dx + dy * dy
        t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(
            F.lit(0.0), ((x - ax) * dx + (y - ay) * dy) / F.when(len2 > 0, len2)))).otherwise(0.0)
        px, py = ax + t * dx, ay + t * dy
        return F.sqrt((x - px) * (x - px) + (y - py) * (y - py))
    return F.array_min(F.transform(_segments(ring_xy), seg))


def ring_bbox(ring: Column) -> dict[str, Column]:
    return {"min_lon": F.array_min(F.transform(ring, lambda p: p["lon"])),
            "max_lon": F.array_max(F.transform(ring, lambda p: p["lon"])),
            "min_lat": F.array_min(F.transform(ring, lambda p: p["lat"])),
            "max_lat": F.array_max(F.transform(ring, lambda p: p["lat"]))}


def with_bbox_cells(df: DataFrame, ring_col: str, cell_deg: float,
                    margin_lat: float = 0.0, margin_lon: Column | float = 0.0) -> DataFrame:
    """Add the ring's bounding box and one row per grid cell it overlaps (after expanding
    the box by the margins, degrees)."""
    bb = ring_bbox(F.col(ring_col))
    out = df.where(F.col(ring_col).isNotNull() & (F.size(ring_col) >= 4))
    for k, v in bb.items():
        out = out.withColumn(f"_{k}", v)
    mlon = margin_lon if isinstance(margin_lon, Column) else F.lit(float(margin_lon))
    return (out
            .withColumn("_clat", F.explode(_cells(F.col("_min_lat") - margin_lat,
                                                  F.col("_max_lat") + margin_lat, cell_deg)))
            .withColumn("_clon", F.explode(_cells(F.col("_min_lon") - mlon,
                                                  F.col("_max_lon") + mlon, cell_deg))))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.when(F.abs(v) <= 1e-12, F.lit(0)).when(v > 0, F.lit(1)).otherwise(F.lit(-1))


def _on_seg(ax, ay, bx, by, cx, cy) -> Column:
    return ((cx >= F.least(ax, bx)) & (cx <= F.greatest(ax, bx))
            & (cy >= F.least(ay, by)) & (cy <= F.greatest(ay, by)))


def segments_touch(p1, p2, q1, q2) -> Column:
    """True when segment p1-p2 and q1-q2 share at least one point (touching counts)."""
    ax, ay, bx, by = p1["lon"], p1["lat"], p2["lon"], p2["lat"]
    cx, cy, dx, dy = q1["lon"], q1["lat"], q2["lon"], q2["lat"]
    o1, o2 = _orient(ax, ay, bx, by, cx, cy), _orient(ax, ay, bx, by, dx, dy)
    o3, o4 = _orient(cx, cy, dx, dy, ax, ay), _orient(cx, cy, dx, dy, bx, by)
    general = (o1 != o2) & (o3 != o4)
    return (general
            | ((o1 == 0) & _on_seg(ax, ay, bx, by, cx, cy))
            | ((o2 == 0) & _on_seg(ax, ay, bx, by, dx, dy))
            | ((o3 == 0) & _on_seg(cx, cy, dx, dy, ax, ay))
            | ((o4 == 0) & _on_seg(cx, cy, dx, dy, bx, by)))


def rings_share_point(a: Column, b: Column) -> Column:
    """Planar polygons share at least one point: an edge of one touches an edge of the
    other, or one contains a vertex of the other."""
    edges_touch = F.exists(_segments(a), lambda i: F.exists(
        _segments(b), lambda j: segments_touch(F.get(a, i), F.get(a, i + 1),
                                               F.get(b, j), F.get(b, j + 1))))
    a_in_b = point_in_ring(b, F.get(a, 0)["lon"], F.get(a, 0)["lat"])
    b_in_a = point_in_ring(a, F.get(b, 0)["lon"], F.get(b, 0)["lat"])
    return edges_touch | a_in_b | b_in_a


def polygon_pairs_sharing_point(left: DataFrame, left_ring: str, right: DataFrame,
                                right_ring: str, keys: Sequence[str],
                                cell_deg: float = 1.0) -> DataFrame:
    """Distinct key pairs of left and right polygons that share a point.  Candidates meet
    on bounding-box cells; bounding boxes must overlap; then the exact test runs once per
    candidate pair."""
    lc = with_bbox_cells(left, left_ring, cell_deg)
    rc = with_bbox_cells(right, right_ring, cell_deg)
    l_cols = [c for c in lc.columns if c not in ("_clat", "_clon")]
    r_cols = [c for c in rc.columns if c not in ("_clat", "_clon")]
    lc = lc.select("_clat", "_clon", *[F.col(c).alias(f"l{c}" if c.startswith("_") else c)
                                       for c in l_cols])
    rc = rc.select("_clat", "_clon", *[F.col(c).alias(f"r{c}" if c.startswith("_") else c)
                                       for c in r_cols])
    cand = (lc.join(rc, ["_clat", "_clon"], "inner")
            .where((F.col("l_min_lon") <= F.col("r_max_lon"))
                   & (F.col("r_min_lon") <= F.col("l_max_lon"))
                   & (F.col("l_min_lat") <= F.col("r_max_lat"))
                   & (F.col("r_min_lat") <= F.col("l_max_lat"))))
    cand = on_all_partitions(cand, *keys).dropDuplicates(list(keys))
    return cand.where(rings_share_point(F.col(left_ring), F.col(right_ring))).select(*keys)


def buffer_margin_deg(buffer_km: float, max_abs_lat: float = 75.0) -> tuple[float, float]:
    """Latitude and longitude margins (degrees) that certainly contain a buffer of
    ``buffer_km`` around a shape, allowing 50% for the planar projection's scale error."""
    dlat = math.degrees(buffer_km * 1.5 / EARTH_RADIUS_KM)
    dlon = dlat / math.cos(math.radians(max_abs_lat))
    return dlat, dlon
