"""Spatial joins against brute force over every pair, in plain Python."""

from __future__ import annotations

import math

import pytest

from freshet.functions.geo import CONUS_LAMBERT
from freshet.plans import catalog
from freshet.sources.stations import station_catalog_of
from freshet.tables import Tables


def _edges(ring):
    n = len(ring)
    return [(ring[i], ring[(i + 1) % n]) for i in range(n)]


def _orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return 0 if v == 0 else (1 if v > 0 else -1)


def _on_segment(p, a, b):
    return (_orient(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
            and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]))


def _segments_meet(a, b, c, d):
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 != o2 and o3 != o4:
        return True
    return (_on_segment(c, a, b) or _on_segment(d, a, b) or _on_segment(a, c, d)
            or _on_segment(b, c, d))


def _inside_or_on(p, ring):
    if any(_on_segment(p, a, b) for a, b in _edges(ring)):
        return True
    inside = False
    for a, b in _edges(ring):
        if (a[1] > p[1]) != (b[1] > p[1]):
            x = a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            if p[0] < x:
                inside = not inside
    return inside


def _seg_dist(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    L = dx * dx + dy * dy
    t = 0.0 if L == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / L))
    return math.hypot(p[0] - (a[0] + t * dx), p[1] - (a[1] + t * dy))


def _ring(outline):
    if outline is None:
        return None
    pts = [(float(v["lon"]), float(v["lat"])) for v in outline
           if v is not None and v["lon"] is not None and v["lat"] is not None]
    return pts or None


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_station_basin_links_bruteforce(spark, which, request):
    d = request.getfixturevalue(which)
    t = Tables(spark, d)
    buffer_m = catalog.BASIN_BUFFER_M
    sites = [(r.site_id, _ring(r.basin_outline))
             for r in t.river_sites.select("site_id", "basin_outline").collect()]
    stations = [(r.station_id, r.latitude, r.longitude)
                for r in station_catalog_of(t.station_meta)
                .select("station_id", "latitude", "longitude").collect()
                if r.latitude is not None and r.longitude is not None]
    want, edge = {}, set()
    for site_id, ring in sites:
        if ring is None:
            continue
        proj = [CONUS_LAMBERT.project_py(lat, lon) for lon, lat in ring]
        for station_id, lat, lon in stations:
            if _inside_or_on((lon, lat), ring):
                want[(site_id, station_id)] = True
                continue
            p = CONUS_LAMBERT.project_py(lat, lon)
            dist = min(_seg_dist(p, a, b) for a, b in _edges(proj))
            if abs(dist - buffer_m) <= 1.0:
                edge.add((site_id, station_id))
            elif dist <= buffer_m:
                want[(site_id, station_id)] = False
    got = {(r.site_id, r.station_id): r.in_basin
           for r in catalog.station_basin_links(spark, d).collect()}
    assert {k: v for k, v in got.items() if k not in edge} == want


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_basin_division_overlap_bruteforce(spark, which, request):
    d = request.getfixturevalue(which)
    t = Tables(spark, d)
    sites = [(r.site_id, _ring(r.basin_outline))
             for r in t.river_sites.select("site_id", "basin_outline").collect()]
    divs = [(r.division, _ring(r.outline))
            for r in t.climate_divisions.select("division", "outline").collect()]

    def bbox(ring):
        xs, ys = [p[0] for p in ring], [p[1] for p in ring]
        return min(xs), min(ys), max(xs), max(ys)

    want = set()
    for site_id, a in sites:
        if a is None:
            continue
        ba = bbox(a)
        for division, b in divs:
            if b is None:
                continue
            bb = bbox(b)
            if ba[0] > bb[2] or bb[0] > ba[2] or ba[1] > bb[3] or bb[1] > ba[3]:
                continue
            meet = (any(_segments_meet(p, q, r, s) for p, q in _edges(a) for r, s in _edges(b))
                    or _inside_or_on(a[0], b) or _inside_or_on(b[0], a))
            if meet:
                want.add((site_id, division))
    got = {(r.site_id, r.division) for r in catalog.basin_division_overlap(spark, d).collect()}
    assert got == want


def test_projections_keep_area_and_angles(spark, sf_tiny):
    """Around each projected point, the Albers plane keeps areas and the Lambert plane keeps angles.

    Moves of a small step north and east are compared with their length on the ellipsoid."""
    step, a, e2 = 1e-4, 6378137.0, 0.00669438002290
    points = [(lat, lon) for lat in (25.0, 37.5, 48.0) for lon in (-122.0, -96.0, -80.0)]
    moved = [(k, "site", lat + dy, lon + dx) for k, (lat, lon) in enumerate(points)
             for dy, dx in ((0, 0), (step, 0), (0, step))]
    frame = spark.createDataFrame([(f"{k} {n % 3}", lat, lon) for n, (k, _, lat, lon) in enumerate(moved)],
                                  "site_id string, latitude double, longitude double")
    none = frame.limit(0).withColumnRenamed("site_id", "station_id")
    found = {r["id"]: r for r in catalog.projected_coordinates_of(frame, none).collect()}
    for k, (lat, _) in enumerate(points):
        phi = math.radians(lat)
        w = 1 - e2 * math.sin(phi) ** 2
        north = math.radians(step) * a * (1 - e2) / w ** 1.5
        east = math.radians(step) * a * math.cos(phi) / w ** 0.5
        at, up, right = (found[f"{k} {n}"] for n in range(3))
        move = lambda to, plane: (to[f"x_{plane}"] - at[f"x_{plane}"], to[f"y_{plane}"] - at[f"y_{plane}"])
        (ux, uy), (rx, ry) = move(up, "albers"), move(right, "albers")
        assert (rx * uy - ry * ux) / (north * east) == pytest.approx(1.0, rel=1e-4)
        (ux, uy), (rx, ry) = move(up, "lcc"), move(right, "lcc")
        assert (ux * rx + uy * ry) / (north * east) == pytest.approx(0.0, abs=1e-4)
        assert math.hypot(ux, uy) / north == pytest.approx(math.hypot(rx, ry) / east, rel=1e-4)
    origin = catalog.projected_coordinates_of(spark.createDataFrame(
        [("a", 23.0, -96.0), ("l", 39.0, -96.0)], "site_id string, latitude double, longitude double"), none)
    rows = {r["id"]: r for r in origin.collect()}
    assert (rows["a"]["x_albers"], rows["a"]["y_albers"]) == pytest.approx((0, 0), abs=1e-3)
    assert (rows["l"]["x_lcc"], rows["l"]["y_lcc"]) == pytest.approx((0, 0), abs=1e-3)
