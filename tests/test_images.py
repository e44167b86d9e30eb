"""Raster operators and pixel coordinates against brute-force numpy / Python versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from freshet.functions.geo import CONUS_ALBERS
from freshet.operators.raster import MAX_PIXEL_VALUE, bilinear_splat, soft_discs
from freshet.plans.stations import pixel_coordinates
from freshet.sources.stations import station_catalog_of
from freshet.tables import Tables

SIZE = 8
# made-up points: on a pixel centre, between pixels, on the last pixel, beyond the edge,
# negative and large values, a repeated point, and two images
POINTS = [("a", 1.0, 2.0, 10.0), ("a", 2.5, 2.25, 4.0), ("a", 7.0, 7.0, 3.0),
          ("a", 7.6, -0.4, 8.0), ("a", 3.2, 3.7, -2.0), ("a", 3.2, 3.7, -2.0),
          ("a", 5.5, 0.5, 900.0), ("b", 0.0, 0.0, 1.0), ("b", 4.9, 6.1, 7.5)]


def _splat_bruteforce(points, size):
    images = {}
    for key, px, py, v in points:
        img = images.setdefault(key, {})
        x0, y0 = math.floor(px), math.floor(py)
        fx, fy = px - x0, py - y0
        for dy, wy in ((0, 1 - fy), (1, fy)):
            for dx, wx in ((0, 1 - fx), (1, fx)):
                w = wy * wx
                if w <= 0:
                    continue
                yy = min(max(y0 + dy, 0), size - 1)
                xx = min(max(x0 + dx, 0), size - 1)
                img[(yy, xx)] = img.get((yy, xx), 0.0) + v * w
    return {(k, y, x): min(max(val, 0.0), MAX_PIXEL_VALUE)
            for k, img in images.items() for (y, x), val in img.items()}


def _discs_bruteforce(points, size, radius, margin):
    out = {}
    ys, xs = np.mgrid[0:size, 0:size]
    for key in sorted({p[0] for p in points}):
        best = np.full((size, size), -np.inf)
        for k, px, py, v in points:
            if k != key:
                continue
            d = np.sqrt((xs - px) ** 2 + (ys - py) ** 2)
            w = np.clip((radius - d) / (margin + 1e-18), 0.0, 1.0)
            best = np.maximum(best, np.where(w > 0, v * w, -np.inf))
        for y, x in zip(*np.nonzero(best > 0)):
            out[(key, int(y), int(x))] = float(best[y, x])
    return out


def _points_df(spark):
    return spark.createDataFrame(POINTS, "site_id string, px double, py double, value double")


def test_bilinear_splat_matches_bruteforce(spark):
    got = {(r.site_id, r.y, r.x): r.value
           for r in bilinear_splat(_points_df(spark), ["site_id"], SIZE).collect()}
    want = _splat_bruteforce(POINTS, SIZE)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9), k


def test_soft_discs_match_bruteforce(spark):
    got = {(r.site_id, r.y, r.x): r.value
           for r in soft_discs(_points_df(spark), ["site_id"], SIZE, 2.0, 1.0).collect()}
    want = _discs_bruteforce(POINTS, SIZE, 2.0, 1.0)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9), k


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_pixel_coordinates_bruteforce(spark, which, request):
    d = request.getfixturevalue(which)
    t = Tables(spark, d)
    area_km, size = 200.0, 64
    half = area_km * 500.0
    sites = [(r.site_id, r.latitude, r.longitude)
             for r in t.river_sites.select("site_id", "latitude", "longitude").collect()]
    stations = [(r.station_id, r.latitude, r.longitude)
                for r in station_catalog_of(t.station_meta)
                .select("station_id", "latitude", "longitude").collect()]
    want = {}
    for sid, slat, slon in sites:
        if slat is None or slon is None:
            continue
        sx, sy = CONUS_ALBERS.project_py(slat, slon)
        for tid, tlat, tlon in stations:
            if tlat is None or tlon is None:
                continue
            tx, ty = CONUS_ALBERS.project_py(tlat, tlon)
            dx, dy = tx - sx, ty - sy
            if abs(dx) <= half and abs(dy) <= half:
                want[(sid, tid)] = ((dx + half) / (area_km * 1000) * size,
                                    (dy + half) / (area_km * 1000) * size)
    got = {(r.site_id, r.station_id): (r.px, r.py)
           for r in pixel_coordinates(spark, d, area_km, size).collect()}
    assert want and got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)
