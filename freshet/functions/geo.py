"""Geodesy column expressions: great-circle distance and the two conic projections.

Projection constants depend only on the ellipsoid and the standard parallels, so they are
computed once in Python; only the latitude/longitude terms are Spark columns and stay
inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.functions.numeric import clamp

# Earth radius used for all great-circle distances, in km.
EARTH_RADIUS_KM = 6367.3

# Ellipsoids as (semi-major axis in metres, inverse flattening).
GRS80 = (6378137.0, 298.257222101)
CLARKE_1866 = (6378206.4, 294.978698214)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2.0 * radius_km * F.asin(F.sqrt(clamp(h, hi=1.0)))


def haversine_km_py(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Plain-Python twin of :func:`haversine_km`, for driver-side constants and tests."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * radius_km * math.asin(math.sqrt(min(1.0, h)))


@dataclass(frozen=True)
class ConicProjection:
    """Albers equal-area or Lambert conformal conic on an ellipsoid (Snyder 1987)."""

    kind: str                      # "albers" | "lambert"
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    ellipsoid: tuple = GRS80

    @property
    def a(self) -> float:
        return self.ellipsoid[0]

    @property
    def e(self) -> float:
        f = 1.0 / self.ellipsoid[1]
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e ** 2 * s * s)

    def _q(self, phi: float) -> float:
        e, s = self.e, math.sin(phi)
        return (1 - e * e) * (s / (1 - e * e * s * s)
                              - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def _t(self, phi: float) -> float:
        e, s = self.e, math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    def constants(self) -> tuple[float, float, float]:
        """(n, C or F, rho0)."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        if self.kind == "albers":
            q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
            n = (m1 * m1 - m2 * m2) / (q2 - q1)
            c = m1 * m1 + n * q1
            rho0 = self.a * math.sqrt(c - n * q0) / n
            return n, c, rho0
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1 ** n)
        rho0 = self.a * big_f * t0 ** n
        return n, big_f, rho0

    def project(self, lat, lon) -> tuple[Column, Column]:
        """(x, y) metre columns for latitude/longitude columns in degrees."""
        n, k, rho0 = self.constants()
        e = self.e
        phi = F.radians(col(lat))
        s = F.sin(phi)
        if self.kind == "albers":
            q = (1 - e * e) * (s / (1 - e * e * s * s)
                               - F.ln((1 - e * s) / (1 + e * s)) / (2 * e))
            rho = self.a * F.sqrt(clamp(k - n * q, lo=0.0)) / n
        else:
            t = F.tan(math.pi / 4 - phi / 2) / F.pow((1 - e * s) / (1 + e * s), e / 2)
            rho = self.a * k * F.pow(t, n)
        theta = n * F.radians(col(lon) - self.lon0)
        return rho * F.sin(theta), rho0 - rho * F.cos(theta)

    def parallel_scale(self, lat) -> Column:
        """Planar length of a unit of ground length along the parallel at ``lat``; an
        equal-area projection has the inverse of it along the meridian."""
        n, k, _ = self.constants()
        e, s = self.e, F.sin(F.radians(col(lat)))
        q = (1 - e * e) * (s / (1 - e * e * s * s) - F.ln((1 - e * s) / (1 + e * s)) / (2 * e))
        m = F.cos(F.radians(col(lat))) / F.sqrt(1 - e * e * s * s)
        return F.sqrt(clamp(k - n * q, lo=0.0)) / m

    def project_py(self, lat: float, lon: float) -> tuple[float, float]:
        n, k, rho0 = self.constants()
        phi = math.radians(lat)
        if self.kind == "albers":
            rho = self.a * math.sqrt(k - n * self._q(phi)) / n
        else:
            rho = self.a * k * self._t(phi) ** n
        theta = n * math.radians(lon - self.lon0)
        return rho * math.sin(theta), rho0 - rho * math.cos(theta)


# NAD83 / Conus Albers (EPSG:5070): standard parallels 29.5 and 45.5, origin 23N 96W.
CONUS_ALBERS = ConicProjection("albers", 29.5, 45.5, 23.0, -96.0)
# USA Contiguous Lambert Conformal Conic (ESRI:102004): parallels 33 and 45, origin 39N 96W.
CONUS_LAMBERT = ConicProjection("lambert", 33.0, 45.0, 39.0, -96.0)


def albers_xy(lat, lon) -> tuple[Column, Column]:
    return CONUS_ALBERS.project(lat, lon)


def albers_ground_km(lat, plane_km: float) -> Column:
    """Great-circle distance that no point within ``plane_km`` of a site on the Albers plane exceeds.

    The plane stretches ground lengths more the further north a site lies.  The bound takes the
    largest stretch over twice the latitudes that the disc spans, and two percent for the
    sphere standing in for the ellipsoid; it holds up to 70 degrees north.
    """
    reach = 2.0 * lat_span_deg(plane_km)
    scales = [CONUS_ALBERS.parallel_scale(clamp(col(lat) + d, lo=-85.0, hi=85.0))
              for d in (-reach, 0.0, reach)]
    return 1.02 * plane_km * F.greatest(*scales, *(1.0 / k for k in scales))


def lambert_xy(lat, lon) -> tuple[Column, Column]:
    return CONUS_LAMBERT.project(lat, lon)


def lat_span_deg(radius_km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Latitude half-width of a disc of ``radius_km`` around any point, in degrees."""
    return math.degrees(radius_km / radius)


def lon_span_deg(lat, radius_km: float | Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Longitude half-width of a disc around a point at ``lat`` (column, degrees).

    asin(sin(d) / cos(lat)); 180 when the disc reaches a pole.
    """
    d = F.lit(radius_km) / radius
    cos_lat = F.cos(F.radians(col(lat)))
    ratio = F.sin(d) / clamp(cos_lat, lo=1e-12)
    return F.when((F.abs(col(lat)) + F.degrees(d)) >= 90.0, F.lit(180.0)) \
        .otherwise(F.degrees(F.asin(clamp(ratio, hi=1.0))))
