"""Missing values stay missing through clamps, distances, projections and normalization."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from freshet.functions.geo import albers_xy, haversine_km, haversine_km_py
from freshet.functions.numeric import clamp
from freshet.plans.training import apply_normalizer


def test_clamp_keeps_nulls(spark):
    df = spark.createDataFrame([(None,), (-3.0,), (0.5,), (7.0,)], "x double")
    got = [r.c for r in df.select(clamp("x", -1.0, 1.0).alias("c")).collect()]
    assert got == [None, -1.0, 0.5, 1.0]


def test_distance_and_projection_of_missing_point_are_null(spark):
    df = spark.createDataFrame(
        [(40.0, -105.0, 41.0, -106.0), (None, -105.0, 41.0, -106.0), (40.0, None, 41.0, -106.0),
         (10.0, 0.0, -10.0, 180.0)],   # last pair antipodal: half the circumference
        "lat1 double, lon1 double, lat2 double, lon2 double")
    x, y = albers_xy("lat1", "lon1")
    rows = df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("d"),
                     x.alias("x"), y.alias("y")).collect()
    assert rows[0].d == pytest.approx(haversine_km_py(40.0, -105.0, 41.0, -106.0), rel=1e-12)
    assert rows[0].x is not None and rows[0].y is not None
    assert rows[1].d is None and rows[1].x is None and rows[1].y is None
    assert rows[2].d is None and rows[2].x is None
    assert rows[3].d == pytest.approx(math.pi * 6367.3, rel=1e-7)


def test_normalizer_edges(spark):
    # made-up statistics: site a has two values, site b one (null std), site c none
    stats = spark.createDataFrame(
        [("f", "a", 10.0, 2.0, 2), ("f", "b", 4.0, None, 1), ("f", None, 8.0, 4.0, 3),
         ("__target__", "a", 5.0, 1.0, 2), ("__target__", "b", 0.0, None, 1),
         ("__target__", None, 3.0, 1.0, 3)],
        "feature string, site_id string, mean double, std double, n bigint")
    long = spark.createDataFrame(
        [("a", "2020-01-01", "f", 12.0), ("a", "2020-01-08", "f", 100.0),
         ("a", "2020-01-15", "f", None), ("a", "2020-01-22", "f", float("nan")),
         ("b", "2020-01-01", "f", 4.0), ("c", "2020-01-01", "f", 0.0),
         ("a", "2020-01-01", "__target__", 10.0), ("b", "2020-01-01", "__target__", 1.0),
         ("c", "2020-01-01", "__target__", 1.0)],
        "site_id string, issue_date string, feature string, value double") \
        .withColumn("issue_date", F.to_date("issue_date"))
    got = {(r.site_id, str(r.issue_date), r.feature): r.value
           for r in apply_normalizer(long, stats).collect()}
    assert got[("a", "2020-01-01", "f")] == pytest.approx(2.0 / (2.0 + 1e-8))
    assert got[("a", "2020-01-08", "f")] == 5.0                 # clipped
    assert got[("a", "2020-01-15", "f")] is None                # null value stays null
    assert math.isnan(got[("a", "2020-01-22", "f")])            # NaN stays NaN
    assert got[("b", "2020-01-01", "f")] is None                # null site std
    assert got[("c", "2020-01-01", "f")] is None                # no site statistics
    assert got[("a", "2020-01-01", "__target__")] == 2.0
    assert got[("b", "2020-01-01", "__target__")] is None       # site mean 0
    assert got[("c", "2020-01-01", "__target__")] is None       # no site mean
