"""Nothing is dropped for lying outside what is usual; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from freshet.plans import catalog
from freshet.plans.baseline import moving_average_forecast_of
from freshet.sources.bulletins import parse_index_values
from freshet.streaming import sensor_load

ISSUE = dt.date(2020, 3, 1)


def _days(day: dt.date) -> int:
    return (day - dt.date(1900, 1, 1)).days


def _grid(spark, rows):
    return spark.createDataFrame(
        rows, "product string, lat double, lon double, time_days int, value double")


def test_wide_bulletins_keep_all_columns(spark):
    lines = ["PENTAD " + " ".join(f"INDEX_{k}" for k in range(1, 81)), " ".join(["LON"] * 81),
             "20200105 " + " ".join(f"{k}.5" for k in range(1, 81))]
    found = parse_index_values(spark.createDataFrame(
        [("mjo", k, line) for k, line in enumerate(lines, 1)], "source string, line_no int, line string"))
    assert {r.component: r.value for r in found.collect()} == {f"INDEX_{k}": k + 0.5 for k in range(1, 81)}


def test_unknown_site_has_no_forecast(spark):
    found = moving_average_forecast_of(
        spark.createDataFrame([("a", ISSUE), ("b", ISSUE)], "site_id string, issue_date date"),
        spark.createDataFrame([(s, 2020, 2020, 1, 5.0) for s in "ab"],
                              "site_id string, forecast_year int, year int, month int, volume double"),
        spark.createDataFrame([("a", 2019, 9.0)], "site_id string, year int, volume double"),
        spark.createDataFrame([("a", 4, 7)], "site_id string, season_start_month int, season_end_month int"))
    assert {r.site_id: r.volume_50 is None for r in found.collect()} == {"a": False, "b": True}


def test_revision_to_missing_removes_the_daily_mean(spark, scratch):
    table, daily = os.path.join(scratch, "readings"), os.path.join(scratch, "daily")
    at = dt.datetime(2020, 2, 1, 12)
    schema = "station_id string, sensor_num int, sensor_type string, obs_time timestamp, " \
             "value double, loaded_at timestamp"
    for hour, value in ((1, 5.0), (2, -9999.0)):
        sensor_load.upsert_batch(spark.createDataFrame(
            [("a", 3, "RAIN", at, value, at + dt.timedelta(hours=hour)),
             ("b", 3, "RAIN", at, 7.0, at + dt.timedelta(hours=1))], schema), table, daily)
    assert [(r.station_id, r.mean_value) for r in sensor_load.read_daily_means(spark, daily).collect()] == [("b", 7.0)]
    assert sensor_load.read_readings(spark, table).count() == 2


def test_site_catalog_is_written_in_parallel(spark, scratch):
    path = os.path.join(scratch, "catalog")
    catalog.write_site_catalog(spark.range(100).repartition(4), path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 4
    assert spark.read.parquet(path).count() == 100
