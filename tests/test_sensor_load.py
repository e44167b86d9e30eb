"""Arriving sensor readings and JSON records end in the clean reading table."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from freshet.sources import sensor_json
from freshet.streaming import sensor_load


def _reading(station: str, value: float, hour: int, loaded: int) -> tuple:
    """A made-up reading of one day, which arrived on the given day of the month."""
    return (station, 3, "SNOW WC", "D", dt.datetime(2020, 1, 5, hour), value, None, dt.datetime(2020, 2, loaded))


def test_revisions_replace_readings_of_stations_named_by_digits(spark, scratch):
    landing, table, daily, state = (os.path.join(scratch, n) for n in ("landing", "table", "daily", "state"))
    deliveries = [[_reading("0123", 5.0, 8, 1), _reading("123", 1.0, 8, 1)], [_reading("0123", 6.0, 8, 2)]]
    for rows in deliveries:
        spark.createDataFrame(rows, sensor_load.RAW_SENSOR_SCHEMA).write.mode("append").parquet(landing)
        sensor_load.start_sensor_load(spark, landing, table, daily, state).awaitTermination()
    stored = {(r.station_id, r.value) for r in sensor_load.read_readings(spark, table).collect()}
    assert stored == {("0123", 6.0), ("123", 1.0)}
    means = {(r.station_id, r.mean_value, r.n) for r in sensor_load.read_daily_means(spark, daily).collect()}
    assert means == {("0123", 6.0, 1), ("123", 1.0, 1)}


def test_unreadable_records_are_set_aside_whole(spark, scratch):
    """The records are made up: two good ones with odd text, a revision, and several broken ones."""
    def record(**changes) -> str:
        return json.dumps({"stationId": " Ab\n\"ü ", "SENSOR_NUM": 3, "sensorType": "SNOW WC", "durCode": "D",
                           "date": "2020-01-05T08:00:00.000001Z", "value": 5.0, "dataFlag": None, "further": [1],
                           "loadedAt": "2020-02-01T00:00:00.000000Z"} | changes)

    good = [record(), record(value=-9999.0, stationId="B"), record(value=7.5, loadedAt="2020-02-02T00:00:00.000000Z")]
    bad = [record(value=99.0, loadedAt="2020-03-01T00:00:00.000000Z")[:-1], "", "no record",
           record(value="many"), record(stationId=None)]
    records = spark.createDataFrame([(r,) for r in good + bad], "record string")
    got = sensor_json.load_sensor_records(records, scratch + "/out")
    assert {(r.station_id, r.value) for r in got.collect()} == {(" Ab\n\"ü ", 7.5), ("B", None)}
    assert got.select(F.date_format("obs_time", "SSSSSS")).distinct().first()[0] == "000001"
    aside = spark.read.parquet(scratch + "/out/unreadable")
    assert sorted(r.record for r in aside.collect()) == sorted(bad)
    report = spark.read.json(scratch + "/out/report").first()
    assert (report["read"], report["set_aside"]) == (3, 5)


def test_files_do_not_multiply_with_stations(spark, scratch):
    """The stations are made up; all of them report on two days of different months."""
    landing, table, daily, state = (os.path.join(scratch, n) for n in ("landing", "table", "daily", "state"))
    days = [dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 5)]
    rows = [(f"S{i}", 3, "SNOW WC", "D", day, float(i), None, dt.datetime(2020, 3, 1)) for i in range(300) for day in days]
    for part in (rows[:300], rows[300:]):
        spark.createDataFrame(part, sensor_load.RAW_SENSOR_SCHEMA).write.mode("append").parquet(landing)
        sensor_load.start_sensor_load(spark, landing, table, daily, state, max_files_per_trigger=100).awaitTermination()
    assert sensor_load.read_readings(spark, table).count() == sensor_load.read_daily_means(spark, daily).count() == 600
    for path in (table, daily):
        assert len(spark.read.parquet(path).inputFiles()) <= 4
