"""Raw long sensor readings -> one clean typed reading per station, sensor and time.

Raw rows repeat, get revised later (same key, later ``loaded_at``) and carry the -9999
missing marker.  The newest arrival of a key wins (ties: largest value, null lowest).  The
winner is chosen with ``max(struct(loaded_at, value, ...))``: a plain max aggregate, so
Spark combines map-side and a hot station or a burst of repeats of one key never gathers
its raw rows in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import in_fy_window, utc_date, water_year
from freshet.functions.numeric import null_if_sentinel
from freshet.session import new_work_path
from freshet.tables import Tables

MISSING = -9999.0
KEY = ("station_id", "sensor_num", "obs_time")
READING_COLUMNS = ("station_id", "sensor_num", "sensor_type", "obs_time", "value", "fy",
                   "in_window")


def clean_value(c="value"):
    return null_if_sentinel(c, MISSING)


def with_water_year(df: DataFrame, ts_col: str = "obs_time") -> DataFrame:
    day = utc_date(ts_col)
    return df.withColumn("fy", water_year(day)).withColumn("in_window", in_fy_window(day, "fy"))


def latest_per_key(raw: DataFrame) -> DataFrame:
    """One row per (station_id, sensor_num, obs_time): newest loaded_at, then largest
    value (null lowest)."""
    pick = F.max(F.struct(
        F.col("loaded_at").alias("loaded_at"),
        clean_value().alias("value"),
        F.col("value").cast("double").alias("raw_value"),
        F.col("sensor_type").alias("sensor_type"))).alias("w")
    return (raw.groupBy(*KEY).agg(pick)
            .select(*KEY, F.col("w.sensor_type").alias("sensor_type"),
                    F.col("w.value").alias("value"), F.col("w.loaded_at").alias("loaded_at")))


def clean_readings(raw: DataFrame) -> DataFrame:
    """The clean reading table (rows inside and outside the water-year window)."""
    latest = latest_per_key(raw)
    return with_water_year(latest).select(
        "station_id", F.col("sensor_num").cast("int").alias("sensor_num"), "sensor_type",
        "obs_time", "value", "fy", "in_window")


def write_readings(readings: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Store in-window readings partitioned by fy and station_id, the rest in a quarantine
    table.  Both writes overwrite, so a re-run after a stop yields the same tables.

    The rebalance hint lets adaptive execution split a hot station's partition into several
    files and merge small ones, instead of one task per (fy, station_id)."""
    (readings.where("in_window").hint("rebalance", "fy", "station_id")
     .write.mode("overwrite").partitionBy("fy", "station_id").parquet(table_path))
    (readings.where("NOT in_window").hint("rebalance", "fy")
     .write.mode("overwrite").partitionBy("fy").parquet(quarantine_path))


def stored_readings(readings: DataFrame, base: str) -> DataFrame:
    """Write clean readings below ``base``, in-window ones apart from the quarantined, and return both
    as stored, read with the explicit schema so partition values are never re-typed by inference."""
    table, quarantine = os.path.join(base, "readings"), os.path.join(base, "quarantine")
    readings = readings.persist()         # two writes, one pass over the raw rows
    write_readings(readings, table, quarantine)
    readings.unpersist()
    read = lambda path: readings.sparkSession.read.schema(readings.schema).parquet(path)
    return read(table).unionByName(read(quarantine)).select(*READING_COLUMNS)


def ingest_sensor_readings(spark: SparkSession, data_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Clean readings: unique key, newest arrival wins, -9999 as null, fy and window flag.

    The in-window readings are written partitioned by (fy, station_id) and the others to a
    quarantine table, both under ``out_path`` (default: a fresh folder in the shared folder)."""
    readings = clean_readings(Tables(spark, data_dir).sensor_obs)
    return stored_readings(readings, out_path or new_work_path(spark, "sensor-readings"))
