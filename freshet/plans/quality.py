"""Data-quality and load-status reports over raw sensor readings, and robust summaries.

All reports are single grouped aggregates (``count_if``, ``min``/``max``, distinct counts),
so they run in one pass with map-side combining regardless of how rows spread over
stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import in_fy_window, utc_date, water_year
from freshet.functions.numeric import number_from_text
from freshet.operators.quantiles import iqr_filter
from freshet.operators.weighted import weighted_mean
from freshet.plans.catalog import station_fy_units
from freshet.sources.sensors import MISSING, clean_readings
from freshet.sources.snow import clean_snow_daily
from freshet.tables import Tables

LATE_AFTER_DAYS = 1
APPROX_ACCURACY = 10000          # percentile_approx accuracy: rank error <= n / accuracy
APPROX_DISTINCT_RSD = 0.02


def _missing(value_col: str = "value"):
    return F.col(value_col).isNull() | (F.col(value_col) == MISSING)


def quality_report_of(raw: DataFrame) -> DataFrame:
    day = utc_date("obs_time")
    rows = raw.select("station_id", "sensor_num", "obs_time", "value",
                      day.alias("day"), water_year(day).alias("fy"))
    # duplicates: rows beyond the first per (station, fy, sensor, time); counted from the
    # per-key counts so no distinct set of a heavy station is held in one place
    per_key = (rows.groupBy("station_id", "fy", "sensor_num", "obs_time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_missing()).alias("n_missing"),
        F.min("day").alias("min_date"), F.max("day").alias("max_date"),
        F.count_if(~in_fy_window("day", "fy")).alias("n_outside")))
    report = per_key.groupBy("station_id", "fy").agg(
        F.sum("n").alias("n_rows"), F.sum("n_missing").alias("n_missing"),
        F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"),
        F.sum("n_outside").alias("n_outside"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_dup_keys"))
    return report.select(
        "station_id", F.col("fy").cast("int").alias("fy"),
        *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_missing")],
        "min_date", "max_date",
        *[F.col(c).cast("long").alias(c) for c in ("n_outside", "n_dup_keys")],
        ((F.col("n_missing") == 0) & (F.col("n_outside") == 0) & (F.col("n_dup_keys") == 0))
        .alias("ok"))


def load_status_of(meta: DataFrame, raw: DataFrame, network: str = "CDEC",
                   years: tuple[int, int] = (2012, 2023)) -> DataFrame:
    units = station_fy_units(meta.where(F.col("network") == network), years) \
        .select("station_id", "fy")
    day = utc_date("obs_time")
    present = (raw.where(~_missing()).select("station_id", day.alias("day"))
               .withColumn("fy", water_year("day"))
               .where(in_fy_window("day", "fy"))
               .select("station_id", "fy").distinct())
    status = (units.join(present.withColumn("hit", F.lit(True)), ["station_id", "fy"], "left")
              .select(F.when(F.col("hit"), F.lit("success")).otherwise(F.lit("no_data"))
                      .alias("status")))
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("n_units"))


def late_arrivals_of(raw: DataFrame, meta: DataFrame) -> DataFrame:
    lag_s = F.col("loaded_at").cast("long") - F.col("obs_time").cast("long")
    rows = raw.select("station_id", water_year(utc_date("obs_time")).alias("fy"),
                      lag_s.alias("lag_s"))
    per_station = rows.groupBy("station_id", "fy").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("lag_s") > LATE_AFTER_DAYS * 86400)
        .alias("n_late"), F.max("lag_s").alias("max_lag_s"))
    nets = meta.select("station_id", "network")
    return (per_station.join(nets, "station_id", "left")
            .groupBy("fy", "network").agg(
                F.sum("n").cast("long").alias("n_rows"),
                F.sum("n_late").cast("long").alias("n_late"),
                F.floor(F.max("max_lag_s") / 86400).cast("long").alias("max_lag_days"))
            .select(F.col("fy").cast("int").alias("fy"), "network", "n_rows", "n_late",
                    "max_lag_days"))


def approx_quantiles_of(raw: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    r = clean_readings(raw).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    out = r.groupBy("station_id", "sensor_num").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    iqr = F.col("q")[2] - F.col("q")[0]
    return out.select("station_id", "sensor_num", "n", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
                      (F.col("q")[0] - 2.0 * iqr).alias("lo"),
                      (F.col("q")[2] + 2.0 * iqr).alias("hi"))


def approx_active_stations_of(raw: DataFrame, meta: DataFrame,
                              rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    rows = (raw.where(~_missing()).select("station_id", utc_date("obs_time").alias("day"))
            .join(meta.select("station_id", "network"), "station_id", "inner"))
    return rows.groupBy("network", "day").agg(
        F.approx_count_distinct("station_id", rsd).alias("n_stations"))


def weighted_means_by_state_of(meta: DataFrame, snow_raw: DataFrame) -> DataFrame:
    """Null-aware weighted means per state, weight = station elevation (positive only)."""
    st = meta.select("station_id", "state", number_from_text("elevation_ft").alias("w"))
    rows = (clean_snow_daily(snow_raw).join(st, "station_id", "inner")
            .where(F.col("w").isNotNull() & (F.col("w") > 0)))
    return weighted_mean(rows, ["state"], {"wteq_wmean": "wteq_daily",
                                           "snwd_wmean": "snwd_daily",
                                           "tavg_wmean": "tavg_daily"}, "w")


def iqr_outlier_filter_of(raw: DataFrame, lq: float = 0.25, uq: float = 0.75,
                          scale: float = 1.5) -> DataFrame:
    r = clean_readings(raw).select("station_id", "sensor_num", "obs_time", "value")
    return iqr_filter(r, ["station_id", "sensor_num"], "value", lq, uq, scale)


def sensor_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and water year: missing, out-of-window and duplicated raw readings."""
    return quality_report_of(Tables(spark, data_dir).sensor_obs)


def sensor_load_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year units by outcome (success / no_data)."""
    t = Tables(spark, data_dir)
    return load_status_of(t.station_meta, t.sensor_obs)


def stream_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per water year and network: rows, rows arriving over a day late, largest lag."""
    t = Tables(spark, data_dir)
    return late_arrivals_of(t.sensor_obs, t.station_meta)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 2 x IQR fences per station and sensor."""
    return approx_quantiles_of(Tables(spark, data_dir).sensor_obs)


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per network and day."""
    t = Tables(spark, data_dir)
    return approx_active_stations_of(t.sensor_obs, t.station_meta)


def weighted_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevation-weighted snow means per state, weights counted only where values exist."""
    t = Tables(spark, data_dir)
    return weighted_means_by_state_of(t.station_meta, t.snow_daily)


def iqr_outlier_filter(spark: SparkSession, data_dir: str, lq: float = 0.25,
                       uq: float = 0.75, scale: float = 1.5) -> DataFrame:
    """Clean readings inside their station-sensor interquartile fence."""
    return iqr_outlier_filter_of(Tables(spark, data_dir).sensor_obs, lq, uq, scale)
