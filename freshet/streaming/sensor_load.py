"""Continuous load of arriving sensor readings into the clean reading table.

Raw rows land as Parquet files in a folder; a file-source stream reads them in arrival
order (``maxFilesPerTrigger`` bounds a micro-batch) with a checkpoint, so a stopped load
resumes exactly after the last committed batch and never re-reads a committed file.

Each micro-batch is upserted with ``foreachBatch``:

1. the batch is reduced to the newest arrival per (station_id, sensor_num, obs_time);
2. only the months that the batch touches are read from the table (a filter on the
   partition column prunes the scan) and merged with it, keeping the newest ``loaded_at``
   per key (ties: largest value, null lowest);
3. the merged partitions are checkpointed to the shared folder, cutting the lineage to
   the files about to be replaced, and written back with dynamic partition overwrite;
4. the daily means of the same partitions are recomputed from the merged readings and
   overwritten the same way.

Both tables are partitioned by the month of the readings.  What arrives together was mostly
read in the same few days, but at every station, so folders by station would all be
rewritten by each batch, in many tiny files.

Every step is a pure function of (table state, batch), so a batch replayed after a
failure produces the same partitions: no reading is lost or counted twice, and late
revisions replace earlier readings of their key however late they arrive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.dates import utc_date
from freshet.session import ensure_checkpoint_dir
from freshet.sources.sensors import KEY, READING_COLUMNS, clean_value, with_water_year

RAW_SENSOR_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("sensor_num", T.IntegerType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("dur_code", T.StringType()),
    T.StructField("obs_time", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("data_flag", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
MONTH = "month"              # year * 100 + month of the reading's UTC date, 0 without a time
STORED = ["station_id", "sensor_num", "sensor_type", "obs_time", "value", "loaded_at"]
DAILY_COLUMNS = ("station_id", "sensor_num", "day", "mean_value", "n")
# Schemas of the stored tables, so that reading them never guesses a type.
TABLE_SCHEMA = ("station_id string, sensor_num int, sensor_type string, obs_time timestamp, value double, "
                f"loaded_at timestamp, fy int, in_window boolean, {MONTH} int")
DAILY_SCHEMA = f"station_id string, sensor_num int, day date, mean_value double, n long, {MONTH} int"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(TABLE_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def _newest(rows: DataFrame) -> DataFrame:
    """Newest arrival per key over rows in the stored shape (value already cleaned)."""
    best = F.max(F.struct("loaded_at", "value", "sensor_type")).alias("w")
    return rows.groupBy(*KEY).agg(best).select(
        *KEY, F.col("w.sensor_type").alias("sensor_type"), F.col("w.value").alias("value"),
        F.col("w.loaded_at").alias("loaded_at"))


def month_of(day: Column) -> Column:
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    """Replace the months in ``df``; each is gathered into few files, and split where it is large."""
    (df.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(path))


def daily_means(readings: DataFrame) -> DataFrame:
    """(station_id, sensor_num, day, mean_value, n, month) for every day with a reading.

    Days whose readings are all missing have a null mean and ``n`` 0.  They are stored too, so
    that a revision to missing replaces the mean of its day, and left out when the table is read.
    """
    r = readings.withColumn("day", utc_date("obs_time"))
    return (r.groupBy("station_id", "sensor_num", "day")
            .agg(F.avg("value").alias("mean_value"), F.count("value").alias("n"))
            .withColumn(MONTH, month_of(F.col("day"))))


def upsert_batch(batch: DataFrame, table_path: str, daily_path: str) -> None:
    spark = batch.sparkSession
    incoming = batch.select("station_id", F.col("sensor_num").cast("int").alias("sensor_num"),
                            "sensor_type", "obs_time", clean_value().alias("value"),
                            "loaded_at")
    month = month_of(utc_date("obs_time"))
    # a calendar set, which as literals prunes the folders read
    touched = [r[0] for r in incoming.select(month).distinct().collect()]
    current = _read_or_none(spark, table_path)
    rows = _newest(incoming).select(*STORED)
    if current is not None:
        rows = rows.unionByName(current.where(F.col(MONTH).isin(touched)).select(*STORED))
    ensure_checkpoint_dir(spark)
    merged = with_water_year(_newest(rows)).withColumn(MONTH, month).checkpoint(eager=True)
    _overwrite_partitions(merged.select(*STORED, "fy", "in_window", MONTH), table_path)
    _overwrite_partitions(daily_means(merged), daily_path)


def start_sensor_load(spark: SparkSession, landing_dir: str, table_path: str, daily_path: str,
                      checkpoint_path: str, max_files_per_trigger: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the load; with ``available_now`` it processes what has landed and stops."""
    stream = (spark.readStream.schema(RAW_SENSOR_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, _epoch: upsert_batch(df, table_path, daily_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean reading table in its published column order."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*READING_COLUMNS)


def read_daily_means(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(daily_path).where("n > 0").select(*DAILY_COLUMNS)
