"""Sensor readings published as JSON records -> the clean reading table.

Each record is one JSON object in text form.  Records that cannot be read as a whole are set aside
with their full text, so that they can be mended and loaded again; nothing is taken from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.session import new_work_path
from freshet.sources.sensors import clean_readings, stored_readings

# Keys of a record and the column each of them fills.
RECORD_KEYS = {"stationId": "station_id", "SENSOR_NUM": "sensor_num", "sensorType": "sensor_type",
               "durCode": "dur_code", "date": "obs_time", "value": "value", "dataFlag": "data_flag",
               "loadedAt": "loaded_at"}
UNREAD = "_unread"
RECORD_SCHEMA = ("stationId string, SENSOR_NUM int, sensorType string, durCode string, date timestamp, "
                 f"value double, dataFlag string, loadedAt timestamp, {UNREAD} string")
NEEDED = ("stationId", "SENSOR_NUM", "date")
# Times are written to the microsecond with their offset from UTC.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parsed_records(records: DataFrame, text_col: str = "record") -> DataFrame:
    """The records' columns beside their ``record`` text and whether they are ``readable``.

    A record is unreadable if it is no complete JSON object, a value has the wrong type, or it lacks a
    part of the reading's key."""
    parsed = F.from_json(F.col(text_col), RECORD_SCHEMA,
                         {"columnNameOfCorruptRecord": UNREAD, "timestampFormat": TIME_FORMAT})
    rows = records.select(F.col(text_col).alias("record"), parsed.alias("r"))
    readable = F.col("r").isNotNull() & F.col(f"r.{UNREAD}").isNull()
    for key in NEEDED:
        readable = readable & F.col(f"r.{key}").isNotNull()
    return rows.select("record", readable.alias("readable"),
                       *[F.col(f"r.{key}").alias(column) for key, column in RECORD_KEYS.items()])


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``record`` per line of the text files in ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "record")


def load_sensor_records(records: DataFrame, out_path: str | None = None) -> DataFrame:
    """Load JSON records into the clean reading table and return it as stored.

    Below ``out_path`` (default: a fresh folder in the shared folder) lie the table itself, the
    ``unreadable`` records, and the ``report`` with the numbers of records ``read`` and ``set_aside``."""
    spark = records.sparkSession
    base = out_path or new_work_path(spark, "sensor-records")
    parsed_path = os.path.join(base, "parsed")
    parsed = parsed_records(records)
    parsed.withColumn("record", F.when(~F.col("readable"), F.col("record"))) \
        .write.partitionBy("readable").parquet(parsed_path)
    stored = spark.read.schema(parsed.schema).parquet(parsed_path)
    stored.where("NOT readable").select("record").write.parquet(os.path.join(base, "unreadable"))
    stored.agg(F.count_if("readable").alias("read"), F.count_if(~F.col("readable")).alias("set_aside")) \
        .write.json(os.path.join(base, "report"))
    return stored_readings(clean_readings(stored.where("readable")), base)
