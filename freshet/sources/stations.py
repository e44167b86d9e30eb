"""Station catalog typing: numeric elevation, trimmed names, active flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.numeric import number_from_text
from freshet.tables import Tables

# A station counts as active when its record extends past the last forecast data day.
ACTIVE_AFTER = dt.date(2023, 7, 21)
STATION_COLUMNS = ("station_id", "network", "station_name", "latitude", "longitude",
                   "elevation_ft", "begin_date", "end_date", "active")


def station_catalog_of(meta: DataFrame) -> DataFrame:
    return meta.select(
        "station_id", "network", F.trim("station_name").alias("station_name"),
        "latitude", "longitude", number_from_text("elevation_ft").alias("elevation_ft"),
        "begin_date", "end_date",
        (F.col("end_date") > F.lit(ACTIVE_AFTER)).alias("active"))


def ingest_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station catalog."""
    return station_catalog_of(Tables(spark, data_dir).station_meta)
