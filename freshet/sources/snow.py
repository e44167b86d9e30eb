"""Wide daily snow-station files -> one typed row per station and day.

Files are laid out as ``FY<fy>/<a>_<b>_<c>.csv``; the station id is ``a:b:c`` and the
water year comes from the folder.  Columns missing from a station's files are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.session import new_work_path
from freshet.tables import Tables

READING_COLUMNS = ("wteq_daily", "snwd_daily", "prec_daily", "tmax_daily", "tmin_daily",
                   "tavg_daily")
SNOW_COLUMNS = ("station_id", "fy", "date", *READING_COLUMNS)

# Explicit schema of one station file: the header names of the daily element columns.
SNOW_FILE_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c.upper(), T.DoubleType()) for c in READING_COLUMNS])


def station_from_file(path_col: str = "station_file"):
    stem = F.regexp_extract(F.col(path_col), r"([^/]+?)(\.csv)?$", 1)
    return F.translate(stem, "_", ":")


def fy_from_file(path_col: str = "station_file"):
    return F.regexp_extract(F.col(path_col), r"FY(\d+)", 1).cast("int")


def clean_snow_daily(raw: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Typed rows, one per (station_id, date); exact repeats collapse first.

    ``stations`` (a ``station_id`` column) keeps only those stations, before the
    de-duplication shuffle."""
    present = set(raw.columns)
    values = [(F.nanvl(F.col(c).cast("double"), F.lit(None)) if c in present
               else F.lit(None).cast("double")).alias(c) for c in READING_COLUMNS]
    typed = raw.select(station_from_file().alias("station_id"), fy_from_file().alias("fy"),
                       F.col("date").cast("date").alias("date"), *values)
    if stations is not None:
        typed = typed.join(stations.select("station_id"), "station_id", "left_semi")
    return typed.dropDuplicates(["station_id", "date"]).select(*SNOW_COLUMNS)


def read_station_files(spark: SparkSession, root: str) -> DataFrame:
    """Scan ``root/FY*/*.csv`` into typed rows; ``station_file`` is the path relative to
    ``root``.

    Fields are matched to the fixed schema by header *name*, so a file lacking an element
    column yields nulls for it (a positional CSV read would misalign such files).  Each
    file holds one station-year of daily rows and is read whole, which also keeps the
    header with its data lines on any cluster."""
    files = spark.read.text(f"{root.rstrip('/')}/FY*/*.csv", wholetext=True)
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"(FY\d+/[^/]+)$", 1)
    lines = F.split(F.regexp_replace("value", r"\r", ""), "\n")
    per_file = files.select(rel.alias("station_file"), lines.alias("lines"))
    header = F.transform(F.split(F.get(F.col("lines"), 0), ","), lambda h: F.upper(F.trim(h)))
    rows = (per_file.select("station_file", header.alias("names"),
                            F.explode(F.slice("lines", 2, 1 << 30)).alias("line"))
            .where(F.trim("line") != ""))
    fields = F.map_from_arrays("names", F.split("line", ","))
    typed = [F.trim(F.try_element_at(fields, F.lit(f.name.upper()))).try_cast(f.dataType)
             .alias(f.name.lower())
             for f in SNOW_FILE_SCHEMA.fields]
    return rows.select("station_file", *typed)


def write_snow_daily(snow: DataFrame, table_path: str) -> None:
    snow.hint("rebalance", "fy").write.mode("overwrite").partitionBy("fy").parquet(table_path)


def ingest_snow_daily(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed daily snow readings with station id and water year from the file name,
    written partitioned by fy under ``out_path`` (default: a fresh folder in the shared
    folder) and returned as stored, read with the explicit schema."""
    snow = clean_snow_daily(Tables(spark, data_dir).snow_daily)
    path = out_path or new_work_path(spark, "snow-daily")
    write_snow_daily(snow, path)
    return spark.read.schema(snow.schema).parquet(path).select(*SNOW_COLUMNS)
