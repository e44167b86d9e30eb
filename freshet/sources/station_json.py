"""Nested station documents -> wide daily reading columns.

A document holds one station's element series: ``data`` is a list of
``{stationElement: {elementCode, durationName}, values: [{date, value}, ...]}``.  Parsing
is ``from_json`` with a fixed schema, two explodes and one conditional aggregate per
element code, so documents of any size spread over tasks by (station, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Element codes of the daily station series and their output columns.
ELEMENTS = {"WTEQ": "wteq_daily", "SNWD": "snwd_daily", "PREC": "prec_daily",
            "TMAX": "tmax_daily", "TMIN": "tmin_daily", "TAVG": "tavg_daily"}
DOC_SCHEMA = T.StructType([
    T.StructField("stationTriplet", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("stationElement", T.StructType([
            T.StructField("elementCode", T.StringType()),
            T.StructField("durationName", T.StringType())])),
        T.StructField("values", T.ArrayType(T.StructType([
            T.StructField("date", T.StringType()),
            T.StructField("value", T.DoubleType())]))),
    ]))),
])


def flatten_station_documents(docs: DataFrame, doc_col: str = "doc",
                              duration: str = "DAILY") -> DataFrame:
    """(station_id, date, <element>_daily...) from JSON documents in ``doc_col``."""
    parsed = docs.select(F.from_json(doc_col, DOC_SCHEMA).alias("d"))
    series = (parsed.select(F.col("d.stationTriplet").alias("station_id"),
                            F.explode("d.data").alias("s"))
              .where(F.col("s.stationElement.durationName") == duration))
    points = series.select("station_id", F.col("s.stationElement.elementCode").alias("code"),
                           F.explode("s.values").alias("p"))
    points = points.select("station_id", "code", F.to_date("p.date").alias("date"),
                           F.col("p.value").alias("value"))
    return points.groupBy("station_id", "date").agg(
        *[F.max(F.when(F.col("code") == c, F.col("value"))).alias(o) for c, o in ELEMENTS.items()])
