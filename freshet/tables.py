"""Access to the raw input tables, one Parquet dataset per table name in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "river_sites", "monthly_flow", "seasonal_volume", "station_meta", "snow_daily",
    "sensor_obs", "daily_discharge", "grid_values", "forecast_requests", "bulletin_lines",
    "climate_divisions", "outlook_rows", "submitted_forecasts",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).monthly_flow`` is the scan of that table.

    Each table is opened once per accessor (file listing and footer reads happen on first
    use); DataFrames are immutable, so every job that shares the accessor shares the scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        df = load(self.spark, self.data_dir, name)
        setattr(self, name, df)
        return df
