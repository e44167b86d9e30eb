"""Station maps as per-site images (image-shaped model inputs).

Stations near a site are placed on a ``size`` x ``size`` pixel grid centred on the site in
Conus Albers metres (see ``pixel_coordinates``), then rendered by bilinear splatting of a
station value or as soft-edged discs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.numeric import number_from_text
from freshet.operators.raster import bilinear_splat, soft_discs
from freshet.plans.stations import pixel_coordinates_of
from freshet.sources.snow import clean_snow_daily
from freshet.tables import Tables

IMAGE_KM, IMAGE_SIZE = 200.0, 64
DISC_RADIUS_PX, DISC_MARGIN_PX = 3.0, 1.0


def splat_image_of(sites: DataFrame, meta: DataFrame, station_values: DataFrame,
                   area_km: float = IMAGE_KM, size: int = IMAGE_SIZE) -> DataFrame:
    """(site_id, y, x, value): station values splatted onto each site's image."""
    pts = pixel_coordinates_of(sites, meta, area_km, size).join(station_values, "station_id")
    return bilinear_splat(pts.where(F.col("value").isNotNull()), ["site_id"], size)


def disc_image_of(sites: DataFrame, meta: DataFrame, station_values: DataFrame,
                  area_km: float = IMAGE_KM, size: int = IMAGE_SIZE,
                  radius: float = DISC_RADIUS_PX, margin: float = DISC_MARGIN_PX) -> DataFrame:
    pts = pixel_coordinates_of(sites, meta, area_km, size).join(station_values, "station_id")
    return soft_discs(pts.where(F.col("value").isNotNull()), ["site_id"], size, radius, margin)


def bilinear_splat_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's image of mean snow water equivalent of the stations around it."""
    t = Tables(spark, data_dir)
    means = (clean_snow_daily(t.snow_daily).groupBy("station_id")
             .agg(F.avg("wteq_daily").alias("value")))
    return splat_image_of(t.river_sites, t.station_meta, means)


def soft_disc_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's image of station discs valued by elevation in hundreds of feet."""
    t = Tables(spark, data_dir)
    elev = t.station_meta.select("station_id",
                                 (number_from_text("elevation_ft") / 100.0).alias("value"))
    return disc_image_of(t.river_sites, t.station_meta, elev)
