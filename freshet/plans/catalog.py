"""Site and station catalogs and their geometric relations.

* climate divisions near each site (centre within a distance) and overlapping each basin;
* stations inside a basin or within a buffer of it;
* planar coordinates in the two conic projections used by the spatial features;
* station x water-year units a station should cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import fy_end, fy_start, utc_date, water_year
from freshet.functions.geo import albers_xy, lambert_xy
from freshet.operators.spatial import (buffer_margin_deg, distance_to_ring, pairs_within_km,
                                       point_inside_or_on, polygon_pairs_sharing_point,
                                       project_ring, with_bbox_cells)
from freshet.plans.shared import once
from freshet.plans.spine import domain_sites
from freshet.sources.bulletins import parse_division_lines
from freshet.sources.snow import fy_from_file, station_from_file
from freshet.sources.stations import station_catalog_of
from freshet.session import new_work_path
from freshet.tables import Tables

DIVISION_RADIUS_KM = 300.0
BASIN_BUFFER_M = 64373.8
FY_RANGE = (2012, 2023)
CATALOG_COLUMNS = ("site_id", "usgs_id", "source", "latitude", "longitude", "elevation_ft",
                   "season_start_month", "season_end_month", "basins_area", "cd",
                   "cd_original")


def division_centres(lines: DataFrame) -> DataFrame:
    return parse_division_lines(lines).select(
        "division", F.col("latitude").alias("div_lat"), F.col("longitude").alias("div_lon"))


def divisions_near_sites(sites: DataFrame, centres: DataFrame,
                         max_km: float = DIVISION_RADIUS_KM) -> DataFrame:
    """(site_id, cd array<int> ascending, empty when none) for every site given."""
    pairs = pairs_within_km(sites.select("site_id", "latitude", "longitude"), centres, max_km,
                            right_lat="div_lat", right_lon="div_lon", inclusive=True)
    lists = pairs.groupBy("site_id").agg(F.array_sort(F.collect_set("division")).alias("cd"))
    return (sites.select("site_id").join(lists, "site_id", "left")
            .select("site_id", F.coalesce("cd", F.array().cast("array<int>")).alias("cd")))


def basin_division_pairs(sites: DataFrame, divisions: DataFrame) -> DataFrame:
    """(site_id, division) where basin outline and division outline share a point."""
    return polygon_pairs_sharing_point(
        sites.select("site_id", "basin_outline"), "basin_outline",
        divisions.select("division", "outline"), "outline", ["site_id", "division"])


def site_catalog_of(sites: DataFrame, lines: DataFrame, divisions: DataFrame,
                    max_km: float = DIVISION_RADIUS_KM) -> DataFrame:
    kept = domain_sites(sites)
    near = divisions_near_sites(kept, division_centres(lines), max_km)
    overlap = (basin_division_pairs(kept, divisions).groupBy("site_id")
               .agg(F.array_sort(F.collect_set("division")).alias("cd_original")))
    return (kept.join(near, "site_id", "left").join(overlap, "site_id", "left")
            .select("site_id", "usgs_id", "source", "latitude", "longitude", "elevation_ft",
                    "season_start_month", "season_end_month",
                    F.col("basin_area_km2").alias("basins_area"), "cd",
                    F.coalesce("cd_original", F.array().cast("array<int>")).alias("cd_original")))


def write_site_catalog(catalog: DataFrame, path: str) -> None:
    """Persist the catalog once; feature jobs read it back instead of redoing geometry."""
    catalog.write.mode("overwrite").parquet(path)


def station_points(meta: DataFrame) -> DataFrame:
    return station_catalog_of(meta).select(
        "station_id", "network", F.col("latitude").alias("station_lat"),
        F.col("longitude").alias("station_lon"),
        F.col("elevation_ft").alias("station_elev"))


def station_basin_links_of(sites: DataFrame, meta: DataFrame,
                           buffer_m: float = BASIN_BUFFER_M) -> DataFrame:
    """(site_id, station_id, in_basin): inside-or-on the outline, else within ``buffer_m``
    of it in the Lambert conformal conic plane.  Sites meet stations on 1-degree cells of
    their buffered bounding box."""
    dlat, dlon = buffer_margin_deg(buffer_m / 1000.0)
    cell = 1.0
    # the outline is projected once per site, before its rows fan out to cells and pairs
    outlines = sites.select("site_id", "basin_outline").withColumn(
        "_ring_xy", project_ring(F.col("basin_outline")))
    sc = with_bbox_cells(outlines, "basin_outline", cell, dlat, dlon) \
        .select("site_id", "basin_outline", "_ring_xy", "_clat", "_clon")
    st = station_points(meta).select(
        "station_id", "station_lat", "station_lon",
        F.floor(F.col("station_lat") / cell).cast("long").alias("_clat"),
        F.floor(F.col("station_lon") / cell).cast("long").alias("_clon"))
    cand = sc.join(st, ["_clat", "_clon"], "inner")
    ring = F.col("basin_outline")
    inside = point_inside_or_on(ring, F.col("station_lon"), F.col("station_lat"))
    sx, sy = lambert_xy(F.col("station_lat"), F.col("station_lon"))
    near = distance_to_ring(F.col("_ring_xy"), sx, sy) <= buffer_m
    return (cand.withColumn("in_basin", inside)
            .where(F.col("in_basin") | near)
            .groupBy("site_id", "station_id").agg(F.max("in_basin").alias("in_basin")))


def projected_coordinates_of(sites: DataFrame, meta: DataFrame) -> DataFrame:
    def proj(df, kind, id_col):
        xa, ya = albers_xy("latitude", "longitude")
        xl, yl = lambert_xy("latitude", "longitude")
        return df.select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"),
                         xa.alias("x_albers"), ya.alias("y_albers"),
                         xl.alias("x_lcc"), yl.alias("y_lcc"))
    return proj(sites, "site", "site_id").unionByName(proj(meta, "station", "station_id"))


def station_fy_units(meta: DataFrame, years: tuple[int, int] = FY_RANGE) -> DataFrame:
    """(station_id, fy, fy_start, fy_end) for years whose window the station overlaps."""
    fy = F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("fy")
    return (meta.select("station_id", "begin_date", "end_date", fy)
            .where((F.col("begin_date") <= fy_end("fy")) & (F.col("end_date") > fy_start("fy")))
            .select("station_id", F.col("fy").cast("int").alias("fy"),
                    fy_start("fy").alias("fy_start"), fy_end("fy").alias("fy_end")))


def stored_units(snow_raw: DataFrame, sensor_raw: DataFrame) -> DataFrame:
    """(station_id, fy) with any reading row stored, whatever its value."""
    snow = snow_raw.select(station_from_file().alias("station_id"), fy_from_file().alias("fy"))
    sensors = sensor_raw.select("station_id", water_year(utc_date("obs_time")).alias("fy"))
    return snow.distinct().unionByName(sensors.distinct())


def pending_station_downloads(spark: SparkSession, data_dir: str, years: tuple[int, int] = FY_RANGE,
                              skip_existing: bool = True, out_path: str | None = None) -> DataFrame:
    """Station-years still to fetch: stations in or near a site's basin, active in that water year,
    without any data stored (or with ``skip_existing`` off, all of them).

    The links between sites and stations are written once under ``out_path`` (default: a fresh folder in
    the shared folder), since downloads are later filed by site."""
    t = Tables(spark, data_dir)
    links = station_basin_links_of(t.river_sites, t.station_meta)
    path = out_path or new_work_path(spark, "station-links")
    links.write.parquet(path)
    linked = spark.read.schema(links.schema).parquet(path).select("station_id").distinct()
    units = station_fy_units(t.station_meta, years).join(linked, "station_id", "left_semi")
    if skip_existing:
        units = units.join(stored_units(t.snow_daily, t.sensor_obs), ["station_id", "fy"], "left_anti")
    return (units.join(t.station_meta.select("station_id", "network"), "station_id")
            .select("station_id", "network", "fy", "fy_start", "fy_end"))


def build_site_catalog(spark: SparkSession, data_dir: str,
                       out_path: str | None = None) -> DataFrame:
    """Domain sites with nearby climate divisions and divisions overlapping the basin,
    persisted under ``out_path`` (default: a fresh folder in the shared folder) and
    returned as stored, so feature jobs reuse it instead of redoing the geometry."""
    t = Tables(spark, data_dir)
    catalog = site_catalog_of(t.river_sites, t.bulletin_lines, t.climate_divisions)
    path = out_path or new_work_path(spark, "site-catalog")
    write_site_catalog(catalog, path)
    return spark.read.schema(catalog.schema).parquet(path)


def shared_site_catalog(t: Tables) -> DataFrame:
    """The stored site catalog, written once per session and state of its inputs and then reused by
    every job that needs it."""
    return once(t, "site catalog", ("river_sites", "bulletin_lines", "climate_divisions"),
                lambda tables: build_site_catalog(tables.spark, tables.data_dir))


def site_division_assignment(spark: SparkSession, data_dir: str,
                             max_km: float = DIVISION_RADIUS_KM) -> DataFrame:
    """Divisions whose centre is within ``max_km`` of each site, as a sorted list."""
    t = Tables(spark, data_dir)
    near = divisions_near_sites(t.river_sites, division_centres(t.bulletin_lines), max_km)
    return near.withColumn("n_cd", F.size("cd"))


def basin_division_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site basins and climate divisions whose outlines overlap or touch."""
    t = Tables(spark, data_dir)
    return basin_division_pairs(t.river_sites, t.climate_divisions)


def station_basin_links(spark: SparkSession, data_dir: str,
                        buffer_m: float = BASIN_BUFFER_M) -> DataFrame:
    """Stations inside a site's basin or within the buffer of it."""
    t = Tables(spark, data_dir)
    return station_basin_links_of(t.river_sites, t.station_meta, buffer_m)


def projected_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites and stations in Conus Albers and USA Lambert conformal conic metres."""
    t = Tables(spark, data_dir)
    return projected_coordinates_of(t.river_sites, t.station_meta)


def station_fy_availability(spark: SparkSession, data_dir: str,
                            years: tuple[int, int] = FY_RANGE) -> DataFrame:
    """Station x water-year units whose active period overlaps the year's window."""
    return station_fy_units(Tables(spark, data_dir).station_meta, years)
