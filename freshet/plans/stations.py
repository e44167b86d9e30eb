"""Station-network features: nearest eligible stations and inverse-distance weighted means.

Plan shape shared by the feature jobs:

1. site x station candidate pairs from a cell equi-join (``pairs_within_km``) with the
   elevation rule, ranked per site (static: independent of issue dates);
2. distinct (station, issue date) pairs needed by the requests, each expanded to the days
   of its look-back window, equi-joined with the readings on (station_id, date) -- the
   range join becomes a hash join, and a station's work is spread over its days;
3. per (station, issue date) window means, computed once and shared by every site that
   chose the station;
4. per request, the inverse-distance weighted mean (a station at distance 0 takes over).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.dates import utc_date
from freshet.functions.geo import albers_ground_km, albers_xy
from freshet.operators.asof import asof_join, newest_per_period
from freshet.operators.lastrows import last_rows_features
from freshet.operators.spatial import nearest_k, pairs_within_km, point_inside_or_on
from freshet.plans.catalog import station_points
from freshet.plans.spine import distinct_requests
from freshet.sources.sensors import clean_readings
from freshet.sources.snow import READING_COLUMNS, clean_snow_daily
from freshet.session import ensure_checkpoint_dir
from freshet.tables import Tables

SNOW_LOOKBACK_DAYS, SNOW_MAX_KM, SNOW_TOP_K = 15, 200.0, 10
SENSOR_LOOKBACK_DAYS, SENSOR_MAX_KM, SENSOR_TOP_K = 30, 150.0, 10
SENSOR_QUORUM = 0.9          # share of look-back days a sensor must report
SENSOR_IQR_SCALE = 2.0
SNOW_FEATURES = {c: c.replace("_daily", "_mean") for c in READING_COLUMNS}
# Course of the readings of one station over its look-back window, by variable.
_COURSE = {"last": ("last",), "roll_max": ("max", SNOW_LOOKBACK_DAYS), "roll_mean": ("mean", SNOW_LOOKBACK_DAYS),
           "roll_std": ("std", SNOW_LOOKBACK_DAYS), "autocorr": ("autocorr", 1)}
SNOW_SERIES = {
    "wteq": _COURSE, "snwd": {"last": ("last",)}, "prec": _COURSE, "tmax": {"last": ("last",)},
    "tmin": {"last": ("last",)},
    "tavg": {"last": ("last",), "roll_max": ("max", SNOW_LOOKBACK_DAYS), "roll_min": ("min", SNOW_LOOKBACK_DAYS),
             "ewm_mean": ("ewm_alpha", 0.125)}}
SNOW_SERIES_COLUMNS = [f"{v}_last" for v in SNOW_SERIES] + [
    f"{v}_{name}" for v, registry in SNOW_SERIES.items() for name in registry if name != "last"]


def site_points(sites: DataFrame) -> DataFrame:
    return sites.select("site_id", "latitude", "longitude",
                        F.col("elevation_ft").cast("double").alias("site_elev"))


def eligible_pairs(sites: DataFrame, meta: DataFrame, network: str, max_km: float,
                   inclusive: bool) -> DataFrame:
    """(site_id, station_id, distance_km) for stations of ``network`` not lower than the
    site (null elevations never qualify) within ``max_km``."""
    st = station_points(meta).where(F.col("network") == network)
    pairs = pairs_within_km(site_points(sites), st, max_km, inclusive=inclusive)
    return (pairs.where(F.col("station_elev") >= F.col("site_elev"))
            .select("site_id", "station_id", "distance_km", "station_lat", "station_lon"))


def nearest_stations_of(sites: DataFrame, meta: DataFrame, k: int = SNOW_TOP_K,
                        max_km: float = SNOW_MAX_KM, network: str = "SNTL") -> DataFrame:
    pairs = eligible_pairs(sites, meta, network, max_km, inclusive=False)
    return nearest_k(pairs, ["site_id"], k, [F.col("distance_km"), F.col("station_id")]) \
        .select("site_id", "station_id", "distance_km", F.col("rank").cast("int").alias("rank"))


def window_days(pairs: DataFrame, issue_col: str, days: int) -> DataFrame:
    """Each (station, issue date) row expanded to the days issue-days .. issue-1."""
    return pairs.withColumn("date", F.explode(F.sequence(
        F.date_sub(F.col(issue_col), days), F.date_sub(F.col(issue_col), 1))))


def idw(value: Column, distance: Column) -> Column:
    """Aggregate: mean of the values at distance 0 if any, else sum(v/d)/sum(1/d), both
    over non-null values."""
    at_zero = F.avg(F.when(distance == 0, value))
    w = F.when(value.isNotNull() & (distance > 0), 1.0 / distance)
    weighted = F.try_divide(F.sum(w * value), F.sum(w))
    return F.coalesce(at_zero, weighted)


def snow_window_rows(req_station: DataFrame, snow: DataFrame,
                     days: int = SNOW_LOOKBACK_DAYS) -> DataFrame:
    """The reading rows of each (station_id, issue_date) in its look-back days."""
    keys = req_station.select("station_id", "issue_date").distinct()
    return window_days(keys, "issue_date", days).join(
        snow.select("station_id", "date", *READING_COLUMNS), ["station_id", "date"], "inner")


def snow_window_means(req_station: DataFrame, snow: DataFrame,
                      days: int = SNOW_LOOKBACK_DAYS) -> DataFrame:
    """Per (station_id, issue_date): mean of each reading column over the look-back days
    and the number of reading rows."""
    return snow_window_rows(req_station, snow, days).groupBy("station_id", "issue_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(c).alias(c) for c in READING_COLUMNS])


def snow_features_of(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                     snow_raw: DataFrame, by_basin: bool = False) -> DataFrame:
    reqs = distinct_requests(requests).select("site_id", "issue_date")
    chosen = nearest_stations_of(sites, meta, SNOW_TOP_K, SNOW_MAX_KM, "SNTL")
    group_cols = []
    if by_basin:
        pts = station_points(meta).select("station_id", "station_lat", "station_lon")
        outline = sites.select("site_id", "basin_outline")
        chosen = (chosen.join(pts, "station_id").join(outline, "site_id")
                  .withColumn("station_group", F.when(
                      point_inside_or_on(F.col("basin_outline"), F.col("station_lon"),
                                         F.col("station_lat")), F.lit("in_basin"))
                      .otherwise(F.lit("out_basin")))
                  .drop("basin_outline", "station_lat", "station_lon"))
        group_cols = ["station_group"]
    req_st = reqs.join(chosen, "site_id", "inner")
    # only stations some site chose are read past the scan: the semi-join sits before
    # the de-duplication shuffle (the chosen set is catalog-sized)
    used = chosen.select("station_id").distinct()
    means = snow_window_means(req_st, clean_snow_daily(snow_raw, used))
    feats = (req_st.join(means, ["station_id", "issue_date"], "inner")
             .groupBy("site_id", "issue_date", *group_cols).agg(
                 *[idw(F.col(c), F.col("distance_km")).alias(o)
                   for c, o in SNOW_FEATURES.items()],
                 F.count_distinct(F.when(F.col("n_rows") > 0, F.col("station_id")))
                 .alias("n_stations")))
    if by_basin:
        groups = req_st.select("site_id", "issue_date", "station_group").distinct()
        out = groups.join(feats, ["site_id", "issue_date", "station_group"], "left")
        cols = ["site_id", "issue_date", "station_group"]
    else:
        out = reqs.join(feats, ["site_id", "issue_date"], "left")
        cols = ["site_id", "issue_date"]
    return out.select(*cols, *SNOW_FEATURES.values(),
                      F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"))


def requests_with_snow_stations(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                                snow_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests with their chosen stations, clean readings of these stations)."""
    chosen = nearest_stations_of(sites, meta, SNOW_TOP_K, SNOW_MAX_KM, "SNTL")
    reqs = distinct_requests(requests).select("site_id", "issue_date")
    return (reqs.join(chosen, "site_id", "inner"),
            clean_snow_daily(snow_raw, chosen.select("station_id").distinct()))


def snow_series_of(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                   snow_raw: DataFrame) -> DataFrame:
    """Course of the readings before each issue date: summaries of each station's window rows,
    computed once per (station, issue date), then weighted by distance per request."""
    req_st, snow = requests_with_snow_stations(requests, sites, meta, snow_raw)
    per_station = last_rows_features(
        snow_window_rows(req_st, snow), ["station_id", "issue_date"], [F.col("date").desc()],
        {v: f"{v}_daily" for v in SNOW_SERIES}, registries=SNOW_SERIES, max_rows=SNOW_LOOKBACK_DAYS)
    per_site = (req_st.join(per_station, ["station_id", "issue_date"], "inner")
                .groupBy("site_id", "issue_date")
                .agg(*[idw(F.col(c), F.col("distance_km")).alias(c) for c in SNOW_SERIES_COLUMNS]))
    return (distinct_requests(requests).select("site_id", "issue_date")
            .join(per_site, ["site_id", "issue_date"], "left")
            .select("site_id", "issue_date", *SNOW_SERIES_COLUMNS))


def station_dates(stations: DataFrame, requests: DataFrame) -> DataFrame:
    """Each station with each issue date.  Dates are a calendar set, so this stays far below the number of
    requests times the stations near them."""
    return stations.select("station_id").distinct().crossJoin(
        F.broadcast(requests.select("issue_date").distinct()))


def nearest_reporting(reqs: DataFrame, cand: DataFrame, reports: DataFrame, k: int,
                      ties: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """The first ``k`` rows of ``reports`` (station_id, issue_date, ...) per request by distance.

    Nearly always the ``2 * k`` nearest stations of a site hold them all.  Only requests they leave short
    are joined with every candidate, so rows do not grow with the density of the network."""
    order, request = [F.col("distance_km"), *map(F.col, ties)], ["site_id", "issue_date"]
    ensure_checkpoint_dir(reqs.sparkSession)
    reports = reports.checkpoint()       # used three times

    def first_k(some: DataFrame, stations: DataFrame) -> DataFrame:
        return nearest_k(some.join(stations, "site_id").join(reports, ["station_id", "issue_date"]), request, k, order)

    ranked = nearest_k(cand, ["site_id"], 2 * k + 1, [F.col("distance_km"), F.col("station_id")], "_place")
    near = first_k(reqs, ranked.where(F.col("_place") <= 2 * k).drop("_place")).checkpoint()
    crowded = ranked.where(F.col("_place") > 2 * k).select("site_id")
    short = (reqs.join(crowded, "site_id", "left_semi")
             .join(F.broadcast(reports.select("issue_date").distinct()), "issue_date", "left_semi")
             .join(near.where(F.col("rank") == k).select(*request), request, "left_anti"))
    return near.join(short, request, "left_anti").unionByName(first_k(short, cand))


def snow_features_by_pair_of(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                             snow_raw: DataFrame, k: int = SNOW_TOP_K,
                             max_km: float = SNOW_MAX_KM) -> DataFrame:
    """Snow means where the ``k`` nearest are counted over pairs of station and variable.

    A station with readings makes one pair at least, so the first ``k`` pairs lie within the ``k``
    nearest stations that have any; only those are unfolded into pairs."""
    reqs = distinct_requests(requests).select("site_id", "issue_date")
    cand = eligible_pairs(sites, meta, "SNTL", max_km, inclusive=False) \
        .select("site_id", "station_id", "distance_km")
    means = snow_window_means(station_dates(cand, reqs),
                              clean_snow_daily(snow_raw, cand.select("station_id").distinct()))
    reporting = means.where(F.coalesce(*READING_COLUMNS).isNotNull())
    near = nearest_reporting(reqs, cand, reporting, k)
    variables = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("m")) for c in READING_COLUMNS])
    pairs = (near.select("site_id", "issue_date", "station_id", "distance_km", F.explode(variables).alias("p"))
             .select("site_id", "issue_date", "station_id", "distance_km", "p.variable", "p.m")
             .where(F.col("m").isNotNull()))
    used = nearest_k(pairs, ["site_id", "issue_date"], k,
                     [F.col("distance_km"), F.col("station_id"), F.col("variable")])
    feats = used.groupBy("site_id", "issue_date").agg(
        *[idw(F.when(F.col("variable") == c, F.col("m")), F.col("distance_km")).alias(o)
          for c, o in SNOW_FEATURES.items()],
        F.count_distinct("station_id").alias("n_stations"))
    return (reqs.join(feats, ["site_id", "issue_date"], "left")
            .select("site_id", "issue_date", *SNOW_FEATURES.values(),
                    F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations")))


def reading_days(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", utc_date("obs_time"))


def sensor_pairs_used(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                      sensor_raw: DataFrame, days: int = SENSOR_LOOKBACK_DAYS,
                      max_km: float = SENSOR_MAX_KM, k: int = SENSOR_TOP_K,
                      quorum: float = SENSOR_QUORUM, scale: float = SENSOR_IQR_SCALE) -> DataFrame:
    """The station and sensor pairs behind each request's sensor features, with the fenced mean
    ``m`` of their look-back days and their distance.

    Readings are first reduced to equal values per day, and then per window, with their count.
    Quartiles, fence and mean are taken over these counted values, so the readings of a station that
    reports every few seconds are never gathered in one task.  Days find their windows in a calendar,
    which is the same for all stations."""
    reqs = distinct_requests(requests).select("site_id", "issue_date")
    cand = eligible_pairs(sites, meta, "CDEC", max_km, inclusive=True) \
        .select("site_id", "station_id", "distance_km")
    calendar = window_days(reqs.select("issue_date").distinct(), "issue_date", days)
    # readings of candidate stations only, before the newest-arrival shuffle; every
    # repeat of a reading key has the same station, so the choice per key is unchanged
    used = cand.select("station_id").distinct()
    raw = sensor_raw.join(F.broadcast(used), "station_id", "left_semi")
    daily = (reading_days(clean_readings(raw)).where(F.col("value").isNotNull())
             .groupBy("station_id", "sensor_num", "date", "value")
             .agg(F.count(F.lit(1)).alias("n"), F.max("sensor_type").alias("sensor_type")))
    pair = ["station_id", "sensor_num", "issue_date"]
    counted = (daily.join(F.broadcast(calendar), "date", "inner")
               .groupBy(*pair, "value")
               .agg(F.sum("n").alias("n"), F.max("sensor_type").alias("sensor_type")))
    quartiles = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.75)), F.col("n"))
    margin = scale * (F.col("q")[1] - F.col("q")[0])
    pair_stats = (counted.withColumn("q", quartiles.over(Window.partitionBy(*pair)))
                  .where(F.col("value").between(F.col("q")[0] - margin, F.col("q")[1] + margin))
                  .groupBy(*pair)
                  .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("m"), F.sum("n").alias("n"),
                       F.max("sensor_type").alias("sensor_type"))
                  .where(F.col("n") >= quorum * days))
    return nearest_reporting(reqs, cand, pair_stats, k, ("station_id", "sensor_num"))


def sensor_features_of(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                       sensor_raw: DataFrame, **options) -> DataFrame:
    """Per request and sensor type: weighted mean of the pairs used (options as there)."""
    return (sensor_pairs_used(requests, sites, meta, sensor_raw, **options)
            .groupBy("site_id", "issue_date", "sensor_type")
            .agg(idw(F.col("m"), F.col("distance_km")).alias("value"),
                 F.count(F.lit(1)).alias("n_stations"),
                 F.avg("distance_km").alias("distance_km")))


def station_positions_of(used: DataFrame, meta: DataFrame) -> DataFrame:
    """Weighted elevation, position and distance per request and ``station_kind`` of the stations in
    ``used`` (site_id, issue_date, station_kind, station_id, distance_km)."""
    where = station_points(meta).select(
        "station_id", F.col("station_elev").alias("elevation_ft"), F.col("station_lat").alias("latitude"),
        F.col("station_lon").alias("longitude"))
    d = F.col("distance_km")
    return (used.join(where, "station_id", "inner").groupBy("site_id", "issue_date", "station_kind")
            .agg(*[idw(F.col(c), d).alias(c) for c in ("elevation_ft", "latitude", "longitude")],
                 idw(d, d).alias("distance_km")))


def snow_stations_used(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                       snow_raw: DataFrame) -> DataFrame:
    """The chosen snow stations of each request that have a reading row in its window."""
    req_st, snow = requests_with_snow_stations(requests, sites, meta, snow_raw)
    reporting = snow_window_rows(req_st, snow).select("station_id", "issue_date").distinct()
    return req_st.join(reporting, ["station_id", "issue_date"], "left_semi")


def asof_reading_of(requests: DataFrame, sites: DataFrame, meta: DataFrame,
                    sensor_raw: DataFrame, sensor_num: int = 3, max_km: float = SENSOR_MAX_KM,
                    network: str = "CDEC") -> DataFrame:
    """Per request paired with its nearest station, the newest complete reading of
    ``sensor_num`` strictly before the issue date (00:00 UTC)."""
    reqs = distinct_requests(requests).select("site_id", "issue_date")
    nearest = nearest_stations_of(sites, meta, 1, max_km, network).select("site_id", "station_id")
    left = reqs.join(nearest, "site_id", "inner")
    raw = sensor_raw.join(nearest.select("station_id").distinct(), "station_id", "left_semi")
    readings = clean_readings(raw).where(F.col("sensor_num") == sensor_num).dropna()
    # strictly before midnight UTC of the issue day == UTC day before the issue day, so the
    # right side first shrinks to the newest reading per station and day
    daily = newest_per_period(reading_days(readings), ["station_id"], "obs_time",
                              F.col("date"), ["value"]).withColumn("day", utc_date("obs_time"))
    keys = left.select("station_id", "issue_date").distinct()
    hit = asof_join(keys, daily, ["station_id"], "issue_date", "day", ["obs_time", "value"],
                    strict=True, prefix="r_")
    return (left.join(hit, ["station_id", "issue_date"], "left")
            .select("site_id", "issue_date", "station_id",
                    F.col("r_obs_time").alias("obs_time"), F.col("r_value").alias("value")))


def pixel_coordinates_of(sites: DataFrame, meta: DataFrame, area_km: float = 200.0,
                         size: int = 64) -> DataFrame:
    """Stations within the square image of side ``area_km`` centred on each site, as
    pixel coordinates (Conus Albers metres)."""
    half = area_km * 500.0
    corner_km = area_km / 2.0 * 2 ** 0.5
    st = station_points(meta)
    pairs = pairs_within_km(
        site_points(sites).withColumn("reach_km", albers_ground_km("latitude", corner_km)), st,
        F.col("reach_km"), cell_km=corner_km)
    sx, sy = albers_xy("latitude", "longitude")
    tx, ty = albers_xy("station_lat", "station_lon")
    dx, dy = tx - sx, ty - sy
    return (pairs.withColumn("_dx", dx).withColumn("_dy", dy)
            .where((F.abs("_dx") <= half) & (F.abs("_dy") <= half))
            .select("site_id", "station_id",
                    ((F.col("_dx") + half) / (area_km * 1000.0) * size).alias("px"),
                    ((F.col("_dy") + half) / (area_km * 1000.0) * size).alias("py")))


def nearest_stations(spark: SparkSession, data_dir: str, k: int = SNOW_TOP_K,
                     max_km: float = SNOW_MAX_KM, network: str = "SNTL") -> DataFrame:
    """The k nearest eligible stations per site with distance and rank."""
    t = Tables(spark, data_dir)
    return nearest_stations_of(t.river_sites, t.station_meta, k, max_km, network)


def site_station_distances(spark: SparkSession, data_dir: str, max_km: float = 300.0) -> DataFrame:
    """Great-circle distance of every site-station pair within ``max_km``."""
    t = Tables(spark, data_dir)
    return pairs_within_km(site_points(t.river_sites), station_points(t.station_meta), max_km) \
        .select("site_id", "station_id", "distance_km")


def snow_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDW means of snow readings of the 10 nearest higher stations, 15 days before issue."""
    t = Tables(spark, data_dir)
    return snow_features_of(t.forecast_requests, t.river_sites, t.station_meta, t.snow_daily)


def snow_station_features_by_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """As snow_station_features, separately for stations inside and outside the basin."""
    t = Tables(spark, data_dir)
    return snow_features_of(t.forecast_requests, t.river_sites, t.station_meta, t.snow_daily,
                            by_basin=True)


def sensor_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor type, IDW 30-day means of the nearest well-reporting sensor stations."""
    t = Tables(spark, data_dir)
    return sensor_features_of(t.forecast_requests, t.river_sites, t.station_meta, t.sensor_obs)


def asof_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snow-water reading of each request's nearest sensor station before issue."""
    t = Tables(spark, data_dir)
    return asof_reading_of(t.forecast_requests, t.river_sites, t.station_meta, t.sensor_obs)


def pixel_coordinates(spark: SparkSession, data_dir: str, area_km: float = 200.0,
                      size: int = 64) -> DataFrame:
    """Stations near each site as pixel coordinates of a site-centred image."""
    t = Tables(spark, data_dir)
    return pixel_coordinates_of(t.river_sites, t.station_meta, area_km, size)


def snow_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course of snow, precipitation and temperature at the ten nearest higher snow stations over
    the fifteen days before each issue date."""
    t = Tables(spark, data_dir)
    return snow_series_of(t.forecast_requests, t.river_sites, t.station_meta, t.snow_daily)


def snow_station_features_stations_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """As snow_station_features, with the ten nearest counted over pairs of station and variable."""
    t = Tables(spark, data_dir)
    return snow_features_by_pair_of(t.forecast_requests, t.river_sites, t.station_meta, t.snow_daily)


def station_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the stations behind each request's snow and sensor features lie, per kind of station."""
    t = Tables(spark, data_dir)
    args = (t.forecast_requests, t.river_sites, t.station_meta)
    columns = ["site_id", "issue_date", "station_kind", "station_id", "distance_km"]
    snow = snow_stations_used(*args, t.snow_daily).withColumn("station_kind", F.lit("snow"))
    sensors = sensor_pairs_used(*args, t.sensor_obs).withColumnRenamed("sensor_type", "station_kind")
    return station_positions_of(snow.select(*columns).unionByName(sensors.select(*columns)), t.station_meta)
