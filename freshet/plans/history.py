"""Flow history visible on an issue date: monthly volumes and daily discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.dates import issue_window_start, month_start, water_year
from freshet.operators.lastrows import VOLUME_HISTORY_REGISTRY, last_rows_features
from freshet.operators.partitions import on_all_partitions
from freshet.plans.spine import distinct_requests
from freshet.tables import Tables

HISTORY_COLUMNS = ("volume_last", "roll_max5", "roll_min5", "roll_mean5", "roll_std7",
                   "ewm_mean7", "autocorr1", "count7")


def visible_flow(requests: DataFrame, flow: DataFrame) -> DataFrame:
    """Distinct monthly_flow rows of each request's site and forecast year dated in a month
    before the issue month.

    Equi-join on (site_id, forecast_year): a flow row meets at most the issue dates of its
    own site and year, so the fan-out is bounded by the issue dates per year.
    """
    reqs = distinct_requests(requests).select("site_id", "issue_date", "forecast_year")
    rows = flow.select("site_id", "forecast_year", "year", "month", "volume").distinct()
    return (reqs.join(rows, ["site_id", "forecast_year"], "inner")
            .where(month_start("year", "month") < F.trunc("issue_date", "month"))
            .select("site_id", "issue_date", "forecast_year", "year", "month", "volume"))


def volume_history_of(requests: DataFrame, flow: DataFrame, max_rows: int = 100,
                      registry=VOLUME_HISTORY_REGISTRY) -> DataFrame:
    """Last-row summaries of the visible monthly volume history, one row per request.

    The history of a request is the site's distinct rows of the forecast year except
    those of the issue year from the issue month on.  It depends on (site, forecast year,
    issue month) only, so the summaries are computed once per such month -- the four
    issue days of a month share them -- and joined back to the requests.
    """
    reqs = distinct_requests(requests).select("site_id", "issue_date", "forecast_year",
                                              "issue_month")
    months = reqs.select("site_id", "forecast_year", "issue_month").distinct()
    rows = flow.select("site_id", "forecast_year", "year", "month", "volume").distinct()
    hist = (months.join(rows, ["site_id", "forecast_year"], "inner")
            .where(~((F.col("year") == F.col("forecast_year"))
                     & (F.col("month") >= F.col("issue_month")))))
    month_keys = ["site_id", "forecast_year", "issue_month"]
    feats = last_rows_features(
        hist, month_keys,
        [F.col("year").desc(), F.col("month").desc(), F.col("volume").desc_nulls_last()],
        {"volume": "volume"}, registry=registry, max_rows=max_rows)
    renamed = [F.col(f"volume_{s}").alias(s if s != "last" else "volume_last")
               for s in registry]
    out = (reqs.join(feats, month_keys, "left")
           .select("site_id", "issue_date", *renamed))
    if "count7" in registry:
        out = out.withColumn("count7", F.coalesce(F.col("count7"), F.lit(0)).cast("long"))
    return out


def daily_flow(discharge: DataFrame) -> DataFrame:
    """(site_id, obs_date, fy, q) with NaN as null."""
    return discharge.select("site_id", "obs_date", water_year("obs_date").alias("fy"),
                            F.nanvl("discharge_cfs_mean", F.lit(None)).alias("q"))


def visible_discharge(reqs: DataFrame, flow: DataFrame) -> DataFrame:
    """The ``flow`` rows (site_id, obs_date, fy, ...) that each request may use.

    The visible window [Oct 1 of year-1, issue_date) covers one water year (two for an
    October-December issue date); each request lists them, so the join is an equi-join on
    (site_id, fy) whose fan-out is bounded by the requests per site and year."""
    req_fy = reqs.withColumn("fy", F.explode(F.sequence(
        F.year("issue_date"), water_year(F.date_sub("issue_date", 1)))))
    return (req_fy.join(flow, ["site_id", "fy"], "inner")
            .where((F.col("obs_date") >= issue_window_start("issue_date"))
                   & (F.col("obs_date") < F.col("issue_date"))))


def mean_of_last_days(days: int):
    return F.avg(F.when(F.col("obs_date") >= F.date_sub("issue_date", days), F.col("q")))


def discharge_history_of(requests: DataFrame, discharge: DataFrame) -> DataFrame:
    """Per request: visible daily discharge rows of the water year and a short summary."""
    reqs = distinct_requests(requests).select("site_id", "issue_date")
    agg = visible_discharge(reqs, daily_flow(discharge)).groupBy("site_id", "issue_date").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count("q").alias("n_valid"),
        F.max(F.when(F.col("q").isNotNull(), F.struct("obs_date", "q"))).alias("last"),
        mean_of_last_days(7).alias("mean_7d"))
    return (reqs.join(agg, ["site_id", "issue_date"], "left")
            .select("site_id", "issue_date",
                    F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                    F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
                    F.col("last.obs_date").alias("last_date"),
                    F.col("last.q").alias("last_value"),
                    "mean_7d"))


def discharge_features_of(requests: DataFrame, discharge: DataFrame) -> DataFrame:
    """Per request at a gauged site: the newest visible discharge, means of the last 7 and 30 days,
    and how far the newest lies above the site's mean on that calendar day in earlier years.

    Requests are placed among the daily values of their site, so each looks back over a window instead
    of meeting every earlier day in a join.  The climatology of a day is a running mean over the years of
    each calendar day.  No window holds more rows than a site has days."""
    reqs = (distinct_requests(requests).select("site_id", "issue_date")
            .join(discharge.select("site_id").distinct(), "site_id", "left_semi"))
    flow = daily_flow(discharge).where(F.col("q").isNotNull()).select("site_id", "obs_date", "q")
    days = on_all_partitions(
        flow.withColumn("day", F.col("obs_date"))
        .unionByName(reqs.withColumn("day", F.col("issue_date")), allowMissingColumns=True), "site_id")
    earlier = (Window.partitionBy("site_id", F.month("day"), F.dayofmonth("day"))
               .orderBy(F.year("day")).rangeBetween(Window.unboundedPreceding, -1))
    series = Window.partitionBy("site_id").orderBy(F.unix_date("day"))
    before = lambda first: series.rangeBetween(first, -1)
    newest = F.max(F.when(F.col("q").isNotNull(), F.struct("obs_date", "q", "usual")))
    seen = (days.withColumn("usual", F.avg("q").over(earlier))
            .select("site_id", "issue_date", newest.over(before(Window.unboundedPreceding)).alias("last"),
                    F.avg("q").over(before(-7)).alias("mean_7d"), F.avg("q").over(before(-30)).alias("mean_30d"))
            .where(F.col("issue_date").isNotNull()))
    last = F.when(F.col("last.obs_date") >= issue_window_start("issue_date"), F.col("last"))
    return seen.withColumn("last", last).select(
        "site_id", "issue_date", F.col("last.q").alias("last_value"), "mean_7d", "mean_30d",
        (F.col("last.q") - F.col("last.usual")).alias("anomaly"))


def naturalized_flow_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume rows of each requested site visible on its issue date."""
    t = Tables(spark, data_dir)
    return visible_flow(t.forecast_requests, t.monthly_flow)


def volume_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last value, rolling stats, EWM and lag-1 autocorrelation of the visible volumes."""
    t = Tables(spark, data_dir)
    return volume_history_of(t.forecast_requests, t.monthly_flow)


def discharge_history_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible daily discharge of each request's water year, summarized."""
    t = Tables(spark, data_dir)
    return discharge_history_of(t.forecast_requests, t.daily_discharge)


def discharge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest discharge, its recent means and its anomaly before each issue date at gauged sites."""
    t = Tables(spark, data_dir)
    return discharge_features_of(t.forecast_requests, t.daily_discharge)


def _range(n: int):
    """Registry entry: max - min of the non-null values in positions 1..n."""
    def agg(v, pos, _next):
        inside = F.when(pos <= n, v)
        return F.max(inside) - F.min(inside)
    return agg


# An example user registry: built-in specs plus a custom aggregate.
EXAMPLE_REGISTRY = {
    "last": ("last",),
    "max3": ("max", 3),
    "mean6": ("mean", 6),
    "std6": ("std", 6),
    "ewm3": ("ewm", 3),
    "count6": ("count", 6),
    "autocorr1": ("autocorr", 1),
    "range6": _range(6),
}


def registry_features_of(requests: DataFrame, flow: DataFrame, registry=None,
                         max_rows: int = 100) -> DataFrame:
    """User-registry summaries of the visible monthly volume history per request."""
    registry = registry or EXAMPLE_REGISTRY
    hist = visible_flow(requests, flow)
    return last_rows_features(
        hist, ["site_id", "issue_date"],
        [F.col("year").desc(), F.col("month").desc(), F.col("volume").desc_nulls_last()],
        {"volume": "volume"}, registry=registry, max_rows=max_rows)


def timeseries_feature_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example registry applied to each request's visible monthly volumes."""
    t = Tables(spark, data_dir)
    return registry_features_of(t.forecast_requests, t.monthly_flow)
