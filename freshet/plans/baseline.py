"""Moving-average seasonal baseline forecast and its fallback statistics.

For each request (site, issue date) the visible monthly volumes of the forecast year are
placed on a gap-free month spine from the first visible month to the season end, forward
filled, smoothed with an adjusted EWM (alpha 2/3) and summed over the season months, where
missing months take the smoothed value.  The 80% interval is the season length times the
standard deviation of the visible volumes times z(0.9).  Sites without any visible value
fall back to the mean and standard deviation of their historical seasonal volumes.

Each site-year's months are gathered once into a short array (at most the months of one
water year), the requests join it on (site_id, forecast_year), and fill, smoothing and the
season sum are evaluated in-row by one pass of ``aggregate`` over the month spine (the EWM
by its recurrence, not by re-summing): one exchange per input table and none after the
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import month_start
from freshet.functions.losses import Z80
from freshet.operators.months import array_std, fill_month_spine, one_month
from freshet.plans.spine import distinct_requests
from freshet.session import new_work_path
from freshet.tables import Tables

EWM_ALPHA = 2.0 / 3.0
FORECAST_COLUMNS = ("site_id", "issue_date", "volume_10", "volume_50", "volume_90")


def fallback_stats_of(targets: DataFrame) -> DataFrame:
    """Per-site mean, sample std (null for one value) and count of seasonal volumes."""
    v = F.nanvl("volume", F.lit(None))
    return (targets.groupBy("site_id")
            .agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 F.count(v).alias("n"))
            .where(F.col("n") > 0))


def site_year_months(flow: DataFrame) -> DataFrame:
    """(site_id, forecast_year, entries: array<struct<m date, v double>>), one entry per
    month (max volume of repeated rows, nulls ignored)."""
    per_month = (flow.select("site_id", "forecast_year", month_start("year", "month").alias("m"),
                             F.nanvl("volume", F.lit(None)).alias("v"))
                 .groupBy("site_id", "forecast_year", "m").agg(F.max("v").alias("v")))
    return per_month.groupBy("site_id", "forecast_year").agg(
        F.collect_list(F.struct("m", "v")).alias("entries"))


def moving_average_forecast_of(requests: DataFrame, flow: DataFrame, targets: DataFrame,
                               sites: DataFrame, z: float = Z80) -> DataFrame:
    reqs = distinct_requests(requests).select("site_id", "issue_date", "forecast_year")
    # requests are the preserved side of a left join, so only the site table can become a
    # broadcast build side and the in-row forecast work stays spread over the request
    # partitions; a request for an unknown site keeps a null forecast, which no submission
    # accepts
    season = sites.select("site_id", "season_start_month", "season_end_month",
                          F.lit(True).alias("_site"))
    base = (reqs.join(season, "site_id", "left")
            .join(site_year_months(flow), ["site_id", "forecast_year"], "left")
            .join(fallback_stats_of(targets).select("site_id", F.col("mean").alias("fb_mean"),
                                                    F.col("std").alias("fb_std")),
                  "site_id", "left"))
    issue_month = F.trunc("issue_date", "month")
    vis = F.filter(F.coalesce("entries", F.array().cast("array<struct<m:date,v:double>>")),
                   lambda e: e["m"] < issue_month)
    season_lo = F.make_date("forecast_year", "season_start_month", F.lit(1))
    season_hi = F.make_date("forecast_year", "season_end_month", F.lit(1))
    first = F.array_min(F.transform("_vis", lambda e: e["m"]))
    spine = F.when(first <= season_hi, F.sequence(first, season_hi, one_month())) \
        .otherwise(F.array().cast("array<date>"))
    s = (base.withColumn("_vis", vis)
         .withColumn("_values", F.map_from_entries("_vis"))
         .withColumn("_observed", F.transform(F.filter("_vis", lambda e: e["v"].isNotNull()),
                                              lambda e: e["v"]))
         .withColumn("_n_obs", F.size("_observed")))
    observed = F.col("_observed")
    beta = 1.0 - EWM_ALPHA

    def step(acc, m):
        # one pass over the spine: forward fill, adjusted EWM recurrence (nulls keep their
        # position: weights decay, nothing is added) and the season sum of the estimates
        v = F.element_at(F.col("_values"), m)
        filled = F.coalesce(v, acc["last"])
        num = beta * acc["num"] + F.coalesce(filled, F.lit(0.0))
        den = beta * acc["den"] + F.when(filled.isNull(), F.lit(0.0)).otherwise(F.lit(1.0))
        est = F.coalesce(v, F.try_divide(num, den))
        add = F.when((m >= season_lo) & (m <= season_hi), F.coalesce(est, F.lit(0.0))) \
            .otherwise(F.lit(0.0))
        return F.struct(filled.alias("last"), num.alias("num"), den.alias("den"),
                        (acc["total"] + add).alias("total"))

    zero = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("num"),
                    F.lit(0.0).alias("den"), F.lit(0.0).alias("total"))
    months = (F.col("season_end_month") - F.col("season_start_month") + 1).cast("double")
    s = (s.withColumn("_v50", F.aggregate(spine, zero, step)["total"])
         .withColumn("_width", months * array_std(observed) * z))
    has_obs = F.col("_n_obs") > 0
    v50 = F.when(F.col("_site"), F.when(has_obs, F.col("_v50")).otherwise(F.col("fb_mean")))
    width = F.when(has_obs, F.col("_width")).otherwise(F.col("fb_std") * z)
    return s.select("site_id", "issue_date",
                    (v50 - width).alias("volume_10"), v50.alias("volume_50"),
                    (v50 + width).alias("volume_90"))


def month_spine_fill_of(flow: DataFrame) -> DataFrame:
    s = flow.select("site_id", month_start("year", "month").alias("month_start"),
                    F.nanvl("volume", F.lit(None)).alias("volume"))
    return fill_month_spine(s, ["site_id"], "month_start", "volume") \
        .select("site_id", "month_start", "volume", "filled")


SUBMISSION_SCHEMA = ("site_id string, issue_date date, volume_10 double, volume_50 double, "
                     "volume_90 double")


def moving_average_forecast(spark: SparkSession, data_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Baseline quantile forecast (0.1, 0.5, 0.9) for every distinct request, written as
    the CSV submission (with header) under ``out_path`` (default: a fresh folder in the
    shared folder) and returned as written.  The write fails if any forecast is null or
    not finite."""
    from freshet.plans.scoring import stored_submission
    t = Tables(spark, data_dir)
    fc = moving_average_forecast_of(t.forecast_requests, t.monthly_flow,
                                    t.seasonal_volume, t.river_sites)
    path = out_path or new_work_path(spark, "baseline-submission")
    return stored_submission(t.forecast_requests, fc, path)


def site_fallback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site seasonal volume mean/std used when a site has no visible history."""
    return fallback_stats_of(Tables(spark, data_dir).seasonal_volume)


def month_spine_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's monthly series on a gap-free month spine, forward filled."""
    return month_spine_fill_of(Tables(spark, data_dir).monthly_flow)
