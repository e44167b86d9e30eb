"""Checking, ranking and calibrating several submitted forecast sets at once.

A submission is a named set of forecasts (submission, site_id, issue_date, volume_10, volume_50,
volume_90).  All sets are judged in one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.losses import mean_pinball
from freshet.plans.scoring import PRED_COLS, baseline
from freshet.plans.spine import distinct_requests
from freshet.session import new_work_path
from freshet.tables import Tables

USABLE, INVALID, UNREQUESTED = "usable", "invalid", "unrequested"


def finite(*columns: str) -> Column:
    """True where all columns hold a number that is neither NaN nor infinite."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    return ok


def with_actual_volume(forecasts: DataFrame, targets: DataFrame, how: str) -> DataFrame:
    """Add ``actual``, the seasonal volume of the forecast's site and year where it is known."""
    actual = (targets.where(F.col("volume").isNotNull())
              .select("site_id", F.col("year").alias("_year"), F.col("volume").alias("actual")))
    return (forecasts.withColumn("_year", F.year("issue_date"))
            .join(actual, ["site_id", "_year"], how).drop("_year"))


def judged_forecasts(submitted: DataFrame, requests: DataFrame, targets: DataFrame) -> DataFrame:
    """Every distinct submitted row with its ``status`` and, where it can be scored, its ``loss``."""
    wanted = distinct_requests(requests).select("site_id", "issue_date", F.lit(True).alias("_wanted"))
    status = (F.when(F.col("_wanted").isNull(), UNREQUESTED).when(finite(*PRED_COLS), USABLE)
              .otherwise(INVALID))
    rows = (submitted.distinct().join(wanted, ["site_id", "issue_date"], "left")
            .withColumn("status", status).drop("_wanted"))
    loss = F.when(F.col("status") == USABLE, mean_pinball("actual", PRED_COLS))
    return with_actual_volume(rows, targets, "left").withColumn("loss", loss)


def ranking_of(judged: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per submission: what is missing, unrequested, invalid and scored, its mean loss and rank."""
    n_requests = distinct_requests(requests).select(F.count(F.lit(1))).scalar()
    status = F.col("status")
    sums = judged.groupBy("submission").agg(
        (F.count_if(status != UNREQUESTED)).alias("_answered"), F.count_if(status == UNREQUESTED).alias("n_extra"),
        F.count_if(status == INVALID).alias("n_invalid"), F.count("loss").alias("n_scored"),
        F.avg("loss").alias("score"))
    order = Window.orderBy(F.col("score").asc_nulls_last(), "submission")  # one row per submission
    return sums.select("submission", (n_requests - F.col("_answered")).alias("n_missing"), "n_extra", "n_invalid",
                       "n_scored", "score", F.row_number().over(order).alias("rank"))


def interval_calibration_of(submitted: DataFrame, targets: DataFrame) -> DataFrame:
    """Per submission and issue month: how often the 0.1 to 0.9 interval holds the actual volume,
    and its mean width."""
    used = with_actual_volume(submitted.distinct().where(finite("volume_10", "volume_90")), targets, "inner")
    inside = F.col("actual").between(F.col("volume_10"), F.col("volume_90"))
    return (used.groupBy("submission", F.month("issue_date").alias("issue_month"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(inside.cast("double")).alias("coverage"),
                 F.avg(F.col("volume_90") - F.col("volume_10")).alias("mean_width")))


def site_skill_of(judged: DataFrame, reference: DataFrame) -> DataFrame:
    """Per submission and site: the mean loss of its scored forecasts beside that of ``reference`` forecasts for
    the same dates, and the ``skill``, the share of the reference's loss that the submission saves."""
    scored = judged.where(F.col("loss").isNotNull()).select("submission", "site_id", "issue_date", "actual", "loss")
    both = scored.join(reference, ["site_id", "issue_date"]).withColumn(
        "other", mean_pinball("actual", PRED_COLS))
    return (both.groupBy("submission", "site_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss"), F.avg("other").alias("reference_loss"))
            .withColumn("skill", 1 - F.try_divide("loss", "reference_loss")))


def site_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better than the moving-average baseline each submission forecasts each site."""
    t = Tables(spark, data_dir)
    judged = judged_forecasts(t.submitted_forecasts, t.forecast_requests, t.seasonal_volume)
    return site_skill_of(judged, baseline(t))


def score_submissions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Check all submitted forecast sets against the requests and rank them by quantile loss.

    Every forecast is written once, parted by ``status``, under ``out_path`` (default: a fresh folder in
    the shared folder): the invalid and unrequested ones lie apart from the usable ones, which are
    the only ones scored."""
    t = Tables(spark, data_dir)
    path = out_path or new_work_path(spark, "submissions")
    judged = judged_forecasts(t.submitted_forecasts, t.forecast_requests, t.seasonal_volume)
    judged.write.partitionBy("status").parquet(path)
    return ranking_of(spark.read.schema(judged.schema).parquet(path), t.forecast_requests)


def forecast_interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and width of the forecast intervals of every submission per issue month."""
    t = Tables(spark, data_dir)
    return interval_calibration_of(t.submitted_forecasts, t.seasonal_volume)
