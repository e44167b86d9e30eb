"""Scoring, ensembling and validation of quantile forecasts.

Forecast tables have columns (site_id, issue_date, volume_10, volume_50, volume_90); the
baseline forecast is the built-in model, so every job here also runs end to end on the raw
tables.  Losses are column expressions; aggregates are single grouped passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.losses import (FORECAST_LEVELS, MULTI_LEVELS, expectile_grad_hess,
                                      expectile_loss, interpolate_levels, mean_pinball,
                                      multi_quantile_loss)
from freshet.plans.baseline import SUBMISSION_SCHEMA, moving_average_forecast_of
from freshet.plans.spine import distinct_requests, issue_date_spine_of
from freshet.plans.training import assign_folds, training_rows
from freshet.tables import Tables

PRED_COLS = ("volume_10", "volume_50", "volume_90")
FAMILY_WEIGHTS = {"a": 5.0 / 6.0, "b": 1.0 / 6.0}
FAMILY_B_ERROR_FACTOR = 1.1
HINDCAST_YEARS = tuple(range(2005, 2024, 2))


class SubmissionError(RuntimeError):
    """Raised when a forecast table does not cover the requests with valid numbers."""


def baseline(t: Tables) -> DataFrame:
    return moving_average_forecast_of(t.forecast_requests, t.monthly_flow, t.seasonal_volume,
                                      t.river_sites)


def with_actuals(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Forecast rows joined with the seasonal volume of year(issue_date); null actuals
    dropped."""
    act = targets.select("site_id", F.col("year").alias("_y"), F.col("volume").alias("actual")) \
        .where(F.col("actual").isNotNull())
    return (forecasts.withColumn("_y", F.year("issue_date"))
            .join(act, ["site_id", "_y"], "inner").drop("_y"))


def pinball_report_of(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    rows = with_actuals(forecasts, targets).withColumn(
        "mean_loss", mean_pinball(F.col("actual"), [F.col(c) for c in PRED_COLS]))
    return (rows.groupBy("site_id", F.year("issue_date").alias("year"))
            .agg(F.avg("mean_loss").alias("score"), F.count(F.lit(1)).alias("n")))


def quantile_array(forecasts: DataFrame, levels=MULTI_LEVELS) -> DataFrame:
    """7-level prediction array interpolated (and linearly extended) from the 3 levels."""
    vals = interpolate_levels(FORECAST_LEVELS, [F.col(c) for c in PRED_COLS], levels)
    return forecasts.withColumn("pred", F.array(*vals))


def multi_quantile_loss_of(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    rows = with_actuals(quantile_array(forecasts), targets)
    return rows.select("site_id", "issue_date",
                       multi_quantile_loss(F.col("actual"), F.col("pred")).alias("loss"))


def expectile_metric_of(forecasts: DataFrame, targets: DataFrame, q: float = 0.5) -> DataFrame:
    rows = with_actuals(forecasts, targets).withColumn("w", F.lit(1.0))
    loss = expectile_loss(F.col("actual"), F.col("volume_50"), q)
    return (rows.groupBy(F.month("issue_date").alias("issue_month"))
            .agg(F.sqrt(F.sum(F.col("w") * loss) / (F.sum("w") + 1e-38)).alias("value")))


def expectile_gradients_of(forecasts: DataFrame, targets: DataFrame, q: float = 0.5) -> DataFrame:
    rows = with_actuals(forecasts, targets)
    g, h = expectile_grad_hess(F.col("actual"), F.col("volume_50"), q)
    return rows.select("site_id", "issue_date", g.alias("grad"), h.alias("hess"))


def point_from_quantiles_of(forecasts: DataFrame, levels=MULTI_LEVELS,
                            level: float = 0.5) -> DataFrame:
    qs = F.array(*[F.lit(float(x)) for x in levels])
    pos = F.array_position(qs, F.lit(float(level)))
    return quantile_array(forecasts, levels).select(
        "site_id", "issue_date", F.element_at("pred", pos.cast("int")).alias("point"))


def model_output_mean_of(outputs: DataFrame) -> DataFrame:
    """Weighted mean per row and level over models with a prediction.  ``outputs`` is a
    long table (model, weight, site_id, issue_date, volume_10, volume_50, volume_90)."""
    def wmean(c):
        w = F.when(F.col(c).isNotNull(), F.col("weight"))
        return F.try_divide(F.sum(w * F.col(c)), F.sum(w)).alias(c)
    return outputs.groupBy("site_id", "issue_date").agg(*[wmean(c) for c in PRED_COLS])


def submission_check_of(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row: requests, missing pairs, invalid rows, extra rows, ok."""
    req = distinct_requests(requests).select("site_id", "issue_date").withColumn("_r", F.lit(1))
    bad = F.lit(False)
    for c in PRED_COLS:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf"))
    fc = forecasts.select("site_id", "issue_date", bad.alias("_bad"), F.lit(1).alias("_f"))
    both = req.join(fc, ["site_id", "issue_date"], "full_outer")
    out = both.agg(
        F.count_distinct(F.when(F.col("_r") == 1, F.struct("site_id", "issue_date")))
        .alias("n_requests"),
        F.count_distinct(F.when((F.col("_r") == 1) & F.col("_f").isNull(),
                                F.struct("site_id", "issue_date"))).alias("n_missing"),
        F.count_if((F.col("_f") == 1) & F.col("_bad")).alias("n_invalid"),
        F.count_if((F.col("_f") == 1) & F.col("_r").isNull()).alias("n_extra"))
    return out.withColumn("ok", (F.col("n_missing") == 0) & (F.col("n_invalid") == 0)
                          & (F.col("n_extra") == 0))


def validated(forecasts: DataFrame) -> DataFrame:
    """The forecasts, failing the job while it runs if any of the three numbers is null
    or not finite -- no separate pass over the data."""
    bad = F.lit(False)
    for c in PRED_COLS:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf"))
    guard = F.when(bad, F.raise_error(F.concat(F.lit("invalid forecast for "),
                                               F.col("site_id"), F.lit(" "),
                                               F.col("issue_date").cast("string"))))
    first = PRED_COLS[0]
    return forecasts.select(*[F.coalesce(guard.cast("double"), F.col(c)).alias(c)
                              if c == first else F.col(c) for c in forecasts.columns])


def write_submission(forecasts: DataFrame, path: str) -> None:
    """Write the submission as CSV files with header; the write fails on any invalid row."""
    (validated(forecasts).sortWithinPartitions("site_id", "issue_date")
     .write.option("header", True).csv(path))


def stored_submission(requests: DataFrame, forecasts: DataFrame, path: str) -> DataFrame:
    """Write the submission to ``path`` and return it as written; fails on an invalid row and
    on a request without forecast."""
    write_submission(forecasts, path)
    written = (forecasts.sparkSession.read.schema(SUBMISSION_SCHEMA).option("header", True)
               .csv(path))
    assert_submission_ok(submission_check_of(requests, written))
    return written


def assert_submission_ok(check: DataFrame) -> None:
    row = check.first()
    if not row["ok"]:
        raise SubmissionError(f"submission check failed: {row.asDict()}")


def fold_errors(t: Tables) -> DataFrame:
    """Validation error per fold: mean pinball loss of the baseline on each fold's rows."""
    rows = assign_folds(training_rows(t))
    fc = moving_average_forecast_of(rows.select("site_id", "issue_date"), t.monthly_flow,
                                    t.seasonal_volume, t.river_sites)
    scored = rows.join(fc, ["site_id", "issue_date"], "inner").withColumn(
        "loss", mean_pinball(F.col("volume"), [F.col(c) for c in PRED_COLS]))
    return scored.groupBy("fold").agg(F.avg("loss").alias("error"))


def ensemble_weights_of(errors: DataFrame) -> DataFrame:
    """(family, fold, fold_weight, total_weight) from (family, fold, error > 0)."""
    inv = errors.withColumn("_inv", 1.0 / F.col("error"))
    totals = inv.groupBy("family").agg(F.sum("_inv").alias("_sum"))
    fam_w = F.create_map(*[x for k, v in FAMILY_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return (inv.join(totals, "family").withColumn("fold_weight", F.col("_inv") / F.col("_sum"))
            .withColumn("total_weight", F.col("fold_weight") * fam_w[F.col("family")])
            .select("family", F.col("fold").cast("int").alias("fold"), "fold_weight",
                    "total_weight"))


def hindcast_score_of(t: Tables, years=HINDCAST_YEARS) -> DataFrame:
    spine = issue_date_spine_of(t.river_sites, t.monthly_flow) \
        .where(F.col("forecast_year").isin(*years)).select("site_id", "issue_date")
    fc = moving_average_forecast_of(spine, t.monthly_flow, t.seasonal_volume, t.river_sites)
    rows = with_actuals(fc, t.seasonal_volume).withColumn(
        "mean_loss", mean_pinball(F.col("actual"), [F.col(c) for c in PRED_COLS]))
    covered = (F.col("volume_10") <= F.col("actual")) & (F.col("actual") <= F.col("volume_90"))
    return (rows.groupBy(F.month("issue_date").alias("issue_month"))
            .agg(F.avg("mean_loss").alias("score"), F.count(F.lit(1)).alias("n"),
                 F.avg(covered.cast("double")).alias("coverage")))


def pinball_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinball loss of the baseline forecasts per site and year."""
    t = Tables(spark, data_dir)
    return pinball_report_of(baseline(t), t.seasonal_volume)


def multi_quantile_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 7-level quantile loss of the interpolated baseline quantiles per request."""
    t = Tables(spark, data_dir)
    return multi_quantile_loss_of(baseline(t), t.seasonal_volume)


def expectile_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asymmetric squared error of the baseline median per issue month."""
    t = Tables(spark, data_dir)
    return expectile_metric_of(baseline(t), t.seasonal_volume)


def expectile_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row gradient and hessian of the asymmetric squared loss."""
    t = Tables(spark, data_dir)
    return expectile_gradients_of(baseline(t), t.seasonal_volume)


def point_from_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median picked from each 7-level prediction array by its level position."""
    return point_from_quantiles_of(baseline(Tables(spark, data_dir)))


def model_output_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline (weight 5) and a 1.1-scaled variant (weight 1) averaged per row."""
    fc = baseline(Tables(spark, data_dir))
    a = fc.select(F.lit("a").alias("model"), F.lit(5.0).alias("weight"), "site_id", "issue_date",
                  *PRED_COLS)
    b = fc.select(F.lit("b").alias("model"), F.lit(1.0).alias("weight"), "site_id", "issue_date",
                  *[(F.col(c) * 1.1).alias(c) for c in PRED_COLS])
    return model_output_mean_of(a.unionByName(b))


def failing_unless_ok(check: DataFrame) -> DataFrame:
    """The check row, failing the job while it is computed when ``ok`` is false."""
    msg = F.concat(F.lit("submission check failed: missing="), F.col("n_missing").cast("string"),
                   F.lit(" invalid="), F.col("n_invalid").cast("string"),
                   F.lit(" extra="), F.col("n_extra").cast("string"))
    return check.withColumn("ok", F.when(F.col("ok"), F.col("ok")).otherwise(F.raise_error(msg)))


def forecast_submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and validity of the baseline forecasts against the requests; the job fails
    when the submission is not complete and valid."""
    t = Tables(spark, data_dir)
    return failing_unless_ok(submission_check_of(t.forecast_requests, baseline(t)))


def fold_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-error fold weights within two model families, families at 5:1."""
    t = Tables(spark, data_dir)
    err = fold_errors(t)
    errors = err.select(F.lit("a").alias("family"), "fold", "error").unionByName(
        err.select(F.lit("b").alias("family"), "fold",
                   (F.col("error") * FAMILY_B_ERROR_FACTOR).alias("error")))
    return ensemble_weights_of(errors)


def moving_average_hindcast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline over every spine row of the test years, scored per issue month."""
    return hindcast_score_of(Tables(spark, data_dir))
