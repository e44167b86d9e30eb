"""Training-table preparation: instance weights, grouped folds, per-site normalization,
quantile transform and categorical codes.

Statistics that the transform needs (per-site mean/std, global mean/std, reference
quantiles, category lists) are small tables or scalar subqueries; rows meet them through
joins on site_id, so the large training table is never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.operators.quantiles import from_uniform, reference_quantiles, to_uniform
from freshet.plans.history import HISTORY_COLUMNS, volume_history_of
from freshet.plans.spine import distinct_requests, site_years_of, training_rows_of
from freshet.tables import Tables

TARGET = "__target__"
RECENT_START_YEAR = 2000
YEAR_WEIGHT_SCALE = 1.0
SITE_WEIGHT_BASE, SITE_WEIGHT_SCALE = 1.0, 4.0
N_FOLDS = 5
DEFAULT_SEED = 42
STD_GUARD = 1e-8
Z_CLIP = 5.0
OUTLIER_SCALE = 3.0


def training_rows(t: Tables, cutoff: int = 1951) -> DataFrame:
    return training_rows_of(site_years_of(t.river_sites, t.monthly_flow), t.seasonal_volume, cutoff)


def instance_weights_of(rows: DataFrame, start_year: int = RECENT_START_YEAR,
                        scale: float = YEAR_WEIGHT_SCALE) -> DataFrame:
    """Year weight (recent years up-weighted) times scaled per-site median volume."""
    n_all = rows.select(F.count_distinct("forecast_year")).scalar()
    n_recent = rows.where(F.col("forecast_year") >= start_year) \
        .select(F.count_distinct("forecast_year")).scalar()
    year_w = F.when(F.col("forecast_year") >= start_year,
                    F.lit(scale) * n_all.cast("double") / n_recent).otherwise(F.lit(1.0))
    med = rows.groupBy("site_id").agg(F.median("volume").alias("med"))
    lo = med.select(F.min("med")).scalar()
    hi = med.select(F.max("med")).scalar()
    site_w = F.when(hi > lo, SITE_WEIGHT_BASE + SITE_WEIGHT_SCALE * (F.col("med") - lo) / (hi - lo)) \
        .otherwise(F.lit(SITE_WEIGHT_BASE))
    return (rows.join(med, "site_id", "inner")
            .select("site_id", "issue_date", year_w.alias("year_weight"),
                    site_w.alias("site_weight"))
            .withColumn("weight", F.col("year_weight") * F.col("site_weight")))


def assign_folds(rows: DataFrame, k: int = N_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """fold in 0..k-1 per row: every (site, decade) group in one fold, each site's groups
    dealt round-robin in a seeded hash order from a seeded per-site offset, so a site's
    fold sizes (in groups) differ by at most one."""
    groups = (rows.select("site_id", F.floor(F.col("forecast_year") / 10).cast("int")
                          .alias("decade")).distinct())
    order = F.xxhash64("site_id", "decade", F.lit(seed))
    w = Window.partitionBy("site_id").orderBy(order, "decade")
    offset = F.pmod(F.xxhash64("site_id", F.lit(seed)), F.lit(k))
    folds = groups.withColumn("fold", F.pmod(F.row_number().over(w) - 1 + offset, F.lit(k))
                              .cast("int"))
    return (rows.withColumn("decade", F.floor(F.col("forecast_year") / 10).cast("int"))
            .join(folds, ["site_id", "decade"], "inner").drop("decade"))


def normalization_rows(t: Tables) -> DataFrame:
    """Training rows with the volume history features of the requested issue dates."""
    hist = volume_history_of(t.forecast_requests, t.monthly_flow)
    return training_rows(t).join(hist, ["site_id", "issue_date"], "inner")


def to_long(rows: DataFrame, features: dict[str, str]) -> DataFrame:
    """(site_id, issue_date, feature, value) for ``feature name -> column``."""
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(c).cast("double").alias("value"))
                      for n, c in features.items()])
    return rows.select("site_id", "issue_date", F.explode(pairs).alias("p")) \
        .select("site_id", "issue_date", "p.feature", "p.value")


def fit_normalizer(long: DataFrame) -> DataFrame:
    """(feature, site_id, mean, std, n): per site, plus site_id null for the global row;
    one aggregation pass over grouping sets (feature, site_id) and (feature)."""
    v = F.col("value")
    stats = long.rollup("feature", "site_id").agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.count(v).alias("n"),
        F.grouping_id().alias("_g"))
    return stats.where(F.col("_g") < 3).select("feature", "site_id", "mean", "std", "n")


def normalization_features() -> dict[str, str]:
    return {TARGET: "volume", **{c: c for c in HISTORY_COLUMNS}}


def clip(x: Column, limit: float) -> Column:
    """x limited to [-limit, limit]; null and NaN pass through unchanged."""
    return (F.when(x.isNull() | F.isnan(x), x).when(x > limit, F.lit(limit))
            .when(x < -limit, F.lit(-limit)).otherwise(x))


def apply_normalizer(long: DataFrame, stats: DataFrame, md_features=(TARGET,)) -> DataFrame:
    """z-score clipped to +-5 with the site's own statistics; ``md_features`` are divided by the
    site mean instead.  A null value or a missing statistic (a site without a row, or a
    site's std from one value) gives null."""
    site = stats.where(F.col("site_id").isNotNull()).select(
        "feature", "site_id", F.col("mean").alias("s_mean"), F.col("std").alias("s_std"))
    j = long.join(site, ["feature", "site_id"], "left")
    z = clip((F.col("value") - F.col("s_mean")) / (F.col("s_std") + STD_GUARD), Z_CLIP)
    md = F.try_divide(F.col("value"), F.col("s_mean"))
    value = F.when(F.col("feature").isin(*md_features), md).otherwise(z)
    return j.select("site_id", "issue_date", "feature", value.alias("value"))


def inverse_normalizer(pred: Column, mode: str, mean: Column, std: Column) -> Column:
    """Back-transform an array of normalized predictions (no clipping)."""
    if mode == "md":
        return F.transform(pred, lambda p: p * mean)
    return F.transform(pred, lambda p: p * (std + STD_GUARD) + mean)


def _spread(x: str) -> Column:
    """Mean, standard deviation and whether several rows all hold the same value."""
    c = F.col(x)
    parts = {"mean": F.avg(c), "std": F.stddev_samp(c), "flat": (F.min(c) == F.max(c)) & (F.count(c) > 1)}
    return F.struct(*[p.alias(n) for n, p in parts.items()]).alias(x)


def _standard(x: str, stats: Column) -> Column:
    """Clipped z-score of column ``x`` with the statistics of :func:`_spread`."""
    z = clip((F.col(x) - stats["mean"]) / (stats["std"] + STD_GUARD), Z_CLIP)
    return F.when(stats["flat"] & F.col(x).isNotNull(), F.lit(0.0)).otherwise(z)


def prepared_rows_of(rows: DataFrame, sites: DataFrame, scale: float = OUTLIER_SCALE) -> DataFrame:
    """Training rows without outlying seasonal volumes, target and site attributes scaled.

    A site's rows are kept within ``scale`` interquartile ranges of its quartiles.  All statistics are
    fitted on the rows before that, so that scaling does not depend on what is dropped."""
    attributes = {"latitude": "latitude", "longitude": "longitude", "elevation_ft": "elevation",
                  "basin_area_km2": "area"}
    full = rows.join(sites.select("site_id", *attributes), "site_id", "left")
    q = F.percentile("volume", F.array(F.lit(0.25), F.lit(0.75)))
    own = rows.groupBy("site_id").agg(q.alias("q"), _spread("volume").alias("own"))
    every = full.select(F.struct(*[_spread(c) for c in ("volume", *attributes)])).scalar()
    margin = scale * (F.col("q")[1] - F.col("q")[0])
    kept = (full.join(own, "site_id", "inner")
            .where(F.col("volume").between(F.col("q")[0] - margin, F.col("q")[1] + margin))
            .withColumn("every", every))
    area = F.col("basin_area_km2")
    return kept.select(
        "site_id", "issue_date", "volume", _standard("volume", F.col("own")).alias("target_site"),
        _standard("volume", F.col("every.volume")).alias("target_global"),
        F.try_divide(F.col("volume"), area * area * area).alias("target_area"),
        *[_standard(c, F.col(f"every.{c}")).alias(f"{name}_z") for c, name in attributes.items()])


def _codes(rows: DataFrame, column: str, code: str) -> DataFrame:
    """(column, code): 1-based place of each category of the training rows in their sorted order."""
    known = rows.select(column).distinct()
    return known.select(column, F.row_number().over(Window.orderBy(column)).alias(code))


def categorical_codes_of(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Site and month codes fitted on training rows; 0 for categories unseen there."""
    out = distinct_requests(requests)
    for column, code in (("site_id", "site_code"), ("issue_month", "month_code")):
        out = out.join(_codes(rows, column, code), column, "left")
    return out.select("site_id", "issue_date", *[F.coalesce(c, F.lit(0)).alias(c)
                                                 for c in ("site_code", "month_code")])


def instance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row: recent-year weight x scaled per-site median volume."""
    return instance_weights_of(training_rows(Tables(spark, data_dir)))


def group_stratified_folds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Five folds keeping each site-decade together and spreading each site."""
    return assign_folds(training_rows(Tables(spark, data_dir)), N_FOLDS, seed) \
        .select("site_id", "issue_date", "fold")


def site_normalization_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site and global mean/std of the target and the volume history features."""
    rows = normalization_rows(Tables(spark, data_dir))
    return fit_normalizer(to_long(rows, normalization_features()))


def site_normalization_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized features: clipped z-scores, target divided by the site mean."""
    rows = normalization_rows(Tables(spark, data_dir))
    long = to_long(rows, normalization_features())
    return apply_normalizer(long, fit_normalizer(long))


def inverse_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized target used as three predictions, mapped back to volume units."""
    rows = normalization_rows(Tables(spark, data_dir))
    long = to_long(rows, normalization_features())
    stats = fit_normalizer(long)
    norm = apply_normalizer(long, stats).where(F.col("feature") == TARGET)
    site = stats.where(F.col("site_id").isNotNull() & (F.col("feature") == TARGET)) \
        .select("site_id", "mean", "std")
    pred = F.array(F.col("value"), F.col("value"), F.col("value"))
    return (norm.join(site, "site_id", "left")
            .select("site_id", "issue_date",
                    inverse_normalizer(pred, "md", F.col("mean"), F.col("std")).alias("pred")))


def quantile_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """roll_mean5 mapped to its empirical distribution position and back."""
    t = Tables(spark, data_dir)
    hist = volume_history_of(t.forecast_requests, t.monthly_flow)
    # the reference table (1001 quantiles) rides along as a column: a scalar subquery may
    # not appear inside the lambdas that search it
    with_refs = hist.withColumn("_refs", reference_quantiles(hist, "roll_mean5"))
    u = to_uniform(F.col("roll_mean5"), F.col("_refs"))
    return (with_refs.withColumn("u", u)
            .select("site_id", "issue_date", "u",
                    from_uniform(F.col("u"), F.col("_refs")).alias("back")))


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site and issue-month codes fitted on training rows; unseen values get 0."""
    t = Tables(spark, data_dir)
    return categorical_codes_of(t.forecast_requests, training_rows(t))


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows without outlying volumes, scaled by site, global and basin-area statistics."""
    t = Tables(spark, data_dir)
    return prepared_rows_of(training_rows(t), t.river_sites)
