"""The site x issue-date spine that every feature joins onto, and training-row selection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.tables import Tables

# Issue days of each month and the months of a forecast year that get forecasts.
ISSUE_DAYS = (1, 8, 15, 22)
ISSUE_MONTHS = tuple(range(1, 8))
# Sites west of this longitude are outside the forecast domain.
MIN_SITE_LONGITUDE = -130.0
CYCLE_LENGTHS = (2, 3, 4)
CYCLE_BASE_YEAR = 1800


def domain_sites(sites: DataFrame) -> DataFrame:
    return sites.where(F.col("longitude") >= MIN_SITE_LONGITUDE)


def many_rows(rows: DataFrame) -> DataFrame:
    """``rows``, which the next join merges instead of sending them to every executor.

    Spark judges a table by the size of its files.  Sites and dates compress to a few bits a row, and
    dates unfolded from a site have no file at all, so it would take millions of rows for a small table."""
    return rows.hint("merge")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Distinct (site_id, issue_date) pairs with their forecast year and month."""
    return (many_rows(requests.select("site_id", "issue_date").distinct())
            .withColumn("forecast_year", F.year("issue_date"))
            .withColumn("issue_month", F.month("issue_date")))


def site_years_of(sites: DataFrame, flow: DataFrame) -> DataFrame:
    """Every domain site in every forecast year present in ``flow``.

    The set of forecast years is a tiny calendar set, evaluated once as a scalar subquery, so no join
    between the site table and a date table is planned.
    """
    years = flow.select(F.array_sort(F.collect_set("forecast_year"))).scalar()
    return many_rows(domain_sites(sites).select(
        "site_id", "season_end_month", F.explode(years).alias("forecast_year")))


def with_issue_dates(site_years: DataFrame, *columns: str) -> DataFrame:
    """Each row of a site and forecast year unfolded to its issue dates; ``columns`` are kept."""
    offsets = F.array(*[F.struct(F.lit(m).alias("m"), F.lit(d).alias("d"))
                        for m in ISSUE_MONTHS for d in ISSUE_DAYS])
    return (site_years.withColumn("md", F.explode(offsets))
            .where(F.col("md.m") <= F.col("season_end_month"))
            .select("site_id",
                    F.make_date("forecast_year", F.col("md.m"), F.col("md.d")).alias("issue_date"),
                    F.col("forecast_year").cast("int").alias("forecast_year"),
                    F.col("md.m").cast("int").alias("issue_month"), *columns))


def issue_date_spine_of(sites: DataFrame, flow: DataFrame) -> DataFrame:
    """Every domain site x issue date of every forecast year present in ``flow``."""
    return with_issue_dates(site_years_of(sites, flow))


def training_rows_of(site_years: DataFrame, targets: DataFrame, cutoff: int = 1951) -> DataFrame:
    """Issue dates with a usable seasonal target: forecast_year >= cutoff and volume > 0.

    Targets belong to a site and year, so they are joined before years unfold to issue dates."""
    t = (targets.select("site_id", F.col("year").alias("forecast_year"), "volume")
         .where(F.col("volume") > 0))
    return with_issue_dates(site_years.where(F.col("forecast_year") >= cutoff)
                            .join(t, ["site_id", "forecast_year"], "inner"), "volume")


def cycle_features_of(issue_dates: DataFrame) -> DataFrame:
    """Year-in-cycle and one-term Fourier columns for 2, 3 and 4 year cycles."""
    y = F.year("issue_date")
    cols = [F.pmod(y - CYCLE_BASE_YEAR, F.lit(c)).cast("int").alias(f"yr_in_{c}")
            for c in CYCLE_LENGTHS]
    d = issue_dates.select("issue_date").distinct().select("issue_date", *cols)
    trig = []
    for c in CYCLE_LENGTHS:
        phase = F.col(f"yr_in_{c}") * (2.0 * math.pi / c)
        trig += [F.sin(phase).alias(f"sin_{c}"), F.cos(phase).alias(f"cos_{c}")]
    return d.select("issue_date", *[f"yr_in_{c}" for c in CYCLE_LENGTHS], *trig)


def issue_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site and issue date within each site's season, for training and scoring."""
    t = Tables(spark, data_dir)
    return issue_date_spine_of(t.river_sites, t.monthly_flow)


def training_set_selection(spark: SparkSession, data_dir: str, cutoff: int = 1951) -> DataFrame:
    """Spine rows joined with seasonal targets, kept from ``cutoff`` on with volume > 0."""
    t = Tables(spark, data_dir)
    return training_rows_of(site_years_of(t.river_sites, t.monthly_flow), t.seasonal_volume, cutoff)


def cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle position and Fourier terms per distinct requested issue date."""
    return cycle_features_of(Tables(spark, data_dir).forecast_requests)
