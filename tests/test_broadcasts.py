"""Sites by date grow with the input, so no job may send them whole to every executor."""

import datetime as dt
import os

import pytest

from freshet.plans import scoring, spine, stations, training

# Made-up tables for these plans.
TABLES = {
    "river_sites": ("site_id string, latitude double, longitude double, elevation_ft double, season_start_month int, "
                    "season_end_month int, basin_area_km2 double, basin_outline array<struct<lon double, lat double>>",
                    [("a", 40.0, -110.0, 100.0, 4, 7, 5.0, None)]),
    "monthly_flow": ("site_id string, forecast_year int, year int, month int, volume double", [(f"site {i}", 2012, 2012, 1, i / 7) for i in range(4000)]),
    "seasonal_volume": ("site_id string, year int, volume double", [(f"site {i}", 2012, i / 7) for i in range(4000)]),
    "station_meta": ("station_id string, network string, station_name string, state string, latitude double, "
                     "longitude double, elevation_ft string, begin_date date, end_date date",
                     [("1:CO:SNTL", "SNTL", "x", "CO", 40.1, -110.0, "200", dt.date(2000, 1, 1), dt.date(2100, 1, 1))]),
    "snow_daily": ("station_file string, date date, wteq_daily double, snwd_daily double, prec_daily double, "
                   "tmax_daily double, tmin_daily double, tavg_daily double",
                   [("FY2012/1_CO_SNTL.csv", dt.date(2012, 2, 28), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)]),
    "forecast_requests": ("site_id string, issue_date date", [("a", dt.date(2012, 3, 1))]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")     # above the size of the sites and requests, below that of the flow and volumes
    yield folder
    spark.conf.set(limit, before)


def broadcasts(df) -> list[str]:
    """The part of the plan below each broadcast."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found.append("\n".join(lines[i + 1:end]))
    return found


JOBS = [
    training.instance_weights,
    training.inverse_normalization,
    training.categorical_codes,
    training.prepare_training_rows,
    training.site_normalization_apply,
    stations.snow_station_features_by_basin,
    scoring.fold_ensemble_weights,
    training.group_stratified_folds,
    spine.training_set_selection,
    training.site_normalization_fit,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_sites_by_date_are_not_broadcast(spark, tables, job):
    for part in broadcasts(job(spark, tables)):
        assert "forecast_year" not in part and "issue_date" not in part
