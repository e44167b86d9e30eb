"""Requests grow with the sites, so no job may unfold them further on their way to the readings."""

import datetime as dt

from freshet.plans import history

ISSUE = dt.date(2020, 3, 1)


def _requests(spark):
    return spark.createDataFrame([("made-up site", ISSUE)], "site_id string, issue_date date")


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_requests_do_not_meet_each_day_of_discharge(spark):
    flow = spark.createDataFrame(
        [("made-up site", ISSUE - dt.timedelta(days=k), float(k)) for k in range(0, 800, 2)],
        "site_id string, obs_date date, discharge_cfs_mean double")
    found = history.discharge_features_of(_requests(spark), flow)
    joins = [line for line in _plan(found) if "Join" in line]
    assert len(joins) == 1 and "LeftSemi" in joins[0]
    row = found.first()
    assert (row.last_value, row.mean_7d, row.mean_30d) == (2.0, 4.0, 16.0)
    assert row.anomaly == 2.0 - 732.0         # February 28 has a value in 2018, but none in 2019
