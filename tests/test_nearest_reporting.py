"""The nearest stations with reports, where most of the near ones have none."""

import datetime as dt

from freshet.plans.stations import nearest_reporting

DAYS = [dt.date(2020, 1, d) for d in (1, 8, 15)]


def test_requests_with_silent_neighbours_look_further(spark):
    """Made-up stations s00 to s11 by distance: all report on day 1, only far ones on day 2, none on day 3."""
    reqs = spark.createDataFrame([("a", d) for d in DAYS], "site_id string, issue_date date")
    stations = [f"s{i:02}" for i in range(12)]
    cand = spark.createDataFrame([("a", s, float(i)) for i, s in enumerate(stations)],
                                 "site_id string, station_id string, distance_km double")
    reports = spark.createDataFrame([(s, DAYS[0]) for s in stations] + [(s, DAYS[1]) for s in ("s01", "s09", "s10")],
                                    "station_id string, issue_date date")
    got = nearest_reporting(reqs, cand, reports, 2).collect()
    assert sorted((r["issue_date"], r["rank"], r["station_id"]) for r in got) == [
        (DAYS[0], 1, "s00"), (DAYS[0], 2, "s01"), (DAYS[1], 1, "s01"), (DAYS[1], 2, "s09")]
