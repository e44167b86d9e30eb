"""Submission steps fail the job on incomplete or invalid forecasts."""

from __future__ import annotations

import os

import pytest

from freshet.plans.scoring import failing_unless_ok, submission_check_of, write_submission

SCHEMA = "site_id string, issue_date date, volume_10 double, volume_50 double, volume_90 double"


def _forecasts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_write_submission_rejects_null_forecast(spark, scratch):
    import datetime as dt
    good = [("a", dt.date(2020, 1, 1), 1.0, 2.0, 3.0)]
    write_submission(_forecasts(spark, good), os.path.join(scratch, "ok"))
    assert spark.read.option("header", True).csv(os.path.join(scratch, "ok")).count() == 1
    bad = good + [("b", dt.date(2020, 1, 8), None, 2.0, 3.0)]
    with pytest.raises(Exception, match="invalid forecast"):
        write_submission(_forecasts(spark, bad), os.path.join(scratch, "bad"))


def test_check_fails_when_a_request_is_missing(spark):
    import datetime as dt
    reqs = spark.createDataFrame([("a", dt.date(2020, 1, 1)), ("b", dt.date(2020, 1, 8))],
                                 "site_id string, issue_date date")
    full = _forecasts(spark, [("a", dt.date(2020, 1, 1), 1.0, 2.0, 3.0),
                              ("b", dt.date(2020, 1, 8), 1.0, 2.0, 3.0)])
    assert failing_unless_ok(submission_check_of(reqs, full)).first()["ok"] is True
    partial = _forecasts(spark, [("a", dt.date(2020, 1, 1), 1.0, 2.0, 3.0)])
    with pytest.raises(Exception, match="submission check failed"):
        failing_unless_ok(submission_check_of(reqs, partial)).collect()
