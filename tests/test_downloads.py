"""Station-years still to be fetched."""

from __future__ import annotations

import pytest

from freshet.plans import catalog, oracles
from tests.oracle_compare import assert_same_rows, run_duckdb


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_pending_units_are_linked_active_and_without_data(spark, which, request, scratch):
    d = request.getfixturevalue(which)
    got = catalog.pending_station_downloads(spark, d, out_path=scratch + "/links").toPandas()
    linked = set(catalog.station_basin_links(spark, d).toPandas().station_id)
    want = run_duckdb(oracles.expand("SELECT * FROM /*@_station_years_without_data*/"), d)
    assert_same_rows(got, want[want.station_id.isin(linked)], ["station_id", "fy"])
    assert len(got) > 0
    links = spark.read.parquet(scratch + "/links")
    assert set(links.columns) == {"site_id", "station_id", "in_basin"} and links.count() > 0


def test_years_and_stored_units_are_options(spark, sf_small):
    every = catalog.pending_station_downloads(spark, sf_small, years=(2020, 2021), skip_existing=False)
    pending = catalog.pending_station_downloads(spark, sf_small, years=(2020, 2021))
    assert {r.fy for r in every.collect()} == {2020, 2021}
    assert every.count() > pending.count()
