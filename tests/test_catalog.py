"""The site catalog and grid rings against plain evaluations."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from freshet.plans import catalog
from freshet.tables import Tables


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_catalog_lists_near_and_overlapping_divisions(spark, which, request):
    d = request.getfixturevalue(which)
    got = catalog.build_site_catalog(spark, d).toPandas().set_index("site_id")
    near = catalog.site_division_assignment(spark, d).toPandas().set_index("site_id").cd
    overlap = catalog.basin_division_overlap(spark, d).toPandas().groupby("site_id").division.apply(sorted)
    sites = pd.read_parquet(os.path.join(d, "river_sites.parquet")).set_index("site_id")
    assert set(got.index) == set(sites.index[sites.longitude >= -130])
    for site, row in got.iterrows():
        assert list(row.cd) == list(near[site])
        assert list(row.cd_original) == overlap.get(site, [])
        for mine, raw in {"usgs_id": "usgs_id", "latitude": "latitude", "basins_area": "basin_area_km2",
                          "season_end_month": "season_end_month"}.items():
            assert row[mine] == sites.loc[site, raw] or pd.isna(row[mine]) and pd.isna(sites.loc[site, raw])
    assert got.cd.map(len).max() > 1 and got.cd_original.map(len).max() > 0


def test_catalog_is_written_once_and_shared(spark, sf_tiny):
    one, other = (catalog.shared_site_catalog(Tables(spark, sf_tiny)) for _ in range(2))
    assert one is other and one.count() > 0
