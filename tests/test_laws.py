"""Jobs whose result is stated by laws or error bounds, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from freshet.plans import quality, training
from freshet.sources.sensors import ingest_sensor_readings
from freshet.tables import Tables


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_folds_keep_groups_and_balance_sites(spark, which, request):
    d = request.getfixturevalue(which)
    rows = training.training_rows(Tables(spark, d)).toPandas()
    a = training.group_stratified_folds(spark, d).toPandas()
    b = training.group_stratified_folds(spark, d).toPandas()
    other = training.group_stratified_folds(spark, d, seed=7).toPandas()
    assert len(a) == len(rows) and a["fold"].between(0, 4).all()
    key = ["site_id", "issue_date"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    assert len(other) == len(a)
    m = a.merge(rows[["site_id", "issue_date", "forecast_year"]], on=key)
    m["decade"] = m["forecast_year"] // 10
    per_group = m.groupby(["site_id", "decade"])["fold"].nunique()
    assert (per_group == 1).all()
    groups = m.drop_duplicates(["site_id", "decade"])
    counts = (groups.groupby(["site_id", "fold"]).size().unstack(fill_value=0)
              .reindex(columns=range(5), fill_value=0))
    assert ((counts.max(axis=1) - counts.min(axis=1)) <= 1).all()


def _levels_of(x, refs, levels):
    """Mean of the left- and right-continuous interpolations (a run of equal references
    maps to the middle of its levels)."""
    left = np.interp(x, refs, levels)
    right = 1.0 - np.interp(-x, -refs[::-1], 1.0 - levels[::-1])
    return (left + right) / 2.0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quantile_transform_bounds(spark, which, request):
    from freshet.plans.history import volume_history_features
    d = request.getfixturevalue(which)
    hist = volume_history_features(spark, d).select("site_id", "issue_date", "roll_mean5") \
        .toPandas()
    got = training.quantile_transform(spark, d).toPandas().merge(hist, on=["site_id", "issue_date"])
    assert len(got) == len(hist)
    x = got["roll_mean5"].to_numpy(dtype=float)
    present = ~np.isnan(x)
    assert got.loc[~present, "u"].isna().all() and got.loc[~present, "back"].isna().all()
    levels = np.linspace(0.0, 1.0, 1001)
    refs = np.quantile(x[present], levels, method="linear")
    want = _levels_of(x[present], refs, levels)
    u = got.loc[present, "u"].to_numpy(dtype=float)
    assert np.all((u >= 0) & (u <= 1))
    assert np.max(np.abs(u - want)) <= 0.002
    back = got.loc[present, "back"].to_numpy(dtype=float)
    xs = x[present]
    inside = (xs >= refs[0]) & (xs <= refs[-1])
    np.testing.assert_allclose(back[inside], xs[inside], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_quartiles_rank_error(spark, which, request):
    d = request.getfixturevalue(which)
    clean = ingest_sensor_readings(spark, d).where("value IS NOT NULL") \
        .select("station_id", "sensor_num", "value").toPandas()
    got = quality.approx_sensor_quantiles(spark, d).toPandas()
    groups = {k: np.sort(g["value"].to_numpy(dtype=float))
              for k, g in clean.groupby(["station_id", "sensor_num"])}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        vals = groups[(r.station_id, r.sensor_num)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            pos = np.flatnonzero(vals == v) + 1            # 1-based ranks holding v
            assert len(pos) > 0
            assert np.min(np.abs(pos - q * n)) <= max(0.01 * n, 1.0), (r, q)
        assert r.lo == pytest.approx(r.q1 - 2 * (r.q3 - r.q1))
        assert r.hi == pytest.approx(r.q3 + 2 * (r.q3 - r.q1))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_distinct_stations_error(spark, which, request):
    d = request.getfixturevalue(which)
    t = Tables(spark, d)
    raw = t.sensor_obs.select("station_id", "obs_time", "value").toPandas()
    meta = t.station_meta.select("station_id", "network").toPandas()
    raw = raw[raw["value"].notna() & (raw["value"] != -9999.0)]
    raw["day"] = pd.to_datetime(raw["obs_time"], utc=True).dt.date
    exact = (raw.merge(meta, on="station_id").groupby(["network", "day"])["station_id"]
             .nunique().rename("exact").reset_index())
    got = quality.approx_active_stations(spark, d).toPandas()
    got["day"] = pd.to_datetime(got["day"]).dt.date
    m = exact.merge(got, on=["network", "day"], how="outer")
    assert m["exact"].notna().all() and m["n_stations"].notna().all()
    rel = (m["n_stations"] - m["exact"]).abs() / m["exact"]
    assert (rel <= 0.05).mean() >= 0.95
    assert math.isfinite(rel.max())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_inverse_normalization_returns_volume(spark, which, request):
    d = request.getfixturevalue(which)
    rows = training.normalization_rows(Tables(spark, d)).select("site_id", "issue_date",
                                                                 "volume").toPandas()
    got = training.inverse_normalization(spark, d).toPandas()
    m = got.merge(rows, on=["site_id", "issue_date"])
    assert len(m) == len(got) == len(rows) > 0
    for pred, vol in zip(m["pred"], m["volume"]):
        assert len(pred) == 3
        if pred[0] is not None and not np.isnan(pred[0]):
            np.testing.assert_allclose(np.asarray(pred, dtype=float), vol, rtol=1e-9)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_fold_ensemble_weights_sum_to_one(spark, which, request):
    from freshet.plans import scoring
    d = request.getfixturevalue(which)
    w = scoring.fold_ensemble_weights(spark, d).toPandas()
    assert set(w["family"]) == {"a", "b"} and (w["fold_weight"] > 0).all()
    np.testing.assert_allclose(w.groupby("family")["fold_weight"].sum().to_numpy(), 1.0)
    assert w["total_weight"].sum() == pytest.approx(1.0)
    fam = w.groupby("family")["total_weight"].sum()
    assert fam["a"] == pytest.approx(5 / 6) and fam["b"] == pytest.approx(1 / 6)
    # within a family, weights are inversely proportional to the fold errors: family b's
    # errors are a's times 1.1, so both families carry the same fold weights
    a = w[w.family == "a"].set_index("fold")["fold_weight"]
    b = w[w.family == "b"].set_index("fold")["fold_weight"]
    np.testing.assert_allclose(a.sort_index().to_numpy(), b.sort_index().to_numpy())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_basin_split_agrees_with_all_stations(spark, which, request):
    from freshet.plans import stations
    d = request.getfixturevalue(which)
    whole = stations.snow_station_features(spark, d).toPandas()
    split = stations.snow_station_features_by_basin(spark, d).toPandas()
    key = ["site_id", "issue_date"]
    assert set(split["station_group"]) <= {"in_basin", "out_basin"}
    assert not split.duplicated(key + ["station_group"]).any()
    # every station is in exactly one group: counts add up to the whole
    n = split.groupby(key)["n_stations"].sum().rename("n_split").reset_index()
    m = whole.merge(n, on=key, how="inner")
    assert (m["n_split"] == m["n_stations"]).all()
    # requests with one group only: the group's means are the whole means
    one = split.groupby(key).filter(lambda g: len(g) == 1)
    j = one.merge(whole, on=key, suffixes=("_g", "_w"))
    assert len(j) > 0
    for c in ("wteq_mean", "snwd_mean", "prec_mean", "tmax_mean", "tmin_mean", "tavg_mean"):
        np.testing.assert_allclose(j[f"{c}_g"].astype(float), j[f"{c}_w"].astype(float),
                                   rtol=1e-9, equal_nan=True, err_msg=c)
