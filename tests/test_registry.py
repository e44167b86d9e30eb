"""Last-row registry summaries against pandas rolling / ewm evaluated on each history."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from freshet.plans.history import naturalized_flow_reader, timeseries_feature_registry


def _autocorr(s: pd.Series):
    x, y = s.to_numpy()[1:], s.to_numpy()[:-1]
    ok = ~np.isnan(x) & ~np.isnan(y)
    if ok.sum() < 3:
        return np.nan
    x, y = x[ok], y[ok]
    sx, sy = x.std(), y.std()
    if sx * sy == 0:
        return np.nan
    return float(((x - x.mean()) * (y - y.mean())).mean() / (sx * sy))


def _bruteforce(history: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (site, issue), g in history.groupby(["site_id", "issue_date"]):
        g = g.sort_values(["year", "month", "volume"], na_position="first")
        s = g["volume"].astype(float).reset_index(drop=True).iloc[-100:]
        last6 = s.iloc[-6:].dropna()
        out.append({
            "site_id": site, "issue_date": issue,
            "volume_last": s.iloc[-1],
            "volume_max3": s.rolling(3, min_periods=1).max().iloc[-1],
            "volume_mean6": s.rolling(6, min_periods=1).mean().iloc[-1],
            "volume_std6": s.rolling(6, min_periods=2).std().iloc[-1],
            "volume_ewm3": s.ewm(span=3, adjust=True, ignore_na=False).mean().iloc[-1],
            "volume_count6": s.rolling(6, min_periods=0).count().iloc[-1],
            "volume_autocorr1": _autocorr(s),
            "volume_range6": (last6.max() - last6.min()) if len(last6) else np.nan,
        })
    return pd.DataFrame(out)


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_registry_matches_pandas_windows(spark, which, request):
    d = request.getfixturevalue(which)
    hist = naturalized_flow_reader(spark, d).toPandas()
    want = _bruteforce(hist).sort_values(["site_id", "issue_date"]).reset_index(drop=True)
    got = (timeseries_feature_registry(spark, d).toPandas()
           .sort_values(["site_id", "issue_date"]).reset_index(drop=True))
    assert len(got) == len(want) > 0
    assert (got["site_id"] == want["site_id"]).all()
    for c in want.columns[2:]:
        np.testing.assert_allclose(got[c].astype(float).to_numpy(),
                                   want[c].astype(float).to_numpy(),
                                   rtol=1e-9, atol=1e-9, equal_nan=True, err_msg=c)
