"""The affix join helper against pandas merges of small frames with colliding names."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from freshet.operators.joins import join_with_affixes, suffix_common_columns

LEFT = [("a", 1, 10.0, "x"), ("a", 1, 11.0, "y"), ("b", 2, None, "z"), (None, 3, 5.0, "w"),
        ("c", 4, 7.0, None)]
RIGHT = [("a", 1, 1.5, 100), ("b", 2, 2.5, None), ("b", 2, 3.5, 300), (None, 3, 9.0, 400),
         ("d", 5, 4.0, 500)]
LSCHEMA = "site string, k int, value double, tag string"
RSCHEMA = "site string, k int, value double, n int"


def _pd(rows, cols):
    return pd.DataFrame(rows, columns=cols)


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_suffixes_match_pandas_merge(spark, how):
    left = spark.createDataFrame(LEFT, LSCHEMA)
    right = spark.createDataFrame(RIGHT, RSCHEMA)
    got = join_with_affixes(left, right, ["site", "k"], how, suffixes=("_a", "_b")).toPandas()
    assert list(got.columns) == ["site", "k", "tag", "n", "value_a", "value_b"]
    lp = _pd(LEFT, ["site", "k", "value", "tag"])
    rp = _pd(RIGHT, ["site", "k", "value", "n"])
    # SQL equality never matches null keys; pandas would, so drop them from the inner part
    want = lp.dropna(subset=["site"]).merge(rp.dropna(subset=["site"]), on=["site", "k"],
                                            how=how, suffixes=("_a", "_b"))
    if how in ("left", "outer"):
        want = pd.concat([want, lp[lp.site.isna()].rename(columns={"value": "value_a"})])
    if how in ("right", "outer"):
        want = pd.concat([want, rp[rp.site.isna()].rename(columns={"value": "value_b"})])
    want = want[list(got.columns)]

    def canon(df):
        def v(x):
            if x is None or (not isinstance(x, str) and pd.isna(x)):
                return None
            return float(x) if isinstance(x, (int, float, np.number)) else x
        return sorted((tuple(v(x) for x in row) for row in df.itertuples(index=False)), key=repr)
    assert canon(got) == canon(want)


def test_prefixes_and_keep(spark):
    left = spark.createDataFrame(LEFT, LSCHEMA)
    right = spark.createDataFrame(RIGHT, RSCHEMA)
    pre = join_with_affixes(left, right, "k", prefixes=("l_", "r_"))
    assert pre.columns == ["k", "tag", "n", "l_site", "r_site", "l_value", "r_value"]
    kept = join_with_affixes(left, right, ["site", "k"], "left", keep="right")
    assert kept.columns == ["site", "k", "tag", "n", "value"]
    rows = {(r.site, r.tag): r.value for r in kept.collect()}
    assert rows[("a", "x")] == 1.5 and rows[("b", "z")] in (2.5, 3.5)
    assert rows[("c", None)] is None
    assert kept.count() == 6   # b matches twice on the right


def test_suffix_common_columns(spark):
    left = spark.createDataFrame(LEFT, LSCHEMA)
    right = spark.createDataFrame(RIGHT, RSCHEMA)
    a, b = suffix_common_columns(left, right)
    assert a.columns == ["site_x", "k_x", "value_x", "tag"]
    assert b.columns == ["site_y", "k_y", "value_y", "n"]
    a, b = suffix_common_columns(left, right, ("_1", "_2"), common_only=False)
    assert a.columns == ["site_1", "k_1", "value_1", "tag_1"]
    assert b.columns == ["site_2", "k_2", "value_2", "n_2"]
