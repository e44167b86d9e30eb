"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string"


def _vectors(count: int, size: int, seed: int) -> list[tuple]:
    """Made-up vectors in loose clusters, with ties, repeated rows and rows that take no part."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, size))
    rows = [(i, (centres[i % 6] + random.normal(size=size)).round(1).tolist(), int(random.integers(0, 4)), "x")
            for i in range(count)]
    rows += [(count + i, rows[5 * i][1], rows[5 * i][2], None) for i in range(20)]
    rows += [(count + 30, None, 1, ""), (count + 31, rows[0][1], None, ""), (count + 32, [], 1, ""),
             (count + 33, [math.nan] * size, 1, ""), (count + 34, [None] + [1.0] * (size - 1), 1, ""),
             (count + 35, [math.inf] + [1.0] * (size - 1), 1, ""), (None, rows[0][1], 1, ""),
             (count + 36, [1.0, 2.0], 1, ""), (count + 40, [0.0] * size, 1, "")]
    return rows


def _every_pair(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    kept = [(i, tuple(math.floor(256 * x) for x in v), g) for i, v, g, _ in rows
            if i is not None and g is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, v, g in kept:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, h) for j, w, h in kept if j != i and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == g][:positives]:
            good = [s for s in scored if s[2] != g and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found |= {(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(good, 1)}
    return found


@pytest.mark.parametrize("size", [3, 64, 70])
def test_finds_the_negatives_of_scoring_every_pair(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "BLOCK", 50)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    monkeypatch.setattr(negatives, "SLOT", 2)
    rows = _vectors(400, size, seed=size)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == _every_pair(rows, 20, 5, 10) != set()


def test_intervals_hold_the_true_score():
    random = np.random.default_rng(1)
    vectors = random.integers(-300, 300, (200, 40))
    codes, aligned, rest = negatives.encode(vectors)

    class Row:
        no, a_id, a_grp, a_steps = 0, np.arange(10), np.array(["a"] * 10), vectors[:10].ravel()
        at, of, of_score = np.arange(10), np.zeros(10, int), np.zeros(10, int)

    middle, width = negatives.Anchors(Row, True, 5, None).intervals(codes, aligned, rest)
    assert (np.abs(vectors[:10] @ vectors.T - middle) <= width).all()


def test_tables_without_partners_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, ""), (0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert negatives.hard_negatives(alone, F.lit(True)).count() == 0
