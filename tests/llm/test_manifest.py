"""Dataset manifests against a plain tree of digests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm import manifest

SCHEMA = "doc_id long, lang string, text string, digest string"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the leaves, and what stands before and after each of them on each level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[k:k + 8] for k in range(0, len(leaves), 8)]
        for path, place in zip(paths, at):
            run = runs[place // 8]
            path.append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
        leaves, at = [_hash(*run) for run in runs], [place // 8 for place in at]
    return leaves[0], paths


def _expected(rows: list[tuple], received: list[tuple]) -> list[tuple]:
    order = sorted(range(len(rows)), key=lambda k: (
        rows[k][1] is not None, rows[k][1] or "", rows[k][0] is not None, rows[k][0] or 0, _leaf(*rows[k][:3])))
    langs = list(dict.fromkeys(rows[k][1] for k in order))
    trees = {lang: [k for k in order if rows[k][1] == lang] for lang in langs}
    built = {lang: _tree([_leaf(*rows[k][:3]) for k in members]) for lang, members in trees.items()}
    root, tops = _tree([built[lang][0] for lang in langs])
    out = []
    for lang, top in zip(langs, tops):
        for k, path in zip(trees[lang], built[lang][1]):
            folded = _leaf(*received[k][:3])
            for before, after in path + top:
                folded = _hash(before, folded, after)
            proof = _hash(*(before + after for before, after in path + top))
            out.append((rows[k][0], _leaf(*rows[k][:3]), built[lang][0], root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 1, "": 8}, {"en": 600, "é": 65, "de": 513, None: 3}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    """Ids, texts and groups are made up, some null, empty or repeated."""
    random = np.random.default_rng(3)
    rows = [(int(random.integers(0, 10 ** 12)), lang, "Text %d" % k if k % 7 else None, "x")
            for lang, size in sizes.items() for k in range(size)]
    rows += [(None, next(iter(sizes)), "", None), rows[0], (rows[0][0], rows[0][1], "other", "x")]
    received = [(i, lang, t.lower() if t and i and i % 3 == 0 else t, d) for i, lang, t, d in rows]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    lowered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.verified_rows(frame, ["doc_id", "lang", "text"], {"text": lowered}).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(rows, received), key=str)


def test_many_groups_have_a_tree_of_their_own(spark):
    rows = [(k, f"group {k}", "text", "") for k in range(600)]
    got = manifest.verified_rows(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "text"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(rows, rows), key=str)
    assert all(row["verified"] for row in got)


def test_empty_table_gives_no_rows(spark):
    assert manifest.verified_rows(spark.createDataFrame([], SCHEMA), ["doc_id", "text"]).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_layout_gives_each_node_its_own_place(levels):
    places = manifest.layout(levels)
    assert [len(p) for p in places] == [8 ** k for k in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(sum(map(len, places))))
