"""Near-duplicate embedding vectors through a pivot-permutation index."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import local_roots, saved, table
from freshet.llm.components import connected_components

MOST_PIVOTS = 1024


def usable(vector):
    """True for vectors that have a direction: not null, finite in every component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(vectors: DataFrame, least: float = 0.93, prefix: int = 8, posted: int = 4,
                   shared: int = 2, block: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of one group whose cosine is ``least`` or more, and group them by links.

    Reference points (pivots) come from a hash-ordered sample of the vectors, well apart from
    each other; their number is at most the square root of the number of distinct vectors,
    from 16 to ``MOST_PIVOTS``, and the sample is four times that.  Each vector is
    described by its ``prefix`` nearest pivots in order of nearness, and entered in the
    inverted lists of the first ``posted`` of them.  Vectors that meet in a list and share at
    least ``shared`` pivots of their descriptions are verified by the cosine in double
    precision, so no reported link is below the threshold; a link is missed only if two
    vectors have none of their first pivots in common.

    Equal vectors enter the index once.  A long list is cut into blocks of about ``block``
    vectors which are compared block by block in separate tasks; each gives a link count for
    every vector and links to the smallest id reached, never the pairs.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (smallest id
    reachable, its own included) and ``kept``.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, nor do rows with a null group or id, nor
    vectors of different lengths.  Rows that repeat an id count as separate vectors of one
    group.  An empty table gives an empty result.
    """
    rows = vectors.select(
        vectors[id_col].cast("long").alias("vec_id"), vectors[group_col].cast("string").alias("grp"),
        F.transform(vectors[vector_col], lambda x: x.cast("double")).alias("vector"))
    rows = rows.withColumn("ok", usable(F.col("vector")) & F.col("grp").isNotNull()
                           & F.col("vec_id").isNotNull())
    distinct = saved(rows.where("ok").groupBy("grp", "vector")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .withColumn("key", F.xxhash64("grp", "vector")))
    number = min(MOST_PIVOTS, max(16, math.isqrt(distinct.count())))
    pivots = _spread([np.array(r[0]) for r in distinct.orderBy("key", "id").limit(4 * number)
                      .select("vector").collect()], number)

    lists = saved(distinct.mapInPandas(
        lambda batches: (part for b in batches for part in _describe(b, pivots, prefix)),
        "grp string, size int, id long, key long, copies long, unit array<double>, near array<int>")
        .withColumn("pivot", F.explode(F.slice("near", 1, posted))))
    keys = ["grp", "size", "pivot"]
    lengths = saved(lists.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")))
    cells = (lists.join(lengths, keys)
             .withColumn("own", F.pmod("key", "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("one", F.least("own", "other"))
             .withColumn("two", F.greatest("own", "other"))
             .repartition(*keys, "one", "two"))  # not by the join's keys, which hold a whole list

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return _compare(cell, least, shared, posted)

    met = saved(cells.groupBy(*keys, "one", "two")
                .applyInPandas(compare, "id long, key long, links long, root long"))
    counts = met.groupBy("key", "id").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (distinct.join(counts, ["key", "id"], "left")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("grp", "vector", F.lit(True).alias("ok"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return (rows.join(known, ["ok", "grp", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _spread(sample: list[np.ndarray], number: int, most: float = 0.6) -> list[np.ndarray]:
    """The first vectors of a sample that are no closer to each other than a cosine of ``most``.

    Without this a crowd of near copies would fill the pivots, and its members would each
    have other pivots nearest.
    """
    pivots: list[np.ndarray] = []
    for vector in sample:
        vector = _unit(vector[None])[0]
        like = [p for p in pivots if len(p) == len(vector)]
        if len(pivots) < number and (not like or (np.stack(like) @ vector).max() < most):
            pivots.append(vector)
    return pivots


def _describe(batch: pd.DataFrame, pivots: list[np.ndarray], prefix: int):
    """Add each vector's nearest pivots in order; -1 stands for a length that no pivot has."""
    for size, part in batch.groupby(batch["vector"].map(len)):
        unit = _unit(np.stack(part["vector"].to_numpy()))
        own = [k for k, p in enumerate(pivots) if len(p) == size]
        if own:
            near = np.argsort(-(unit @ np.stack([pivots[k] for k in own]).T), axis=1, kind="stable")
            near = np.array(own)[near[:, :prefix]]
        else:
            near = np.full((len(part), 1), -1)
        yield pd.DataFrame({"grp": part["grp"], "size": size, "id": part["id"], "key": part["key"],
                            "copies": part["copies"], "unit": list(unit), "near": list(near)})


def _compare(cell: pd.DataFrame, least: float, shared: int, posted: int) -> pd.DataFrame:
    """Count and join the links between two blocks of an inverted list, or within one."""
    one, two = (cell[cell["own"] == cell[c].iat[0]].sort_values("key") for c in ("one", "two"))
    same = cell["one"].iat[0] == cell["two"].iat[0]
    if one.empty or two.empty:
        return pd.DataFrame({"id": [], "key": [], "links": [], "root": []}, dtype="int64")
    near, near2 = (np.stack(x["near"].to_numpy()).astype(np.int64) for x in (one, two))
    names, codes = np.unique(np.concatenate([near.ravel(), near2.ravel()]), return_inverse=True)
    marks = np.zeros((len(one) + len(two), len(names)), np.float32)
    marks[np.repeat(np.arange(len(marks)), near.shape[1]), codes] = 1
    common = marks[:len(one)] @ marks[len(one):].T
    i, j = np.nonzero(common >= min(shared, near.shape[1]))
    if same:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return pd.DataFrame({"id": [], "key": [], "links": [], "root": []}, dtype="int64")
    unit, unit2 = np.stack(one["unit"].to_numpy()), np.stack(two["unit"].to_numpy())
    near_enough = np.concatenate([
        np.einsum("nd,nd->n", unit[i[k:k + 50_000]], unit2[j[k:k + 50_000]]) >= least
        for k in range(0, len(i), 50_000)])
    i, j = i[near_enough], j[near_enough]
    # a pair that meets in several lists counts in that of its lowest common pivot
    both = (near[i, :posted, None] == near2[j, None, :posted]).any(axis=2)
    first = np.where(both, near[i, :posted], np.iinfo(np.int64).max).min(axis=1)
    i, j = i[first == cell["pivot"].iat[0]], j[first == cell["pivot"].iat[0]]

    rows = pd.concat([one, two])
    ids, index = np.unique(rows["id"].to_numpy(), return_inverse=True)
    root = local_roots(len(ids), index[i], index[len(one) + j])
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, i, two["copies"].to_numpy()[j])
    np.add.at(links, len(one) + j, one["copies"].to_numpy()[i])
    found = pd.DataFrame({"id": rows["id"], "key": rows["key"], "links": links,
                          "root": ids[root[index]]})
    return found[found["links"] > 0]


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors of equal label with a cosine of 0.93 or more."""
    return linked_vectors(table(spark, data_dir, "embeddings"), least=0.93)
