"""Merkle manifest of a dataset: trees of digests, stored in blocks of van Emde Boas layout."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.common import saved, stored

FAN = 8                                   # nodes that share a parent
HEIGHT = 3                                # levels between the leaves of a block and its root
BLOCK = FAN ** HEIGHT
HEX = 64                                  # characters of a digest
STEPS = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


@lru_cache
def layout(levels: int) -> tuple[np.ndarray, ...]:
    """Addresses of the nodes of a complete tree, one array for each level from the root down.

    The upper half of the levels is stored first, then one after another the subtrees that hang
    from it, each of them laid out in the same way.  A walk from a leaf to the root thus stays
    within few stretches of memory, whatever the size of a page or cache line.
    """
    if levels == 1:
        return (np.zeros(1, np.int64),)
    top, low = layout(levels // 2), layout(levels - levels // 2)
    first, size = sum(map(len, top)), sum(map(len, low))
    starts = first + size * np.arange(FAN * len(top[-1]))
    return top + tuple((starts[:, None] + places).ravel() for places in low)


def _digest(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


def _height(width: int) -> int:
    """Levels above the leaves of a block in a tree of ``width`` leaves."""
    height = 0
    while height < HEIGHT and FAN ** height < width:
        height += 1
    return height


def build_block(leaves: list[bytes], height: int) -> np.ndarray:
    """The nodes of a block at their addresses; places without a node stay empty."""
    places = layout(height + 1)
    tree = np.zeros(sum(map(len, places)), f"S{HEX}")
    tree[places[height][:len(leaves)]] = leaves
    count = len(leaves)
    for level in range(height, 0, -1):
        for parent in range(-(-count // FAN)):
            run = tree[places[level][parent * FAN:min(count, parent * FAN + FAN)]]
            tree[places[level - 1][parent]] = _digest(b"".join(run.tolist()))
        count = -(-count // FAN)
    return tree


def siblings(tree: np.ndarray, height: int, leaf: int) -> list[tuple[bytes, bytes]]:
    """What stands before and after a leaf and each of its ancestors below the block's root."""
    places, steps = layout(height + 1), []
    for level in range(height, 0, -1):
        start = leaf // FAN * FAN
        run = tree[places[level][start:start + FAN]].tolist()
        steps.append((b"".join(run[:leaf - start]), b"".join(run[leaf - start + 1:])))
        leaf //= FAN
    return steps


def fold(digest: bytes, steps: list[tuple[bytes, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for before, after in steps:
        digest = _digest(before + digest + after)
    return digest


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, counted from 0 in each tree by the given order, and the tree's ``width``.

    The rows are dealt out by ranges of tree and order, sorted and stored, so that each stored part
    holds a run of them; only the sizes of these runs are summed up.
    """
    runs = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "leaves") \
        .withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = (runs.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", F.sum("n").over(tree).alias("width"), (before - F.col("first")).alias("shift")))
    return (runs.join(starts, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def build_blocks(nodes: DataFrame) -> list[DataFrame]:
    """All blocks above the ``nodes`` (``tree, place, width, digest``), the lowest first.

    Each pass joins up to ``FAN ** HEIGHT`` neighbouring nodes in one block; the roots of the blocks
    are the nodes of the next pass, until each tree has a single one.
    """
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        first = group.iloc[0]
        tree = build_block([d.encode() for d in group["digest"]], _height(first["width"]))
        return pd.DataFrame({"tree": [first["tree"]], "block": [first["place"] // BLOCK], "width": [first["width"]],
                             "nodes": [tree.tobytes()], "digest": [tree[0].decode()]})

    widest, passes = nodes.agg(F.max("width")).first()[0] or 0, []
    while not passes or widest > 1:
        passes.append(stored(
            nodes.select("tree", "place", "width", "digest", F.expr(f"place div {BLOCK}").alias("block"))
            .groupBy("tree", "block")
            .applyInPandas(build, "tree string, block long, width long, nodes binary, digest string"), "manifest"))
        nodes = passes[-1].select("tree", F.col("block").alias("place"), "digest",
                                  F.ceil(F.col("width") / BLOCK).cast("long").alias("width"))
        widest = -(-widest // BLOCK)
    return passes


def _steps(above) -> list[tuple[bytes, bytes]]:
    return [(step["before"].encode(), step["after"].encode()) for step in above]


def hand_down(blocks: DataFrame) -> DataFrame:
    """The siblings above each leaf of the blocks: its own in the block, then those ``above`` it."""
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                tree, height = np.frombuffer(row.nodes, f"S{HEX}"), _height(row.width)
                count = min(BLOCK, row.width - row.block * BLOCK)
                yield pd.DataFrame({
                    "tree": row.tree, "block": np.arange(count) + row.block * BLOCK, "subroot": row.subroot,
                    "above": [[{"before": a.decode(), "after": b.decode()}
                               for a, b in siblings(tree, height, leaf) + _steps(row.above)] for leaf in range(count)]})

    return blocks.select("tree", "block", "width", "nodes", "subroot", "above").mapInPandas(
        expand, f"tree string, block long, subroot string, above {STEPS}")


def prove(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """The digest of each leaf's siblings up to the root, and the root that follows from ``received``."""
    def check(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        one = block.iloc[0]
        tree, height, above = np.frombuffer(one["nodes"], f"S{HEX}"), _height(one["width"]), _steps(one["above"])
        steps = [siblings(tree, height, place % BLOCK) + above for place in rows["place"]]
        return pd.DataFrame({
            "id": rows["id"], "leaf": rows["digest"], "subroot": one["subroot"],
            "proof": [sha256(b"".join(a + b for a, b in s)).hexdigest() for s in steps],
            "folded": [fold(d.encode(), s).decode() for d, s in zip(rows["received"], steps)]})

    leaves = leaves.withColumn("block", F.expr(f"place div {BLOCK}"))
    return (leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            .applyInPandas(check, "id string, leaf string, subroot string, proof string, folded string"))


def verified_rows(rows: DataFrame, columns: list[str], received: dict[str, Column] | None = None,
                  id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Build the manifest of a dataset and verify each row against it.

    A leaf is the digest of a row's ``columns``.  The leaves of each group are ordered by id and
    joined ``FAN`` by ``FAN`` until one node remains, the group's subroot; the subroots, ordered by
    group with null first, are joined likewise to the root.  ``received`` gives columns of ``rows``
    that hold a value as it came back from a copy; the root is folded again from the received row
    and the siblings stored in the manifest.

    The nodes are stored in blocks of up to ``FAN ** HEIGHT`` leaves, whose roots are the leaves of the
    blocks above.  No task holds more than one block and its leaves, whatever the sizes of the groups.

    Returns per row: the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all its siblings),
    ``folded_root`` and ``verified``, true if that is the root.  Null ids and values have a digest like any
    other; rows that share an id are ordered by digest.  An empty table gives no rows.
    """
    now = {c: (received or {}).get(c, rows[c]) for c in columns}
    group = rows[group_col].cast("string")
    leaves = numbered(rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), rows[id_col].alias("number"),
        rows[id_col].cast("string").alias("id"), row_digest(*(rows[c] for c in columns)).alias("digest"),
        row_digest(*now.values()).alias("received")), "number", "digest")
    passes = build_blocks(leaves)

    subroots = numbered(passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    upper = build_blocks(subroots)
    nothing = F.array().cast(STEPS)
    above = upper[-1].select("tree", "block", F.lit("").alias("subroot"), nothing.alias("above"))
    for blocks in reversed(upper):
        above = hand_down(blocks.join(above, ["tree", "block"]))
    above = saved(subroots.join(above.withColumnRenamed("block", "place").drop("tree", "subroot"), "place")
                  .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"),
                          F.col("digest").alias("subroot"), "above"))
    for blocks in reversed(passes[1:]):
        above = hand_down(blocks.join(above, ["tree", "block"]))
    proven = prove(leaves, passes[0].join(above, ["tree", "block"]))
    return (proven.withColumn("root", upper[-1].select("digest").scalar()).select(
        F.col("id").cast(rows.schema[id_col].dataType).alias(id_col), "leaf", "subroot", "root",
        F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified")))
