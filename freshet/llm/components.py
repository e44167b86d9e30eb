"""Connected components of a link table, by repeated joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it reaches.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, self-links and rows
    with a null do not matter.  The result has one row per node that is not the smallest of
    its component: ``node``, ``component``.  An empty table gives an empty result.

    Every node points to smaller ones.  In each round a node keeps its smallest target, its
    other targets are pointed to that one, and pointers are shortened by one jump, until
    nothing changes.  Both sides of each join are stored tables, so adaptive execution can
    split the rows of a node with very many links.
    """
    pointers = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    state = _state(pointers)
    while state[0]:
        lowest = saved(pointers.groupBy("node").agg(F.min("to").alias("low")))
        if lowest.count() == state[0]:       # one target each: only jumps are left
            lowered = pointers
        else:
            lowered = pointers.join(lowest, "node").select(
                F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                                  F.struct(F.col("to").alias("node"),
                                           F.col("low").alias("to")))).alias("p")
            ).select("p.*").where("node <> to").distinct()
        jump = lowest.select(F.col("node").alias("to"), "low")
        pointers = saved(lowered.join(jump, "to", "left")
                         .select("node", F.coalesce("low", "to").alias("to")).distinct())
        before, state = state, _state(pointers)
        if state == before:
            break
    return pointers.select("node", F.col("to").alias("component"))


def _state(pointers: DataFrame) -> tuple:
    """Number of pointers and a sum over them; both stay the same once all is settled."""
    row = pointers.agg(F.count("*"), F.sum(F.col("to").cast("decimal(38,0)"))).first()
    return row[0], row[1]
