"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def on_all_partitions(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as the session has shuffle partitions.

    Adaptive execution merges partitions by their compressed size.  Ids, dates and outlines compress to a
    fraction of what they need in memory or of the work they make, so it would merge far too many."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
