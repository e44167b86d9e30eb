"""Helpers shared by the corpus operators: table scans, packed rows, small union-find."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.session import ensure_checkpoint_dir, new_work_path

BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Hand rows to Python in batches of at most ``most`` bytes from now on.

    Python needs several times the size of a batch of texts, and Spark's own bound of 64 MB is large
    for workers that share an executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most))


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A ``mapInPandas`` function that gives freed memory back to the system once its rows are done.

    Spark keeps Python workers for later tasks.  What a task has freed stays with them, held for reuse by
    Arrow and the C library, while the other processes of the executor may need it.
    """
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # only the GNU library has it
        if trim:
            trim(0)
    return run


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a checkpoint in the cluster's shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``saved``, but as Parquet, which takes less room for large tables."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def every_column(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever characters their names hold."""
    return [df["`" + name.replace("`", "``") + "`"] for name in df.columns]


def packed(df: DataFrame, **keys: str) -> DataFrame:
    """The rows of ``df`` as one struct column ``row`` beside the given key columns.

    Whatever the columns of ``df`` are called, they cannot clash with those of a table that
    is joined by the keys; ``select("row.*")`` gives them back.
    """
    return df.select(*(df[c].alias(name) for name, c in keys.items()),
                     F.struct(*every_column(df)).alias("row"))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` items reaches over the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low
