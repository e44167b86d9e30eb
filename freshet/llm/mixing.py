"""Mixing of sources to target weights by a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freshet.llm.common import every_column, saved, table

GOLDEN = np.uint64(0x9E3779B97F4A7C15)    # 2**64 divided by the golden ratio
SLOTS_AT_ONCE = 4096
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``; no target exceeds ``most`` times its size.

    What a capped source leaves is shared among the others by weight, until none is above.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[k] for k in free)
        above = {k for k in free if left * weights[k] / total > most * sizes[k]}
        for k in above or free:
            targets[k] = float(most * sizes[k]) if above else left * weights[k] / total
        if not above:
            break
        left -= sum(targets[k] for k in above)
        free -= above
    return targets


def document_key(doc_id: Column, source: Column) -> Column:
    """Hash of an id within its source: sources may repeat each other's ids."""
    return F.xxhash64(doc_id, source.cast("string"), source.isNull())


def source_streams(docs: DataFrame, weights: tuple = (1, 2, 3), seed: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, list]:
    """Lay the documents of each source end to end in a shuffled, repeatable order.

    Returns a stored table with one row per document (``doc_id``, ``text_key``, ``nth`` among equal
    rows, ``size``, ``source``, ``source_no``, ``begin`` in its source's stream) and one
    (size, target) pair per source.

    The order is that of a hash.  Documents are dealt to the square root of their number of
    buckets by that hash; places are counted within a bucket and over the buckets' sums, so a
    source with most documents is still counted in many tasks.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_key"),
                       word_count(docs[text_col]).alias("size"),
                       docs[source_col].cast("string").alias("source"))
    rows = saved(rows.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text_key")))
    totals = sorted(((r["source"], r["size"]) for r in
                     rows.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in totals]
    targets = capped_targets(sizes, [weights[k % len(weights)] for k in range(len(totals))])
    numbers = docs.sparkSession.createDataFrame(
        [(name, k) for k, (name, _) in enumerate(totals)], "source string, source_no int")

    buckets = max(1, math.isqrt(rows.count()))
    rows = (rows.join(F.broadcast(numbers), rows["source"].eqNullSafe(numbers["source"]))
            .drop(numbers["source"]).withColumn("bucket", F.pmod("place", F.lit(buckets))))
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = sums.select("source_no", "bucket", (F.sum("words").over(
        Window.partitionBy("source_no").orderBy("bucket")) - F.col("words")).alias("before"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id", "text_key")
    placed = (rows.withColumn("upto", F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("nth", F.row_number().over(
            Window.partitionBy("source_no", "bucket", "place", "doc_id", "text_key").orderBy("size")))
        .join(before, ["source_no", "bucket"])
        .select("doc_id", "text_key", "nth", "size", "source", "source_no",
                (F.col("before") + F.col("upto") - F.col("size")).alias("begin")))
    return saved(placed), list(zip(sizes, targets))


def schedule(spark: SparkSession, targets: list[float], block: int) -> DataFrame:
    """Deal slots of ``block`` words to sources in proportion to their targets.

    Slot n stands at the fractional part of n times the golden ratio; the source in whose
    stretch of the cumulative weights that point lies takes the slot.  Any run of slots so
    holds each source close to its weight.  Returns ``slot``, ``source_no`` and ``turn``, the
    slot's rank among those of its source.  Every source gets just as many slots as its target
    needs: later ones are left out, and the one or two it may lack come at the end.
    """
    needed = [math.ceil(int(t) / block) for t in targets]
    total = sum(needed)
    edges = np.cumsum(needed) / max(total, 1)

    def deal(batches):
        for batch in batches:
            for chunk in batch["id"]:
                slot = np.arange(chunk * SLOTS_AT_ONCE, min((chunk + 1) * SLOTS_AT_ONCE, total))
                point = (slot.astype(np.uint64) * GOLDEN).astype(np.float64) / 2.0 ** 64
                source = np.minimum(np.searchsorted(edges, point, side="right"), len(edges) - 1)
                turn = pd.Series(source).groupby(source).cumcount()
                yield pd.DataFrame({"chunk": chunk, "slot": slot, "source_no": source, "turn": turn})

    chunks = spark.range(math.ceil(total / SLOTS_AT_ONCE))
    dealt = saved(chunks.mapInPandas(deal, "chunk long, slot long, source_no int, turn long"))
    counts = dealt.groupBy("source_no", "chunk").agg(F.count("*").alias("slots"))
    before = counts.select("source_no", "chunk", (F.sum("slots").over(
        Window.partitionBy("source_no").orderBy("chunk")) - F.col("slots")).alias("before"))
    need = spark.createDataFrame(list(enumerate(needed)), "source_no int, needed long")
    ranked = (dealt.join(before, ["source_no", "chunk"]).join(F.broadcast(need), "source_no")
              .withColumn("turn", F.col("turn") + F.col("before")).where("turn < needed")
              .select("slot", "source_no", "turn"))
    got = counts.groupBy("source_no").agg(F.sum("slots").alias("got"))
    lacking = (need.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0)))
               .where("got < needed")
               .select("source_no", F.explode(F.sequence("got", F.col("needed") - 1)).alias("turn")))
    return ranked.union(lacking.select((F.lit(total) + F.col("turn")).alias("slot"), "source_no", "turn"))


def mixed_pieces(streams: DataFrame, shares: list[tuple[int, float]], block: int = 1024) -> DataFrame:
    """Pieces of documents in the order of the mix.

    A source's stream is cut into blocks of ``block`` words and read again from its start when
    it ends, up to its target.  The source's slot of turn t takes block t.  Returns ``slot``,
    ``source``, ``doc_id``, ``text_key``, ``nth``, ``pass`` (how often the stream was read before),
    ``first`` (the document's place in the repeated stream), ``start`` and ``length`` in words.
    """
    spark = streams.sparkSession
    slots = schedule(spark, [t for _, t in shares], block)
    ends = spark.createDataFrame([(k, size, int(target)) for k, (size, target) in enumerate(shares)],
                                 "source_no int, source_size long, take long")
    begin = F.col("begin") + F.col("pass") * F.col("source_size")
    passes = (streams.where("size > 0").join(F.broadcast(ends), "source_no")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
              .withColumn("first", begin).withColumn("last", F.least(begin + F.col("size"), "take"))
              .where("first < last")
              .withColumn("turn", F.explode(F.sequence(F.floor(F.col("first") / block),
                                                       F.floor((F.col("last") - 1) / block)))))
    start = F.greatest("first", F.col("turn") * block)
    end = F.least("last", (F.col("turn") + 1) * block)
    return passes.join(slots, ["source_no", "turn"]).select(
        "slot", "source", "doc_id", "text_key", "nth", "pass", "first", (start - F.col("first")).alias("start"),
        (end - start).alias("length"))


def mix_sources(docs: DataFrame, weights: tuple = (1, 2, 3), block: int = 1024, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document.

    Sources, in code point order with null last, get the ``weights`` in turn and share as many
    words as all documents have.  No source gives more than three times its words.  Returns
    one row per input row: ``doc_id``, ``size``, ``source_size``, ``target`` of its source and ``taken``,
    repeats counted.  Texts without words are never taken.  Equal rows are separate documents.
    The same input and seed give the same mix.
    """
    streams, shares = source_streams(docs, weights, seed)
    keys = ["doc_key", "text_key", "nth"]
    key = document_key(F.col("doc_id"), F.col("source")).alias("doc_key")
    taken = (mixed_pieces(streams, shares, block).groupBy(key, "text_key", "nth")
             .agg(F.sum("length").alias("taken")))
    facts = docs.sparkSession.createDataFrame(
        [(k, size, target) for k, (size, target) in enumerate(shares)],
        "source_no int, source_size long, target double")
    return (streams.withColumn("doc_key", key).join(F.broadcast(facts), "source_no")
            .join(taken, keys, "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple = (1, 2, 3), block: int = 1024, seed: int = 0) -> DataFrame:
    """The mix as documents: a row for each time one is taken, all columns as given.

    Rows are sorted by the slot in which a document begins, so that stored files hold runs of
    the schedule: sources alternate, and a repeated document comes a whole stream later.
    A document that the end of its source's share cuts keeps its first words, one space
    apart.  Columns other than ``text`` are not changed.
    """
    streams, shares = source_streams(docs, weights, seed)
    taken = (mixed_pieces(streams, shares, block)
             .groupBy(document_key(F.col("doc_id"), F.col("source")).alias("doc_key"), "text_key", "nth", "pass")
             .agg(F.sum("length").alias("words"), F.min("slot").alias("slot"), F.min("first").alias("first")))
    nth = Window.partitionBy("doc_key", "text_key").orderBy(F.lit(0))
    rows = docs.select(document_key(docs["doc_id"], docs["source"]).alias("doc_key"),
                       F.xxhash64(docs["text"]).alias("text_key"),
                       F.struct(*every_column(docs)).alias("row"))
    rows = rows.withColumn("nth", F.row_number().over(nth)).join(taken, ["doc_key", "text_key", "nth"])
    text = F.col("row")["text"]
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    cut = F.array_join(F.slice(words, 1, F.col("words").cast("int")), " ")
    text = F.when(F.col("words") < word_count(text), cut).otherwise(text)
    return rows.orderBy("slot", "first").select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document by a mix of the sources at weights 1, 2, 3."""
    return mix_sources(table(spark, data_dir, "documents"))
