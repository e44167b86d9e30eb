"""Removal of passages that repeat across documents: seeds, extension, maximal repeats."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import every_column, saved, stored, table, tidy

SEED_WORDS = 8
BASE = 0x9E3779B97F4A7C15                 # odd, so it has an inverse modulo 2**64
AT_ONCE = 1 << 19                         # words hashed together; positions take 20 bits
KNOWN_WORDS = 1_000_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def pack(text: str | None) -> bytes | None:
    """A text as it is moved between tasks."""
    return None if text is None else zstandard.compress(text.encode(), 1)


def unpack(packed_text: bytes | None) -> str | None:
    return None if packed_text is None else zstandard.decompress(packed_text).decode()


class WordHashes(dict):
    """XXH64 of words, remembered up to ``KNOWN_WORDS`` of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _powers(base: int) -> np.ndarray:
    factors = np.full(AT_ONCE + 2, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Hasher:
    """Hashes of word sequences, taken from prefix sums over the words of many texts."""

    def __init__(self) -> None:
        self.words = WordHashes()
        self.up, self.down = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))

    def prefix(self, words: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        return np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(hashes * self.up[:len(words)], dtype=np.uint64)])

    def sequence(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` up to ``end``, equal wherever they stand."""
        value = (prefix[end] - prefix[start]) * self.down[start]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def _stretches(texts: list[str | None], window: int) -> Iterator[tuple]:
    """Groups of texts of at most ``AT_ONCE`` words; a longer text comes in several parts.

    Yields the words of a group and, for each part, its text's number, where it starts in the
    group, and where it starts in its text.  Parts of one text overlap by ``window - 1``
    words, so each window lies whole in exactly one of them.
    """
    words: list[bytes] = []
    parts: list[tuple[int, int, int]] = []
    for k, text in enumerate(texts):
        own = (text or "").encode().split()
        if len(own) < window:
            continue
        for at in range(0, len(own) - window + 1, AT_ONCE - window + 1):
            part = own[at:at + AT_ONCE]
            if len(words) + len(part) > AT_ONCE:
                yield words, parts
                words, parts = [], []
            parts.append((k, len(words), at))
            words.extend(part)
    if parts:
        yield words, parts


def _seeds(hasher: Hasher, words: list[bytes], parts: list[tuple], window: int):
    """Runs of windows that have one winnowed seed in common.

    Every window picks the seed (``SEED_WORDS`` words) with the lowest hash in it, the first of
    equal ones.  The choice depends on the window's words alone, so equal windows in different
    texts pick the same seed.

    In text that is stuck on a few words the same run follows itself again and again; such
    runs make one row with the number of ``times``.
    """
    prefix = hasher.prefix(words)
    seed = np.arange(len(words) - SEED_WORDS + 1)
    grams = hasher.sequence(prefix, seed, seed + SEED_WORDS)
    low = (grams & ~np.uint64(0xFFFFF)) | seed.astype(np.uint64)
    width, span = window - SEED_WORDS + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if width > span:
        low = np.minimum(low[:span - width], low[width - span:])
    chosen = (low & np.uint64(0xFFFFF)).astype(np.int64)
    part_of = np.full(len(chosen), -1)
    starts = [p[1] for p in parts]
    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(words)])):
        part_of[a:b - window + 1] = k
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (part_of[1:] != part_of[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate([first, [len(chosen)]]))
    real = part_of[first] >= 0
    first, count = first[real], count[real]
    part, seeds = part_of[first], grams[chosen[first]]
    whole = hasher.sequence(prefix, first, first + count + window - 1)
    again = np.concatenate([[False], np.logical_and.reduce(
        [x[1:] == x[:-1] for x in (part, count, seeds, whole)])])
    head = np.flatnonzero(~again)
    times = np.diff(np.concatenate([head, [len(first)]]))
    which = np.array(parts)[part[head]]
    return (which[:, 0], first[head] - which[:, 1] + which[:, 2], count[head], times, seeds[head],
            whole[head])


def _find_seeds(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for words, parts in _stretches(batch["text"].tolist(), window):
                text, start, count, times, seed, whole = _seeds(hasher, words, parts, window)
                yield pd.DataFrame({"doc_id": ids[text], "text_key": keys[text], "start": start,
                                    "count": count, "times": times, "seed": seed.view(np.int64),
                                    "whole": whole.view(np.int64)})
    return find


def _window_hashes(window: int):
    """Hash every window of the listed runs of each text.

    A window of a run that follows itself comes once, with the end of its last repeat: a run has
    fewer windows than a window has words, so the repeats leave no gap.
    """
    columns = ["doc_id", "text_key", "start", "end", "hash"]

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, found, size = Hasher(), [], 0
        for batch in batches:
            for doc_id, key, packed_text, runs in zip(batch["doc_id"], batch["text_key"], batch["packed"],
                                                      batch["runs"]):
                if runs is None:
                    continue
                words = unpack(packed_text).encode().split()
                for run in runs:
                    begin, count = run["start"], run["count"]
                    prefix = hasher.prefix(words[begin:begin + count + window - 1])
                    at = np.arange(count)
                    hashes = hasher.sequence(prefix, at, at + window).view(np.int64)
                    end = begin + at + count * (run["times"] - 1) + window
                    found.append(np.stack([np.full(count, int(doc_id)), np.full(count, key), begin + at, end, hashes]))
                    size += count
                if size > AT_ONCE:
                    yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=columns)
                    found, size = [], 0
        if found:
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=columns)
    return extend


def repeated_ranges(docs: DataFrame, texts: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges of each document that repeat a document with a smaller id.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``; ``texts`` the same rows with the text packed.
    Returns ``doc_id``, ``text_key``, ``start`` and ``end`` (in words, end excluded); the ranges cover
    exactly the words of all windows that also start in a document with a smaller id.

    Seeds join the documents: a run is a stretch of neighbouring windows with one seed.  Runs
    that are equal over their whole length match as they are, so the inside of a passage costs
    one row a run however many documents hold it.  Where runs with one seed differ (at the ends of
    a passage), the match is extended window by window on both sides of the seed.  In either
    case documents are compared with the smallest id that has the same words, by a grouped
    minimum, so a passage in n documents makes n rows and not n * n pairs.
    """
    runs = stored(docs.where("doc_id is not null").select("doc_id", "text_key", "text").mapInPandas(
        tidy(_find_seeds(window)), "doc_id long, text_key long, start int, count int, times int, "
                             "seed long, whole long"), "runs")
    # most seeds occur in one document only
    shared = saved(runs.groupBy("seed").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
                   .where("lo < hi").select("seed"))
    runs = stored(runs.join(shared, "seed", "left_semi"), "shared-runs")
    same = ["seed", "whole", "count"]
    first = stored(runs.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "first-runs")
    differing = saved(first.groupBy("seed").agg(F.min("first_id").alias("lo"), F.max("first_id").alias("hi"))
                      .where("lo < hi").select("seed", F.lit(True).alias("differs")))
    known = runs.join(first.join(differing, "seed", "left"), same)
    whole = known.where("doc_id > first_id").select(
        "doc_id", "text_key", "start",
        (F.col("start") + F.col("count") * F.col("times") + window - 1).alias("end"))
    unsettled = (known.where("doc_id = first_id and differs").groupBy("doc_id", "text_key")
                 .agg(F.collect_list(F.struct("start", "count", "times")).alias("runs")))
    windows = texts.join(unsettled, ["doc_id", "text_key"], "left").mapInPandas(
        tidy(_window_hashes(window)), "doc_id long, text_key long, start int, end int, hash long")
    lowest = (windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id").select("hash", "first_id"))
    extended = windows.join(lowest, "hash").where("doc_id > first_id").select(
        "doc_id", "text_key", "start", "end")
    return whole.union(extended)


def _cut(text: str | None, ranges) -> tuple[str | None, int, int]:
    """The text without the words in ``ranges``, its number of words, and how many went."""
    if ranges is None or not len(ranges):
        return text, len((text or "").encode().split()), 0
    spans = [m.span() for m in WORD.finditer(text)]
    change = np.zeros(len(spans) + 1, np.int64)
    for r in ranges:
        change[r["start"]] += 1
        change[r["end"]] -= 1
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:spans[begin][0]])
        at = spans[end][0] if end < len(spans) else len(text)
    return "".join(kept) + text[at:], len(spans), int(gone.sum())


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    others: bool = False) -> DataFrame:
    """Cut every word that lies in a passage known from a document with a smaller id.

    A passage is a window of ``window`` consecutive words (parted by ASCII white space, compared
    as they are); longer repeats are covered by their windows.  Windows are judged on the texts
    as given, not on what is left of them.  What stays of a text keeps its own spacing.

    Returns ``doc_id``, ``text`` (what is left), ``n_words`` and ``n_removed``, one row per input row, and
    with ``others`` a struct ``rest`` of the other input columns.  Null texts stay null with no words; texts shorter
    than a window, and rows with a null id, are left whole and take nothing from others.  Rows
    with the same id do not take words from each other.  An empty table gives an empty result.
    """
    source = docs.select(docs[id_col].cast("long").alias("doc_id"),
                         F.xxhash64(docs[text_col]).alias("text_key"), docs[text_col].alias("text"),
                         *([F.struct(*every_column(docs)).dropFields(text_col).alias("rest")]
                           if others else []))

    @F.pandas_udf("binary")
    def packed_text(texts: pd.Series) -> pd.Series:
        return texts.map(pack)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(unpack(t), r) for t, r in zip(texts, found)],
                            columns=["text", "n_words", "n_removed"])

    # both uses of the texts join them by the same keys, so they are shuffled once
    texts = source.withColumn("packed", packed_text("text")).drop("text")
    ranges = (repeated_ranges(source, texts, window).groupBy("doc_id", "text_key")
              .agg(F.collect_set(F.struct("start", "end")).alias("ranges")))
    return (texts.join(ranges, ["doc_id", "text_key"], "left").withColumn("cut", cut("packed", "ranges"))
            .select("doc_id", *(["rest"] if others else []), "cut.text", "cut.n_words", "cut.n_removed"))


def cut_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, all columns as given."""
    left = without_repeats(docs, window, others=True)
    return left.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c)
                         for c in docs.columns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of 50 words or more, and what is left."""
    left = without_repeats(table(spark, data_dir, "documents"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
