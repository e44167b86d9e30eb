"""Allow and block lists for web pages, held in a cascade of Bloom filters."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import saved, table

MOST_BITS = 1 << 26                       # of one filter, which every task holds

# host, path and verdict of each rule
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key that a rule for this host and path could have: domain suffix + path prefix.

    ``lengths`` are the path lengths that occur in the rules.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)),
                           lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


class ListTooLong(ValueError):
    """A list whose filter would be too large to send to every task."""


class BloomLevel:
    """One Bloom filter as a binary value inside column expressions."""

    def __init__(self, keys: DataFrame, count: int, error: float, seed: int):
        self.seed = seed
        self.hashes = max(1, round(-math.log2(error)))
        self.words = max(1, math.ceil(count * self.hashes / math.log(2) / 64))
        if self.words * 64 > MOST_BITS:
            raise ListTooLong(f"a list of {count} keys needs more than {MOST_BITS} filter bits")
        bit = F.explode(F.array(*(self._place(F.col("key"), k) for k in range(self.hashes))))
        found = (keys.select(bit.alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
                 .toPandas())
        table = np.zeros(self.words, "<i8")
        table[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.bits = table.tobytes()

    def _place(self, key: Column, k: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(k)), F.lit(self.words * 64))

    def has(self, key: Column) -> Column:
        """True for every key of the filter, and for a few others."""
        def test(bits: Column) -> Column:
            found = F.lit(True)
            for k in range(self.hashes):
                place = self._place(key, k)
                byte = F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))
                found = found & (F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")),
                                          place.bitwiseAND(F.lit(7)).cast("int")) == 1)
            return found

        # bound to a name once, so that the plan holds the filter once and not once a hash
        return F.exists(F.array(F.lit(self.bits)), test)


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe``, without a join.

    Both tables have a distinct string column ``key``.  The first filter holds the listed
    keys; the second those keys of the universe that pass the first without being listed; the
    third the listed keys that pass the second; and so on until nothing passes wrongly.  The
    first filter's error rate follows the sizes of list and universe, so that the second is no
    larger than the first and all levels together stay in proportion to the list.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[BloomLevel] = []
        inside = saved(listed)
        outside = universe.join(inside, "key", "left_anti")
        count, others = inside.count(), outside.count()
        error = min(0.5, max(2.0 ** -30, count * math.sqrt(0.5) / max(others, 1)))
        while count:
            level = BloomLevel(inside, count, error, len(self.levels))
            self.levels.append(level)
            inside, outside = saved(outside.where(level.has(F.col("key")))), inside
            count, error = inside.count(), 0.5

    def has(self, key: Column) -> Column:
        """True if ``key``, taken from the universe, is listed."""
        result = F.lit(len(self.levels) % 2 == 1)
        for k in range(len(self.levels) - 1, -1, -1):
            result = F.when(self.levels[k].has(key), result).otherwise(F.lit(k % 2 == 1))
        return result


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every url by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits its host and
    all subdomains if the url's path starts with the rule's.  A key with both verdicts is
    blocked.  Urls without a rule get ``default``.

    The universe of the cascades is the set of all keys that the given urls could match, so the
    answer is exact for each of them.  Lists whose filters would pass ``MOST_BITS`` are joined
    instead.  Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path,
    or null) and ``verdict``.  Host and path of a null url, or of one without ``://``, are empty and
    fit no rule.  Rules with a null are ignored; without rules or pages the result is all default
    or empty.
    """
    known = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("key"), F.length("path").alias("length"), "verdict")
    lengths = sorted(r[0] for r in known.select("length").distinct().collect()) or [0]
    judged = pages.select(pages[id_col].alias("page_id"), url_host(pages[url_col]).alias("host"),
                          url_path(pages[url_col]).alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    try:
        best = _by_filters(judged, keys, known, lengths)
    except ListTooLong:
        best = _by_join(judged, keys, known)
    return best.select("page_id", "host", "path", F.col("best.key").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _by_filters(judged: DataFrame, keys: Column, known: DataFrame, lengths: list[int]) -> DataFrame:
    """Add the longest fitting rule as ``best``, found through two cascades."""
    universe = saved(judged.select("host", F.substring("path", 1, lengths[-1]).alias("path"))
                     .distinct().select(F.explode(keys).alias("key")).distinct())
    blocked = BloomCascade(known.where("verdict = 'block'").select("key").distinct(), universe)
    allowed = BloomCascade(known.where("verdict = 'allow'").select("key").distinct(), universe)

    fitting = F.filter(F.transform(keys, lambda k: F.struct(
        F.length(k).alias("length"), k.alias("key"),
        F.when(blocked.has(k), "block").when(allowed.has(k), "allow").alias("verdict"))),
        lambda r: r["verdict"].isNotNull())
    return judged.withColumn("best", F.array_max(fitting))


def _by_join(judged: DataFrame, keys: Column, known: DataFrame) -> DataFrame:
    """As ``_by_filters`` for lists of any length: each distinct host and path is joined with its rules."""
    rules = known.groupBy("key").agg(F.max("verdict").alias("verdict"))           # the later of two is block
    places = judged.select("host", "path").distinct()
    best = (places.withColumn("key", F.explode(keys)).join(rules, "key").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("key").alias("length"), "key", "verdict")).alias("best")))
    return judged.join(best, ["host", "path"], "left")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)
