"""Document fingerprints from spot signatures: word chains that follow common words."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import stored, table

# The most common words of English, French, Spanish and German.  Chains start after an anchor
# and skip all of these words.
ANCHORS = frozenset(b"the of is a de la le el der die und".split())
COMMON = ANCHORS | frozenset(
    b"and to in that for it as was with on are this from or be by at an not "
    b"et les des un une du en que qui dans pour par sur est pas au avec "
    b"los las una y del se con no por para es lo "
    b"das ist in den von zu mit sich auf ein eine dem nicht im".split())
CHAIN = 2
RUN = 50_000                              # documents that one task compares, at most about
BUCKETS = 1 << 16                         # counters for how common signatures are
REACH = 16                                # content words after an anchor that need no chain of their own

# letters of scripts that put no space between words: Thai to Tibetan, Burmese, Khmer, kana, Han
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
_SIGNS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def spots(text: str) -> np.ndarray:
    """The set of a text's spot signatures, as sorted 32-bit numbers.

    A signature is an anchor word with the next ``CHAIN`` content words.  Where no anchor stands
    among the ``REACH`` content words before, as in lists or in other languages, each chain of
    consecutive content words is a signature, so that every stretch of a text leaves its own.
    A text with neither has the chains of all its words, or one signature if it is shorter than
    a chain.  Equal texts always have equal sets, and no set is empty.
    """
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    raw = text.encode().lower()
    content: list[bytes] = []
    starts: list[tuple[bytes, int]] = []
    for word in raw.translate(_SIGNS).split():
        if word not in COMMON:
            content.append(word)
        elif word in ANCHORS:
            starts.append((word, len(content)))
    digest, last = xxhash.xxh32_intdigest, len(content) - CHAIN
    found = {digest(b" ".join((word, *content[at:at + CHAIN]))) for word, at in starts if at <= last}
    free = 0
    for _, at in (*starts, (b"", len(content))):
        found.update(digest(b" ".join(content[k:k + CHAIN + 1])) for k in range(free, min(at, last)))
        free = at + REACH
    if not found:
        words = raw.translate(_SIGNS).split()
        found = {digest(b" ".join(words[k:k + CHAIN + 1]) or raw) for k in range(max(1, len(words) - CHAIN))}
    return np.array(sorted(found), np.uint32)


def likeness(one: np.ndarray, two: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 if it cannot reach ``least``.

    The shorter set's share of the longer one bounds the similarity, so sets of too different
    length are not compared.
    """
    small, large = sorted((len(one), len(two)))
    if not small or small / large < least:
        return 0.0
    common = len(np.intersect1d(one, two, assume_unique=True))
    value = common / (small + large - common)
    return value if value >= least else 0.0


def fingerprint(signatures: np.ndarray) -> str:
    """A signature set as text: eight hexadecimal digits for each, in increasing order."""
    return signatures.astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame, runs: int, each, schema: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Call ``each(doc_id, text, next_text)`` for all documents in order of id.

    Ids are cut into runs of about equal size by their quantiles, and each run goes to one task,
    sorted; the first document of a run is also sent to the run before it.  Texts are moved
    once, and no task holds more than two of them besides its input.  The last document is
    followed by the first, equal ids by each other in order of text.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    cuts = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", [k / runs for k in range(1, runs)] or [0.5], 10_000)).first()
    starts = np.array(sorted({cuts[0], *(cuts[1] or [])} - {None}), np.int64)

    @F.pandas_udf("array<int>")
    def homes(ids: pd.Series) -> pd.Series:
        """The run of an id, and the run before it if the id is the first of its run."""
        run = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        first = starts[run] == ids.to_numpy()
        return pd.Series([[r, (r - 1) % len(starts)] if f else [r] for r, f in zip(run.tolist(), first)])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, done = None, []
        for batch in batches:
            for run, guest, doc_id, text in batch.itertuples(index=False):
                if waiting is not None and waiting[0] == run:
                    done.append(each(waiting[1], waiting[2], text))
                waiting = None if guest else (run, doc_id, text)
            yield pd.DataFrame(done, columns=names)
            done = []

    names = [c.split()[0] for c in schema.split(", ")]
    placed = (rows.where("doc_id is not null")
              .select(F.posexplode(homes("doc_id")).alias("copy", "run"), "doc_id", "text")
              .withColumn("guest", F.col("copy") > 0))
    return (placed.select("run", "guest", "doc_id", "text").repartition(runs, "run")
            .sortWithinPartitions("run", "guest", "doc_id", "text").mapInPandas(walk, schema))


def compare_with_edits(docs: DataFrame, runs: int) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited text has its last half (rounded down) replaced by the start of the next document
    by id.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness of the document to its edited text and to the next
    document.  Null texts count as empty.  A single document is followed by itself.  Rows with a
    null id have no place in the order: they have ``n_chars`` and ``fingerprint``, and null elsewhere.
    """
    known: dict[str, np.ndarray] = {}

    def each(doc_id: int, text: str, following: str) -> tuple:
        own = known.pop(text, None)
        known.clear()
        own = spots(text) if own is None else own
        known[following] = after = own if following == text else spots(following)
        changed = edited(text, following)
        other = spots(changed)
        return (doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), fingerprint(own),
                fingerprint(other), likeness(own, other), likeness(own, after))

    @F.pandas_udf("string")
    def own_fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(spots(t)) for t in texts], dtype=object)

    compared = with_following(docs, runs, each, "doc_id long, n_chars long, edited_sha256 string, "
                              "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    text = F.coalesce(docs["text"], F.lit(""))
    unplaced = docs.where(docs["doc_id"].cast("long").isNull()).select(
        F.lit(None).cast("long").alias("doc_id"), F.char_length(text).cast("long").alias("n_chars"),
        own_fingerprint(text).alias("fingerprint"))
    return compared.unionByName(unplaced, allowMissingColumns=True)


def near_documents(docs: DataFrame, least: float = 0.6, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Near copies anywhere in a collection: pairs of documents with similar signature sets.

    Returns ``doc_id``, ``near_id`` and their ``likeness``, which is at least ``least`` (above 0, at
    most 1).  Documents with equal sets are each paired with the smallest id among them, and only
    that one with documents that have other sets.  Null texts count as empty.  Rows with a null
    id cannot be named in a pair and are left out.

    Sets are partitioned by length, so that similar ones lie in the same partition or the next.
    They meet on their rarest signatures: two sets with a likeness of ``least`` must share one of
    the first n - least * n + 1 in any common order.  Counters of hashed signatures give that
    order; how exact they are changes the number of comparisons, not the result.
    """
    @F.pandas_udf("array<int>")
    def signatures(texts: pd.Series) -> pd.Series:
        return pd.Series([spots(t).view(np.int32) for t in texts])

    marked = stored(docs.where(docs[id_col].isNotNull()).select(
        docs[id_col].cast("long").alias("doc_id"),
        signatures(F.coalesce(docs[text_col], F.lit(""))).alias("signatures")), "spots")
    sets = stored(marked.groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
                  .withColumn("set_id", F.monotonically_increasing_id()), "spot-sets")
    equal = (marked.withColumnRenamed("doc_id", "near_id").join(sets, "signatures")
             .where("doc_id < near_id").select("doc_id", "near_id", F.lit(1.0).alias("likeness")))

    common = np.zeros(BUCKETS, np.int64)
    for bucket, count in (sets.select(F.explode("signatures").alias("s"))
                          .groupBy(F.col("s").bitwiseAND(BUCKETS - 1)).count().collect()):
        common[bucket] = count

    @F.pandas_udf("array<int>")
    def rarest(found: pd.Series) -> pd.Series:
        return pd.Series([s[np.lexsort((s, common[s & (BUCKETS - 1)]))]
                          [:len(s) - math.ceil(least * len(s) - 1e-9) + 1] for s in found])

    size = F.size("signatures")
    part = F.floor(F.log(size) / (math.log(1 / least) + 1e-9))
    posted = stored(sets.select("set_id", size.alias("size"), part.alias("part"),
                                F.explode(rarest("signatures")).alias("signature")), "spot-postings")
    small = posted.select(F.col("set_id").alias("one"), F.col("size").alias("one_size"), "signature",
                          F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    large = posted.select(F.col("set_id").alias("two"), F.col("size").alias("two_size"), "signature", "part")
    pairs = (small.join(large, ["signature", "part"])
             .where((F.col("one_size") < F.col("two_size"))
                    | (F.col("one_size") == F.col("two_size")) & (F.col("one") < F.col("two")))
             .where(F.col("one_size") / F.col("two_size") >= least).select("one", "two").distinct())

    @F.pandas_udf("double")
    def alike(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b, least) for a, b in zip(one, two)], dtype="float64")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("doc_id").alias(f"{name}_id"),
                           F.col("signatures").alias(f"{name}_set"))

    near = (pairs.join(side("one"), "one").join(side("two"), "two")
            .select(F.least("one_id", "two_id").alias("doc_id"), F.greatest("one_id", "two_id").alias("near_id"),
                    alike("one_set", "two_set").alias("likeness"))
            .where("likeness > 0 and doc_id < near_id"))
    return equal.union(near).groupBy("doc_id", "near_id").agg(F.max("likeness").alias("likeness"))


def spot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    docs = table(spark, data_dir, "documents")
    runs = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), docs.count() // RUN)
    return compare_with_edits(docs, runs)
