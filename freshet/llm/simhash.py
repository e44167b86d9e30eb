"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import local_roots, packed, saved, table
from freshet.llm.components import connected_components

SEED = 42
LEAF = 128
NODE = 4096                               # codes that an upper node may hold, about
HASHED_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased; words are parted by ASCII white space.  A text with fewer words than
    a shingle is one shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    count = len(words) - size + 1
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, count, HASHED_AT_ONCE):
        to = min(at + HASHED_AT_ONCE, count)
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                              zip(starts[at:to].tolist(),
                                  ends[at + size - 1:to + size - 1].tolist())),
                             np.uint64, to - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > count, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its fingerprint ``code`` (signed long)."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       code(docs[text_col]).alias("code"))


def gray_rank(code):
    """Position of a 64-bit code in Gray order, where neighbours differ in few bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def near_codes(codes: DataFrame, bits: int = 4) -> DataFrame:
    """Links between fingerprints that differ in at most ``bits`` bits.

    ``codes`` has unique ``code`` values and a long ``id`` for each.  The result holds enough
    links ``a``, ``b`` between ids to connect every such pair, not each pair itself.

    The 64 bits are cut into ``bits + k`` stretches; two near codes agree on all bits of at least
    ``k`` of them.  Upper nodes are therefore the shared patterns under masks of ``k`` stretches
    each.  The more codes there are, the larger ``k`` and the finer the nodes.  Below each, codes
    are sorted by Gray rank and cut into leaves of at most ``LEAF`` codes; a leaf factors out
    the bits on which all its codes agree.  Two leaves whose factored patterns alone differ
    in more than ``bits`` bits are dropped as a whole; only the others are compared code by
    code.
    """
    count, k = codes.count(), 1
    while k < 4 and count >> 64 * k // (bits + k) > NODE:
        k += 1
    cuts = [64 * n // (bits + k) for n in range(bits + k + 1)]
    masks = [sum((1 << hi) - (1 << lo) for lo, hi in some)
             for some in combinations(list(zip(cuts, cuts[1:])), k)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    mask = F.element_at(F.array(*map(F.lit, signed)), F.col("part") + 1)
    spread = (codes.select("id", "code", F.explode(F.array(*map(F.lit, range(len(masks)))))
                           .alias("part"))
              .withColumn("node", F.col("code").bitwiseAND(mask)))
    leaves = saved(spread.orderBy("part", "node", gray_rank(F.col("code").bitwiseXOR(F.col("node"))))
                   .select("part", "node", "id", "code")
                   .mapInPandas(_cut_leaves, "part int, node long, leaf long, same long, "
                                             "ids array<long>, codes array<long>"))
    one, two = leaves.alias("x"), leaves.alias("y")
    apart = F.bit_count(F.col("x.codes")[0].bitwiseXOR(F.col("y.codes")[0])
                        .bitwiseAND(F.col("x.same")).bitwiseAND(F.col("y.same")))
    pairs = one.join(two, (F.col("x.part") == F.col("y.part")) & (F.col("x.node") == F.col("y.node"))
                     & (F.col("x.leaf") <= F.col("y.leaf")) & (apart <= bits))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_links(*row, bits) for row in batch.itertuples(index=False)]
            a, b = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)])
                    for k in (0, 1))
            yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return pairs.select(F.col("x.ids").alias("i"), F.col("x.codes").alias("c"),
                        F.col("y.ids").alias("j"), F.col("y.codes").alias("d")
                        ).where("size(i) > 1 or i[0] <> j[0]").mapInPandas(compare, "a long, b long")


def _cut_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Consecutive sorted codes of one node, in groups with the bits all of them share."""
    for batch in batches:
        if batch.empty:
            continue
        part, node = batch["part"].to_numpy(), batch["node"].to_numpy()
        ids, codes = batch["id"].to_numpy(), batch["code"].to_numpy()
        new = np.flatnonzero((part[1:] != part[:-1]) | (node[1:] != node[:-1])) + 1
        runs = zip([0, *new.tolist()], [*new.tolist(), len(batch)])
        rows = []
        for start, end in runs:
            for at in range(start, end, LEAF):
                c = codes[at:min(at + LEAF, end)]
                differ = np.bitwise_or.reduce(c ^ c[0])
                rows.append((part[at], node[at], c[0], ~differ,
                             ids[at:at + len(c)], c))
        yield pd.DataFrame(rows, columns=["part", "node", "leaf", "same", "ids", "codes"])


def _links(ids, codes, other_ids, other_codes, bits: int):
    """Links from each id to the smallest one it reaches within two leaves."""
    near = np.bitwise_count((codes[:, None] ^ other_codes[None, :]).view(np.uint64)) <= bits
    i, j = np.nonzero(near)
    both, index = np.unique(np.concatenate([ids, other_ids]), return_inverse=True)
    root = local_roots(len(both), index[i], index[len(ids) + j])
    moved = np.flatnonzero(root != np.arange(len(both)))
    return both[moved], both[root[moved]]


def simhash_groups(docs: DataFrame, shingle: int = 4, bits: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``code`` and ``component_id``, the smallest id
    reachable over links, the document's own included.  Equal texts share a fingerprint, so
    only distinct fingerprints enter the index.  Rows that repeat an id count as one
    document.  A row with a null id never names a group: it gets the group of its fingerprint,
    or null if no other row has one.  Null and empty texts have fingerprint zero and are
    linked like any other.  An empty table gives an empty result.
    """
    marked = saved(fingerprints(docs, shingle, id_col, text_col))
    codes = saved(marked.where("doc_id is not null").groupBy("code")
                  .agg(F.min("doc_id").alias("id")))
    repeated = (marked.where("doc_id is not null").join(codes, "code")
                .select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a <> b"))
    again = marked.groupBy("doc_id").agg(F.min("code").alias("lo"), F.max("code").alias("hi"))
    links = near_codes(codes, bits)
    if again.where("doc_id is not null and lo <> hi").limit(1).count():
        links = links.union(repeated)
    found = connected_components(links)
    group = codes.join(found, codes["id"] == found["node"], "left").select(
        "code", F.coalesce("component", "id").alias("component_id"))
    return marked.join(group, "code", "left").select("doc_id", "code", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Keep the document with the smallest id of every SimHash group, all columns as given.

    Rows that repeat a kept id are reduced to one.  Rows with a null id cannot be told apart
    and stay.
    """
    kept = (simhash_groups(docs, shingle, bits).where("doc_id = component_id")
            .select(F.col("doc_id").alias("key")).distinct())
    rows = packed(docs, key="doc_id")
    named = rows.where("key is not null").join(saved(kept), "key").dropDuplicates(["key"])
    return named.select("row.*").unionByName(docs.where(docs["doc_id"].isNull()))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, 4-word shingles, 4 bits."""
    groups = simhash_groups(table(spark, data_dir, "documents"), shingle=4, bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                         "component_id")
