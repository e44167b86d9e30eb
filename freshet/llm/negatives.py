"""Hard negatives for contrastive training, found through rotated one-bit codes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.common import saved

ROUNDS = 4                                # one-bit codes of a vector, each of what the last left
PLANES = 8                                # bits of an anchor's rotated components
ANCHORS = 256                             # anchors searched together
BLOCK = 2048                              # most vectors in a stored block
SLOT = 16                                 # blocks that one search passes over, about
FAR = 1 << 62

BLOCK_FIELDS = {"id": "array<long>", "grp": "array<string>", "steps": "array<long>", "codes": "array<long>",
                "aligned": "array<double>", "rest": "array<double>"}
FOUND = "no long, at int, anchor_id long, of long, of_score long, other_id long, score long"


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no direction of the data suits the codes badly."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    spare = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)]).view(np.uint64)


def encode(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes, their alignments with the vectors, and the length of what they leave.

    A code is the signs of a rotated vector, taken as a unit vector c.  Its alignment a is the
    inner product with the vector; v - a c is coded in the next round.
    """
    left = steps @ _rotation(steps.shape[1])
    side = 1 / math.sqrt(steps.shape[1])
    codes, aligned = [], []
    for _ in range(ROUNDS):
        signs = left >= 0
        codes.append(_words(signs))
        aligned.append(np.abs(left).sum(axis=1) * side)
        left = left - aligned[-1][:, None] * np.where(signs, side, -side)
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(left, axis=1)


class Anchors:
    """A block of anchors with their score bands, and the best rows met so far in each band."""

    def __init__(self, row, same: bool, count: int, shares: tuple[int, int] | None):
        self.no, self.same, self.count = row.no, same, count
        self.ids, self.groups = row.a_id, row.a_grp
        self.steps = row.a_steps.reshape(len(self.ids), -1)
        self.at, self.of, self.of_score = row.at, row.of, row.of_score
        if shares is None:
            self.low, self.high = np.full(len(self.at), -FAR), np.full(len(self.at), FAR)
        else:                             # shares[0] * of_score <= 100 * score <= shares[1] * of_score
            self.low, self.high = -(-shares[0] * self.of_score // 100), shares[1] * self.of_score // 100
        self.bands = [np.flatnonzero(self.at == a) for a in range(len(self.ids))]
        self.least = np.array([self.low[b].min(initial=FAR) for b in self.bands])
        self.most = np.array([self.high[b].max(initial=-FAR) for b in self.bands])
        self.scores = [np.empty(0, np.int64) for _ in self.ids]
        self.others = [np.empty(0, np.int64) for _ in self.ids]
        self._quantise()

    def _quantise(self) -> None:
        turned = self.steps @ _rotation(self.steps.shape[1])
        self.floor = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.floor, 1e-9) / (2 ** PLANES - 1)
        levels = np.rint((turned - self.floor[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = np.stack([_words(levels >> p & 1) for p in range(PLANES)], axis=1)
        near = self.floor[:, None] + self.step[:, None] * levels
        self.sum, self.error = near.sum(axis=1), np.linalg.norm(turned - near, axis=1)
        self.length = np.linalg.norm(turned, axis=1)

    def intervals(self, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray):
        """Estimates of all inner products from bit counts, and how far off they can be at most.

        The bit counts give the inner product of code and quantised anchor.  What a vector's codes
        leave of it, and what quantising leaves of the anchor, cannot add more than the product of
        the lengths involved (Cauchy-Schwarz), so the interval always holds the true score.
        """
        side = 1 / math.sqrt(self.steps.shape[1])
        total = np.zeros((len(self.ids), len(rest)))
        for k in range(ROUNDS):
            code = codes[:, k]
            above = np.zeros(total.shape)
            for p in range(PLANES):
                above += np.bitwise_count(self.planes[:, p, None] & code).sum(axis=2, dtype=np.int64) << p
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            positive = self.floor[:, None] * ones + self.step[:, None] * above
            total += aligned[:, k] * side * (2 * positive - self.sum[:, None])
        coded = aligned.sum(axis=1)
        width = self.length[:, None] * rest + self.error[:, None] * coded
        return total, width + 1 + 1e-9 * self.length[:, None] * (coded + rest)

    def meet(self, row) -> None:
        """Score the rows of a block whose intervals reach a band, and keep the best of each band."""
        ids, rest = row.id, row.rest
        if len(row.steps) != len(ids) * self.steps.shape[1]:
            return                        # vectors of another length
        _, groups = np.unique(np.concatenate([self.groups, row.grp]).astype(str), return_inverse=True)
        fits = (groups[:len(self.ids), None] == groups[len(self.ids):]) == self.same
        fits &= self.ids[:, None] != ids
        codes = row.codes.view(np.uint64).reshape(len(ids), ROUNDS, -1)
        middle, width = self.intervals(codes, row.aligned.reshape(len(ids), ROUNDS), rest)
        fits &= (middle + width >= self.least[:, None]) & (middle - width <= self.most[:, None])
        i, j = np.nonzero(fits)
        steps = row.steps.reshape(len(ids), -1)
        part = max(1, 4_000_000 // steps.shape[1])
        scores = np.concatenate([np.empty(0, np.int64)] + [
            np.einsum("nd,nd->n", self.steps[i[k:k + part]], steps[j[k:k + part]])
            for k in range(0, len(i), part)])
        ends = np.searchsorted(i, np.arange(len(self.ids) + 1))
        for a in np.unique(i):
            self._keep(a, scores[ends[a]:ends[a + 1]], ids[j[ends[a]:ends[a + 1]]])

    def _keep(self, a: int, scores: np.ndarray, others: np.ndarray) -> None:
        scores, others = np.append(self.scores[a], scores), np.append(self.others[a], others)
        order = np.lexsort((others, -scores))
        scores, others = scores[order], others[order]
        keep, least = np.zeros(len(scores), bool), FAR
        for start, end, band in self._slices(a, scores):
            keep[start:end] = True
            full = end - start == self.count
            least = min(least, scores[end - 1] if full else self.low[band])
        self.scores[a], self.others[a], self.least[a] = scores[keep], others[keep], least

    def _slices(self, a: int, scores: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Places of the best rows of each band among descending scores."""
        for band in self.bands[a]:
            if self.low[band] <= self.high[band]:
                start = np.searchsorted(-scores, -self.high[band], "left")
                end = np.searchsorted(-scores, -self.low[band], "right")
                yield start, min(end, start + self.count), band

    def found(self) -> pd.DataFrame:
        rows = [(self.no, a, self.ids[a], self.of[band], self.of_score[band], other, score)
                for a in range(len(self.ids)) for start, end, band in self._slices(a, self.scores[a])
                for other, score in zip(self.others[a][start:end], self.scores[a][start:end])]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in FOUND.split(", ")])


def _blocks(batch: pd.DataFrame, most: int) -> Iterator[pd.DataFrame]:
    """Rows with vectors of one length as blocks, one row each, with the codes of their vectors."""
    for _, part in batch.groupby(batch["steps"].map(len)):
        for k in range(0, len(part), most):
            some = part.iloc[k:k + most]
            steps = np.stack(some["steps"].to_numpy()).astype(np.int64)
            codes, aligned, rest = encode(steps)
            yield pd.DataFrame({"id": [some["id"].to_numpy()], "grp": [some["grp"].to_numpy()],
                                "steps": [steps.ravel()], "codes": [codes.ravel().view(np.int64)],
                                "aligned": [aligned.ravel()], "rest": [rest]})


def _best(anchors: DataFrame, blocks: DataFrame, slots: int, same: bool, count: int,
          shares: tuple[int, int] | None) -> DataFrame:
    """The ``count`` best rows of each band of each anchor over all blocks, with their rank."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if held is None or held.no != row.no:
                    if held is not None:
                        yield held.found()
                    held = Anchors(row, same, count, shares)
                held.meet(row)
        if held is not None:
            yield held.found()

    pairs = (anchors.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
             .join(blocks, "slot").drop("slot"))
    best = Window.partitionBy("anchor_id", "of").orderBy(F.col("score").desc(), "other_id")
    return (pairs.mapInPandas(search, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   shares: tuple[int, int] = (30, 90), scale: float = 256.0, id_col: str = "vec_id",
                   vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same group, the best rows of other groups
    that are similar, but not too similar.

    Components are counted in steps of ``1 / scale``, rounded down; a score is the integer inner
    product of two vectors in steps and has to fit a long.  An anchor's positives are the
    ``positives`` best other rows of its group.  The negatives of a pair score from ``shares[0]`` to
    ``shares[1]`` hundredths of the positive; the ``negatives`` best of them are returned.  Higher
    scores come first and ties go to the smaller id.

    All rows are searched, in blocks: bit counts of their codes give an interval for each score,
    and only rows whose interval reaches a band of scores still open are scored.  The intervals
    are never too narrow, so the result is that of scoring everything.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows with
    a null id, group or vector, no component, or a null or non-finite one take no part; vectors of other
    lengths than the anchor's are not compared with it.  Rows that repeat an id count one by one,
    but never as partners of that id; of anchors that share an id, one is searched.  An empty table
    gives no rows, nor does an anchor without positives.
    """
    finite = (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    points = (vectors.select(vectors[id_col].cast("long").alias("id"), vectors[group_col].cast("string").alias("grp"),
                             F.transform(vectors[vector_col], lambda x: x.cast("double")).alias("vector"),
                             is_anchor.alias("anchor"))
              .where(F.col("id").isNotNull() & F.col("grp").isNotNull() & F.coalesce(finite, F.lit(False)))
              .select("id", "grp", "anchor", F.transform("vector", lambda x: F.floor(x * scale)).alias("steps")))
    schema = ", ".join(f"{name} {kind}" for name, kind in BLOCK_FIELDS.items())

    blocks = saved(points.drop("anchor").mapInPandas(
        lambda batches: (b for batch in batches for b in _blocks(batch, BLOCK)), schema))
    slots = max(1, blocks.count() // SLOT)
    blocks = blocks.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int"))

    chosen = points.where("anchor").groupBy("id").agg(F.min(F.struct("grp", "steps")).alias("one"))
    parts = max(1, math.ceil(chosen.count() / ANCHORS))

    def together(group: pd.DataFrame) -> pd.DataFrame:
        rows = [pd.DataFrame({"a_id": [part["id"].to_numpy()], "a_grp": [part["grp"].to_numpy()],
                              "a_steps": [np.concatenate(part["steps"].to_numpy())]})
                for _, part in group.sort_values("id").groupby(group["steps"].map(len))]
        return pd.concat(rows).assign(part=group["part"].iat[0])

    anchors = saved(chosen.select("id", "one.grp", "one.steps", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
                    .groupBy("part").applyInPandas(together, "part long, a_id array<long>, a_grp array<string>, "
                                                             "a_steps array<long>")
                    .withColumn("no", F.get("a_id", F.lit(0))))
    own = F.sequence(F.lit(0), F.size("a_id") - 1)
    first = anchors.select("no", "a_id", "a_grp", "a_steps", own.alias("at"),
                           F.transform(own, lambda a: F.lit(0).cast("long")).alias("of"),
                           F.transform(own, lambda a: F.lit(0).cast("long")).alias("of_score"))
    near = saved(_best(first, blocks, slots, True, positives, None))
    bands = near.groupBy("no").agg(F.collect_list(F.struct("at", "other_id", "score")).alias("b"))
    second = anchors.join(bands, "no").select("no", "a_id", "a_grp", "a_steps", F.col("b.at").alias("at"),
                                              F.col("b.other_id").alias("of"), F.col("b.score").alias("of_score"))
    return (_best(second, blocks, slots, False, negatives, shares)
            .select("anchor_id", F.col("of").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"),
                    F.col("of_score").alias("positive_score"), F.col("score").alias("negative_score")))
