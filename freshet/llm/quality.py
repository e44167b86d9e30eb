"""Quality scores by similarity-weighted votes of labelled latent-semantic neighbours."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import table

# Byte classes whose runs of three are the terms: capitals, small letters, digits, line ends,
# white space, bytes of non-ASCII characters; each ASCII sign has one of the other classes.
CLASSES = 16
TERMS = CLASSES ** 3
HABITS = 4                                # further terms that describe how words repeat
WORDS = 4096                              # hashed words
ALL_TERMS = TERMS + HABITS + WORDS
MOST_EXAMPLES = 3000


def _byte_classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    for k, b in enumerate(signs):
        table[b] = 6 + k % 10
    table[ord("A"):ord("Z") + 1], table[ord("a"):ord("z") + 1], table[ord("0"):ord("9") + 1] = 1, 2, 3
    table[[10, 13]], table[[9, 11, 12, 32]], table[128:] = 4, 5, 2
    return table


BYTE_CLASS = _byte_classes()
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def terms(text: str | None) -> np.ndarray:
    """Term weights of a whole text: square roots of the shares of its byte-class triples and words.

    The triples tell how a text is set.  Four terms are the share of words that repeat the word
    before them, that of other words which occur more than once, and their complements; they tell
    stuck or padded text from prose.  The last terms are the words themselves, hashed, without
    case and the signs around them; they tell what a text says.
    """
    raw = (text or "").encode()
    found = np.zeros(ALL_TERMS)
    if len(raw) >= 3:
        kind = BYTE_CLASS[np.frombuffer(raw, np.uint8)]
        triples = kind[:-2] * (CLASSES * CLASSES) + kind[1:-1] * CLASSES + kind[2:]
        found[:TERMS] = np.bincount(triples, minlength=TERMS) / len(triples)
    words = raw.split()
    if words:
        stuck = sum(map(eq, words, islice(words, 1, None))) / len(words)
        again = 1 - len(set(words)) / len(words)
        found[TERMS:TERMS + HABITS] = stuck, 1 - stuck, again / 4, (1 - again) / 4
        counts = Counter(word.strip(SIGNS) for word in raw.lower().split())
        counts.pop(b"", None)
        if counts:
            places = np.fromiter(map(crc32, counts), np.int64, len(counts)) % WORDS
            shares = np.fromiter(counts.values(), np.float64, len(counts)) / counts.total()
            found[TERMS + HABITS:] = np.bincount(places, shares, WORDS)
    return np.sqrt(found)


@dataclass
class NeighbourVote:
    """Labelled examples in latent space and the projection that takes texts there."""

    weights: np.ndarray                   # inverse document frequency of each term
    axes: np.ndarray                      # terms x latent dimensions
    examples: np.ndarray                  # unit latent vectors
    labels: np.ndarray
    neighbours: int = 15
    sharpness: float = 16.0

    @classmethod
    def fit(cls, found: np.ndarray, labels: list[float], dimensions: int = 48) -> "NeighbourVote":
        """Fit on the terms of each example; axes are the leading singular vectors of these.

        They are found by subspace iteration, which needs no second table of that size.
        """
        weights = (np.log((1 + len(found)) / (1 + np.count_nonzero(found, axis=0))) + 1).astype(np.float32)
        squares = weights[:, None] ** 2
        start = np.random.default_rng(0).normal(size=(len(found), min(len(found), dimensions + 16)))
        basis = np.linalg.qr(start.astype(np.float32))[0]
        for _ in range(12):
            basis = np.linalg.qr(found @ (squares * (found.T @ basis)))[0]
        across = weights[:, None] * (found.T @ basis)
        values, vectors = np.linalg.eigh(across.T @ across)
        leading = vectors[:, values > 1e-6 * values[-1]][:, ::-1][:, :dimensions]
        axes = _unit((across @ leading).T).T
        return cls(weights, axes, _unit(found @ (weights[:, None] * axes)), np.array(labels, np.float32))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Mean label of the nearest examples, weighted by a power of their cosine.

        A text without terms is near no example and gets the mean label of all of them.
        """
        found = np.stack([terms(t) for t in texts]).astype(np.float32) * self.weights
        cosines = np.clip(_unit(found @ self.axes) @ self.examples.T, 0, 1)
        count = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        votes = np.take_along_axis(cosines, near, axis=1).astype(np.float64) ** self.sharpness + 1e-12
        voted = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(np.where(found.any(axis=1), voted, self.labels.mean()), 0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, from which no label is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = MOST_EXAMPLES) -> NeighbourVote | None:
    """Fit the voting model on at most ``examples`` labelled documents, chosen by a hash.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); null labels and held-out documents are left
    out, and a document with several labels has their mean.  The bound keeps the model small
    enough to send to every task.  Returns None if no labelled document exists.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").where(~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.avg("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    texts = (docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
             .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text"))
    found, marks = np.zeros((examples, ALL_TERMS), np.float32), []
    for row in texts.toLocalIterator():
        if len(marks) == len(found):      # only where documents repeat an id
            found = np.concatenate([found, np.zeros_like(found)])
        found[len(marks)] = terms(row["text"])
        marks.append(row["quality"])
    return NeighbourVote.fit(found[:len(marks)], marks) if marks else None


def quality_score(model: NeighbourVote | None, text: Column, block: int = 256) -> Column:
    """Score a text column from 0 (poor) to 1 (good), in blocks of ``block`` texts.

    Null and empty texts get the mean label of all examples.  Without a model every score is 1, so
    that nothing is rejected unseen.
    """
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.scores(texts.iloc[k:k + block].tolist()) for k in range(0, len(texts), block)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)


def good_documents(docs: DataFrame, model: NeighbourVote | None, least: float = 0.3) -> DataFrame:
    """Keep the documents that score ``least`` or more, all columns as given."""
    return docs.where(quality_score(model, docs["text"]) >= least)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; 0.3 and above predicts good quality."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
