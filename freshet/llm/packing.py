"""Packing of tokenized documents into training sequences, in order and with little padding."""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from freshet.llm.common import table, tidy

END_OF_TEXT = 2
KNOWN_WORDS = 600_000
LONG_WORD = 64
LATIN_END, DOTTED_I = "\u0250", "\u0130"  # below, composed letters have one small letter each
HORIZON = 256                             # sequences planned together


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, with the ids of known words kept.

    For tokenizers that drop white space and never join what it parts: a text's ids are those of
    its words in turn, and most words occur again and again.  New words of Latin letters are
    lower-cased and split here by the tokenizer's own pattern, so that its model only sees
    pieces that are new as well; all others go through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        self.split = regex.compile(setup["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"][0] for t in setup["added_tokens"]}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        vocabulary = setup["model"]["vocab"]
        self.closes = np.zeros(max(vocabulary.values()) + 1024, bool)
        self.closes[[i for t, i in vocabulary.items()
                     if t.endswith("</w>") and t != "</w>" and not t[:-4].strip(".!?")]] = True

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            known = piece if piece.isascii() else self.as_bytes.pre_tokenize_str(piece)[0][0]
            found = np.array([t.id for t in self.model.tokenize(known)], "<u4").tobytes()
            if len(piece) <= LONG_WORD:
                self.pieces[piece] = found
        return found

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if max(text) < LATIN_END and DOTTED_I not in text and self.special.isdisjoint(text):
            return b"".join(map(self._piece, self.split(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        if len(self.pieces) > KNOWN_WORDS:
            self.pieces.clear()
        words = (text or "").encode().split()
        new = set(words).difference(self.words)
        for word in new:
            self.words[word] = self._word(word)
        found = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")
        for word in new:
            if len(word) > LONG_WORD:
                del self.words[word]
        return found


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all parts that a worker process packs."""
    return WordTokenizer(path)


def plan_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Choose the ends of windows of at most ``length`` tokens.

    ``places`` are the allowed cuts in increasing order, from 0 to the end, no two further apart
    than ``length``; ``costs`` is what a cut there costs.  The sum of padding and costs is the
    least possible.  The best cost up to place j is min over earlier places i in reach of
    best(i) + length - (j - i) + cost(j); as best(i) + i does not depend on j, a monotone queue
    keeps the minimum of the sliding range.
    """
    at, cost = places.tolist(), costs.tolist()
    best, back = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0][1]] > length:
            queue.popleft()
        value, i = queue[0]
        best[j], back[j] = value + length - here + cost[j], i
        total = best[j] + here
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def allowed_cuts(ends: np.ndarray, sentences: np.ndarray, length: int, sentence_cost: float,
                 word_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Document ends cost nothing, sentence ends a little, and places inside a sentence more.

    The latter are allowed at every sixteenth of a window, so that text without sentences can
    be cut too.
    """
    total = int(ends[-1])
    cost = np.full(total + 1, np.inf)
    cost[::max(1, length // 16)] = word_cost
    cost[sentences] = sentence_cost
    cost[ends] = 0
    cost[0] = 0
    places = np.flatnonzero(np.isfinite(cost))
    return places, cost[places]


class Packer:
    """Packs a run of documents in their order; holds no more than one horizon of tokens."""

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def __init__(self, tokenizer: WordTokenizer, length: int, first: int, costs: tuple[float, float]):
        self.tokenizer, self.length, self.next, self.costs = tokenizer, length, first, costs
        self.docs: list[tuple] = []       # id, ids not yet packed, ids before these, all ids
        self.held = 0

    def add(self, doc_id, text: str | None) -> Iterator[tuple]:
        ids = np.append(self.tokenizer.ids(text), np.uint32(END_OF_TEXT)).astype("<u4")
        self.docs.append((doc_id, ids, 0, len(ids)))
        self.held += len(ids)
        if self.held >= HORIZON * self.length:
            yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Plan all held tokens; the last window waits for what follows, unless nothing does."""
        if not self.docs:
            return
        stream = np.concatenate([d[1] for d in self.docs])
        ends = np.cumsum([len(d[1]) for d in self.docs])
        sentences = np.flatnonzero(self.tokenizer.closes[stream]) + 1
        cuts = plan_cuts(*allowed_cuts(ends, sentences, self.length, *self.costs), self.length)
        if last:
            cuts = cuts[:-1] + _powers_of_two(cuts[-2] if len(cuts) > 1 else 0, cuts[-1], self.length)
        else:
            cuts = cuts[:-1]
        begin, k, used = 0, 0, 0          # used: ids of document k already packed here
        for end in cuts:
            at = begin
            while at < end:
                doc_id, ids, before, total = self.docs[k]
                piece = ids[used:used + end - at]
                yield (doc_id, before + used, len(piece), zlib.crc32(piece.tobytes()), total,
                       self.next, at - begin)
                at, used = at + len(piece), used + len(piece)
                if used == len(ids):
                    k, used = k + 1, 0
            begin, self.next = end, self.next + 1
        rest = self.docs[k:]
        if rest and used:
            doc_id, ids, before, total = rest[0]
            rest[0] = (doc_id, ids[used:], before + used, total)
        self.docs, self.held = rest, len(stream) - begin


def _powers_of_two(begin: int, end: int, length: int) -> list[int]:
    """Ends of sequences for a last window: sizes that are powers of two need no padding."""
    cuts = []
    while begin < end:
        begin += min(1 << ((end - begin).bit_length() - 1), length)
        cuts.append(begin)
    return cuts


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, sentence_cost: float = 4.0,
                   word_cost: float = 64.0, id_col: str = "doc_id", text_col: str = "text",
                   keep_tokenizer: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Documents keep the order in which they are stored.  Each is its token ids and an end mark;
    every id lies in exactly one piece.  Windows are cut where padding plus the costs of cutting
    a document at a sentence's end (``sentence_cost``) or within one (``word_cost``) are least.
    The end of each stored part is cut into sequences whose sizes are powers of two, which are
    not padded.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its document's ids,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` there.  Null and empty texts are an
    end mark alone.  Rows that repeat an id or a text are packed one by one; a null id stays
    null.  An empty table gives no pieces.

    Workers keep the tokenizer and the words it has seen for their next task, which saves time.  Without
    ``keep_tokenizer`` they drop both after each task and hold some 150 MB less afterwards.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        packer = Packer(_tokenizer(tokenizer_path), length,
                        TaskContext.get().partitionId() << 40, (sentence_cost, word_cost))
        ready = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ready.extend(packer.add(None if pd.isna(doc_id) else int(doc_id), text))
                if len(ready) > 50_000:
                    yield _pieces(ready)
                    ready = []
        yield _pieces(ready + list(packer.pack(last=True)))
        if not keep_tokenizer:
            _tokenizer.cache_clear()

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInPandas(
        tidy(pack), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")


def _pieces(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=Packer.columns).astype({"doc_id": "Int64"})


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())
