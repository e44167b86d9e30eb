"""Quality rules on repetition: how much of a text lies in repeated word runs and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import table

BASE = np.uint64(0x9E3779B97F4A7C15)      # odd, so that no power of it is zero
SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 50                        # percent of words in repeated runs of three
# Largest share of a text's characters that may lie in word runs of each length which stood
# earlier in the text, and in earlier lines.
RUN_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_SHARE = 0.20

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
STARTS = np.arange(256) & 0xC0 != 0x80    # bytes that begin a character
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rolling_hashes(words: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all runs of each length; a run's hash is its first words' times ``BASE`` plus the last word."""
    have, length = words, 1
    for wanted in sorted(lengths):
        while length < wanted and len(have) > 0:
            have, length = have[:-1] * BASE + words[length:], length + 1
        yield wanted, have if length == wanted else have[:0]


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more, and which of them occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    later, every = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    every[order[:-1]] = same
    return every | later, later


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """The words that lie in a run starting at one of the marked places."""
    edges = np.zeros(count + 1, np.int64)
    places = np.flatnonzero(starts)
    edges[places] += 1
    edges[places + length] -= 1           # places are distinct, and so are these ends
    return np.cumsum(edges[:-1]) > 0


def measure(raw: bytes | None, lengths: list[int]) -> tuple[tuple[int, ...], np.ndarray]:
    """Counts of a whole text in UTF-8, and the share of its characters in repeats of each kind.

    The shares are those of runs of each length and then that of lines.
    """
    shares = np.zeros(len(lengths) + 1)
    words = (raw or b"").split()
    if not words:
        return (0, 0, _symbols(raw), 0, 0), shares
    codes = np.frombuffer(raw, np.uint8)
    distinct = {word: k for k, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(distinct.__getitem__, words), np.uint64, len(words))
    ends = np.flatnonzero(np.diff(IS_SPACE[codes], append=True).astype(bool) & ~IS_SPACE[codes])
    before = np.cumsum(STARTS[codes] & ~IS_SPACE[codes])[ends]
    chars = np.diff(before, prepend=0)
    total = int(before[-1])

    repeated = 0
    if len(distinct) < len(words):
        for length, hashes in rolling_hashes(_mixed(numbers), [3, *lengths]):
            every, later = repeats(hashes)
            if not later.any():           # longer runs cannot repeat either
                break
            if length == 3:
                repeated = int(covered(every, 3, len(words)).sum())
            if length in lengths:
                shares[lengths.index(length)] = chars[covered(later, length, len(words))].sum() / total
    lines, again, lost = set(), 0, 0
    for line in raw.split(b"\n"):
        if line in lines:
            again += 1
            lost += sum(map(_characters, line.split()))
        elif line and not line.isspace():
            lines.add(line)
    shares[-1] = lost / total
    return (len(words), total, _symbols(raw), again, repeated), shares


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Word numbers spread over 64 bits, each to a value of its own."""
    mixed = (numbers + np.uint64(1)) * BASE
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _characters(word: bytes) -> int:
    return len(word.decode(errors="replace")) if not word.isascii() else len(word)


def _symbols(raw: bytes | None) -> int:
    return len(raw) - len(raw.translate(None, SYMBOLS)) if raw else 0


def repetition_rules(docs: DataFrame, run_shares: Mapping[int, float] = RUN_SHARES, line_share: float = LINE_SHARE,
                     fewest_words: int = FEWEST_WORDS, most_repeated: int = MOST_REPEATED,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge whole texts by how much they repeat themselves.

    Words are parted by ASCII white space.  ``run_shares`` maps lengths of word runs to the largest
    share of a text's characters (white space aside) that may lie in runs which occurred earlier in the
    text; ``line_share`` is the same for whole lines.  Runs are compared by 64-bit rolling hashes.

    Returns one row per document: the id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (those of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in runs of three found twice or more), ``base_failed`` (fewer than
    ``fewest_words`` words, or over ``most_repeated`` percent of them repeated), ``kept`` (neither that nor a
    share too large), and the shares, ``run_shares`` in order of length and ``line_share``.  Null and
    empty texts have no words and fail.  An empty table gives no rows.
    """
    lengths = sorted(run_shares)
    limits = np.array([run_shares[n] for n in lengths] + [line_share])
    fields = ", ".join(f"{c} long" for c in COLUMNS)

    @F.pandas_udf(f"{fields}, within boolean, run_shares array<double>, line_share double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [measure(raw, lengths) for raw in texts]
        out = pd.DataFrame([counts for counts, _ in found], columns=list(COLUMNS), dtype="int64")
        shares = [s for _, s in found]
        return out.assign(within=[bool((s <= limits).all()) for s in shares],
                          run_shares=[s[:-1] for s in shares], line_share=[float(s[-1]) for s in shares])

    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (docs.select(docs[id_col].alias(id_col), judge(docs[text_col].cast("binary")).alias("m"))
            .select(id_col, "m.*").withColumn("base_failed", failed)
            .select(id_col, *COLUMNS, "base_failed", (~F.col("base_failed") & F.col("within")).alias("kept"),
                    "run_shares", "line_share"))


def repetition_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdicts of all documents."""
    return repetition_rules(table(spark, data_dir, "documents"))
