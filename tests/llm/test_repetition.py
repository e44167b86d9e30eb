"""Repetition rules against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from freshet.llm import repetition

WORD = r"[^\x20\x09-\x0D]+"


def _plain(text: str | None) -> dict:
    text = text or ""
    words = re.findall(WORD, text)
    counted = lambda n: Counter(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    total = sum(map(len, words))

    def share(n: int) -> float:
        seen, inside = set(), set()
        for k in range(len(words) - n + 1):
            run = tuple(words[k:k + n])
            if run in seen:
                inside |= set(range(k, k + n))
            seen.add(run)
        return sum(len(words[k]) for k in inside) / total if total else 0.0

    threes = counted(3)
    repeated = {k + i for k in range(len(words) - 2) for i in range(3) if threes[tuple(words[k:k + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    later = [line for k, line in enumerate(lines) if line in lines[:k]]
    lost = sum(len(w) for line in later for w in re.findall(WORD, line)) / total if total else 0.0
    shares = [share(n) for n in sorted(repetition.RUN_SHARES)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    within = all(s <= repetition.RUN_SHARES[n] for s, n in zip(shares, sorted(repetition.RUN_SHARES)))
    return {"n_words": len(words), "word_chars": total, "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(later), "n_repeat_words": len(repeated), "base_failed": failed,
            "kept": not failed and within and lost <= repetition.LINE_SHARE, "run_shares": shares, "line_share": lost}


def _texts() -> list[str | None]:
    """Made-up texts: few different words, repeated lines, signs, wide characters, odd white space."""
    random = np.random.default_rng(5)
    texts = [None, "", " \n\t ", "one", "a a a", "a b a b a b", "\n\n", "x\r\nx\r\nx", "é é é é é é", "𝄞 # 𝄞 |"]
    for words, size in [(3, 60), (8, 200), (30, 400), (400, 900), (5000, 2000)]:
        for _ in range(12):
            parts = [f"w{k}é" if k % 3 else f"W{k}*" for k in random.integers(0, words, size)]
            line = " ".join(parts[:int(random.integers(1, 40))])
            for k in range(int(random.integers(0, 9))):
                parts.insert(int(random.integers(0, len(parts))), "\n" + line + "\n")
            texts.append(" ".join(parts))
    long = " ".join(map(str, random.integers(0, 10 ** 6, 60_000)))
    return texts + [long, "same " * 60_000, "x" * 300_000]


def test_counts_and_verdicts_match_plain_counting(spark):
    texts = _texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r.asDict() for r in repetition.repetition_rules(frame).collect()}
    assert len(got) == len(texts)
    assert {r["kept"] for r in got.values()} == {True, False}
    for number, text in enumerate(texts[:-3] + texts[-1:]):
        row = got[number if number < len(texts) - 3 else len(texts) - 1]
        for name, value in _plain(text).items():
            assert row[name] == (pytest.approx(value) if "share" in name else value), (number, name)
    assert got[len(texts) - 2]["n_repeat_words"] == 60_000
    assert got[len(texts) - 3]["kept"]


def test_null_ids_and_repeated_rows_each_have_a_row(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b")]
    got = repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, (r["doc_id"] for r in got.collect()))) == ["1", "1", "None"]
    assert repetition.repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
