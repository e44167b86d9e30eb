"""Licence notices in source files and documents, found through their rarest words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# phrase of a notice and the label it stands for; every place of these is counted
BASE_PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

# further notices: templates and the phrase that must stand in them word for word
NOTICES = [
    ("this work is licensed under the gnu general public license version 3",
     "gnu general public license version 3", "gpl-3"),
    ("this work is licensed under the gnu general public license version 2",
     "gnu general public license version 2", "gpl-2"),
    ("licensed under the gnu lesser general public license", "gnu lesser general public license",
     "lgpl"),
    ("this source code form is subject to the terms of the mozilla public license",
     "mozilla public license", "mpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms", "bsd"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge", "mit"),
]

# short wordings in common use, each of which is a notice by itself
WORDINGS = {
    "gpl-3": ["gnu general public license as published by the free software foundation either version 3",
              "gnu general public license as published by the free software foundation version 3",
              "under the gnu general public license version 3", "of the gnu general public license version 3",
              "gnu general public license v3", "under the gnu gpl v3", "under the gpl v3", "under the gplv3",
              "license identifier gpl 3 0"],
    "gpl-2": ["gnu general public license as published by the free software foundation either version 2",
              "gnu general public license as published by the free software foundation version 2",
              "under the gnu general public license version 2", "of the gnu general public license version 2",
              "gnu general public license v2", "under the gnu gpl v2", "under the gpl v2", "under the gplv2",
              "license identifier gpl 2 0"],
    "lgpl": ["under the gnu lesser general public license", "terms of the gnu lesser general public license",
             "terms of the gnu library general public license", "under the lgpl", "license identifier lgpl"],
    "mpl": ["under the mozilla public license", "terms of the mozilla public license", "under the mpl",
            "license identifier mpl"],
    "bsd": ["under the bsd license", "under a bsd style license", "under the bsd 3 clause", "under the bsd 2 clause",
            "governed by a bsd style license", "license identifier bsd"],
    "mit": ["license identifier mit", "under the terms of the mit license"],
    "apache-2": ["under the apache 2 0 license", "under the apache license 2 0", "license identifier apache 2 0"],
    "cc-by-nc": ["creative commons attribution noncommercial", "creative commons attribution non commercial"],
}
NOTICES += [(words, words, label) for label, wordings in WORDINGS.items() for words in wordings]


def notice_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of the licence vocabulary occurs; one number a word."""
    found = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary))))
                         .alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in found.collect()}


def scan_licences(docs: DataFrame, base: list[tuple] = BASE_PHRASES, notices: list[tuple] = NOTICES,
                  rare: int = 2, least: float = 0.6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find licence notices in every text.

    Each template is posted under its ``rare`` words of the highest inverse document
    frequency, counted over all texts, with their positions in the template.  A word of a text
    that has a posting proposes the place where that template would start.  Places on which
    the postings agree, or which only one of them proposes, are scored by the share of
    template words that stand there; a notice needs a share of ``least`` and its key phrase
    word for word.  Base phrases must stand there whole.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, from 0; null without
    any), ``base_labels``, ``labels`` (both distinct, sorted, comma-joined; empty if none) and
    ``score``, the highest share of a template found (0 if none reaches ``least``).  Null and empty
    texts have no words and no labels.
    """
    templates = [(p.split(), p.split(), label, True) for p, label in base] + [
        (t.split(), p.split(), label, False) for t, p, label in notices]
    words = docs.select(docs[id_col].alias("doc_id"), notice_words(docs[text_col]).alias("words"))
    counts = document_frequencies(words, sorted({w for t in templates for w in t[0]}))

    postings: list[list[tuple[str, int]]] = []
    for template, phrase, _, _ in templates:
        # a notice is looked up by words of its key phrase, which must be there
        at = next(k for k in range(len(template)) if template[k:k + len(phrase)] == phrase)
        chosen = sorted({w: k for k, w in reversed(list(enumerate(phrase, at)))}.items(),
                        key=lambda p: (counts.get(p[0], 0), p[1]))
        postings.append(chosen[:rare])
    looked_up = F.array(*map(F.lit, sorted({w for p in postings for w, _ in p})))

    n = F.size("words")
    seen = F.when(F.arrays_overlap("words", looked_up), F.transform(
        F.filter(F.sequence(F.lit(0), n - 1),
                 lambda i: F.array_contains(looked_up, F.get("words", i))),
        lambda i: F.struct(i.alias("at"), F.get("words", i).alias("word"))))
    places = words.withColumn("seen", seen)
    none = F.expr("cast(array() as array<struct<at:int,share:double>>)")
    for k, (template, phrase, _, _) in enumerate(templates):
        places = places.withColumn(f"found{k}", F.when(
            F.col("seen").isNotNull(), _places(template, phrase, postings[k], least)).otherwise(none))

    bases = [k for k, t in enumerate(templates) if t[3]]
    starts = F.concat(*(F.col(f"found{k}") for k in bases))["at"]
    every = F.concat(*(F.col(f"found{k}") for k in range(len(templates))))["share"]

    def labels(chosen) -> Column:
        own = F.array(*(F.when(F.size(f"found{k}") > 0, F.lit(templates[k][2])) for k in chosen))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(own))), ",")

    return places.select(
        "doc_id", n.cast("long").alias("n_words"), F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(bases).alias("base_labels"), labels(range(len(templates))).alias("labels"),
        F.coalesce(F.array_max(every), F.lit(0.0)).alias("score"))


def _places(template: list[str], phrase: list[str], postings: list[tuple[str, int]],
            least: float) -> Column:
    """Starts of a template in ``words`` and the share of its words that stand there."""
    at = next(k for k in range(len(template)) if template[k:k + len(phrase)] == phrase)

    def starts(word: str, offset: int) -> Column:
        return F.transform(F.filter("seen", lambda s: s["word"] == word), lambda s: s["at"] - offset)

    def share(start: Column) -> Column:
        here = [F.when((start + k >= 0) & (F.get("words", start + k) == word), 1).otherwise(0)
                for k, word in enumerate(template)]
        return sum(here, F.lit(0)) / len(template)

    proposed = F.array_distinct(F.concat(*(starts(*p) for p in postings)))
    wanted = F.array(*map(F.lit, phrase))
    whole = F.filter(proposed, lambda s: (s + at >= 0) & (
        F.slice("words", F.greatest(s + at, F.lit(0)) + 1, len(phrase)) == wanted))
    return F.filter(F.transform(whole, lambda s: F.struct(s.alias("at"), share(s).alias("share"))),
                    lambda r: r["share"] >= least)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(table(spark, data_dir, "documents"))
