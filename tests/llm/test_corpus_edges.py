"""Corpus operators on odd input: clashing column names, repeated ids, long lists, texts without words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from freshet.llm import mixing, quality, simhash, substrings, urls, warc
from freshet.llm.components import connected_components
from freshet.session import new_work_path


def _judged(url: str | None, rules: list[tuple]) -> tuple:
    """The longest rule that fits a url, and its verdict, by trying all of them."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


@pytest.mark.parametrize("most_bits", [urls.MOST_BITS, 64])
def test_url_verdicts_match_trying_every_rule(spark, monkeypatch, most_bits):
    monkeypatch.setattr(urls, "MOST_BITS", most_bits)
    choose = random.Random(1)
    host = lambda: ".".join(choose.choices("abc", k=choose.randint(1, 4)))
    path = lambda: "/" + "".join(choose.choices("xy/", k=choose.randint(0, 4)))
    rules = list({(h, p): (h, p, choose.choice(["allow", "block"])) for h, p in
                  [(host(), path()) for _ in range(300)]}.values())
    pages = [f"http://{host().upper()}{path()}{choose.choice(['', '?a/b', '#c'])}" for _ in range(500)]
    pages += [None, "", "no scheme", "://", "http://", pages[0]]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    got = urls.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {k: _judged(u, rules) for k, u in enumerate(pages)}


@pytest.mark.parametrize("node", [simhash.NODE, -1])
def test_near_codes_connect_every_near_pair(spark, monkeypatch, node):
    """Finer nodes, as used for very many codes, find the same groups."""
    monkeypatch.setattr(simhash, "NODE", node)
    choose = random.Random(2)
    codes = {choose.getrandbits(64) for _ in range(150)}
    for code in list(codes):
        for _ in range(2):
            code ^= sum(1 << b for b in choose.sample(range(64), choose.randint(1, 6)))
            codes.add(code)
    codes = sorted(codes)
    root = list(range(len(codes)))
    find = lambda k: k if root[k] == k else find(root[k])
    for b, two in enumerate(codes):
        for a, one in enumerate(codes[:b]):
            if (one ^ two).bit_count() <= 4 and find(a) != find(b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = [(k, code - (1 << 64) if code >> 63 else code) for k, code in enumerate(codes)]
    links = simhash.near_codes(spark.createDataFrame(rows, "id long, code long"), 4)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: find(k) for k in range(len(codes)) if find(k) != k} != {}


def test_stages_keep_columns_with_any_name(spark):
    rows = [(k, f"text {k} " + "some words that stand here " * 12, "en", "web", 9, k, "r") for k in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                        "`a.b` int, `row` string").repartition(2)
    for stage in (simhash.one_of_each_group, substrings.cut_repeated_passages, mixing.mixed_documents):
        got = stage(frame)
        assert got.columns == frame.columns
        assert all(r["a.b"] == r["doc_id"] and r["row"] == "r" for r in got.collect())


def test_archive_records_have_names_of_their_own(spark):
    pages = [(None, "u", "same"), (None, "u", "same"), (1, "u", "same"), (1, "u", "other"), (1, "u", "same")]
    folder = new_work_path(spark, "test")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    assert warc.archive_pages(frame, folder).where("record_type = 'revisit' and refers_to = 1").count() == 3
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{folder}/records")
    names, referred = [], set()
    for file in files.collect():
        for raw in warc.inflated_records(iter([bytes(file["content"])])):
            fields, _, _ = warc.parse(raw)
            names.append(fields["WARC-Record-ID"])
            referred |= {fields["WARC-Refers-To"]} if "WARC-Refers-To" in fields else set()
    assert len(names) == len(set(names)) == 5
    assert len(referred) == 1 and referred < set(names)


def test_stores_named_as_spark_names_them():
    store, path = warc._store("s3a://bucket/folder?region=eu-west-1")  # a given region needs no look-up
    assert (store.type_name, path) == ("s3", "bucket/folder")


def test_texts_without_words_get_the_mean_label():
    texts = ["good plain words"] * 3 + ["BUY!!! NOW!!!"]
    model = quality.NeighbourVote.fit(np.stack([quality.terms(t) for t in texts]).astype(np.float32), [1, 1, 1, 0])
    assert model.scores([None, ""]) == pytest.approx([0.75, 0.75])


def test_pipeline_packs_what_its_stages_leave(spark, sf_tiny):
    """Every piece belongs to a kept document, and each time one is packed, it is packed whole."""
    got = corpus_pipeline.run(spark, sf_tiny).toPandas()
    assert set(got.columns) >= {"doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"}
    assert (got.groupby("sequence_id").length.sum() <= 4096).all()
    packed = got.groupby(["doc_id", "doc_tokens"]).length.sum().reset_index()
    assert (packed.length % packed.doc_tokens == 0).all()
    ids = {r[0] for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id").collect()}
    assert 0 < got.doc_id.nunique() < len(ids) and set(got.doc_id) <= ids
