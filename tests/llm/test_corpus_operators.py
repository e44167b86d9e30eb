"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest

from freshet.llm import (components, licences, mixing, packing, quality, simhash, spots, substrings,
                         urls, vectors, warc)
from freshet.session import new_work_path

DOCS = "doc_id long, text string, source string, n_words long, row string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{k}" for k in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = prose(70), prose(3000)
    rows = [None, "", " \n", "one", prose(49), shared, prose(20) + " " + shared + "\n" + prose(30),
            shared + " " + prose(80), long, long, long[:-3] + "zz", "Ünï ñ " + prose(60)]
    return [(k, t, ["a", "b", None][k % 3], 1, "x") for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts + [(None, "no id", "a", 1, "x")], DOCS)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(99, k) for k in range(50, 60)] + [(5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 10 for k in range(11, 41)} | {
        k: 50 for k in [*range(51, 60), 99]}


def without_known_passages(texts):
    """Words, words removed and words left of each (id, text, ...) row, in order of id."""
    seen, left = {}, {}
    for doc_id, text, *_ in texts:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k:k + 50]), doc_id) < doc_id:
                gone.update(range(k, k + 50))
        left[doc_id] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return left


def passages_left(docs):
    found = substrings.without_repeats(docs).where("doc_id is not null").collect()
    return {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in found}


def test_passages_of_stuck_text(spark):
    # texts stuck on a few words, made up for this test
    rng = random.Random(5)
    stuck = ["the", "is so", "a b c", " ".join(f"w{k}" for k in range(45)), " ".join(f"v{k}" for k in range(61))]
    rows = []
    for doc_id in range(60):
        parts = []
        for _ in range(rng.randint(1, 3)):
            words = (rng.choice(stuck) + " ") * 200
            at = rng.randint(0, 5)
            parts += words.split()[at:at + rng.randint(40, 190)] + [f"x{rng.randint(0, 3)}"] * rng.randint(0, 2)
        rows.append((doc_id, " ".join(parts)))
    assert passages_left(spark.createDataFrame(rows, "doc_id long, text string")) == without_known_passages(rows)


def test_passages_match_brute_force(docs, texts):
    assert passages_left(docs) == without_known_passages(texts)
    assert substrings.cut_repeated_passages(docs).columns == docs.columns
    assert substrings.without_repeats(docs.limit(0)).count() == 0


def test_simhash_groups_match_brute_force(docs, texts):
    codes = {d: simhash.fingerprint(t, 4) for d, t, *_ in texts}
    group = {d: d for d in codes}
    for _ in codes:
        for a in codes:
            for b in codes:
                if ((codes[a] ^ codes[b]) & (2 ** 64 - 1)).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    found = simhash.simhash_groups(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == group
    kept = simhash.one_of_each_group(docs.union(docs.where("doc_id is not null")))
    assert kept.columns == docs.columns and kept.count() == len(set(group.values())) + 1


def test_vector_links_at_the_threshold(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 32))
    near = base + rng.normal(size=base.shape) * 0.3        # cosines around 0.95
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.concatenate([base, near]))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, base[0].tolist(), None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.linked_vectors(frame).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    got = np.array([found[k].n_links for k in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() > 0
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in range(900, 904))


def test_archives_round_trip(spark):
    pages = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\n" * 9)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(frame, new_work_path(spark, "test")).collect()}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert found[page_id].payload_bytes == len(raw)
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert {k: r.refers_to for k, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}


def test_packing_keeps_every_id_once(docs, texts):
    path = packing.tokenizer_file()
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)
    ids = {d: np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for d, t, *_ in texts}
    pieces = packing.pack_documents(docs.where("doc_id is not null"), path, length=256).collect()
    for d, own in ids.items():
        mine = sorted((r for r in pieces if r.doc_id == d), key=lambda r: r.start)
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]]
        assert all(r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes()) for r in mine)
        assert sum(r.length for r in mine) == len(own)


def test_quality_votes_learn_shouting():
    good = ["the quick fox ran over a hill. " * k for k in range(2, 12)]
    bad = ["THE!! QUICK!! FOX!! " * k for k in range(2, 12)]
    model = quality.NeighbourVote.fit(
        np.stack([quality.terms(t) for t in good + bad]).astype(np.float32), [1.0] * 10 + [0.0] * 10)
    scores = model.scores(["a dog slept near the old barn.", "OLD!! DOGS!! SLEEP!!", "", None])
    assert scores[0] > 0.7 and scores[1] < 0.3 and ((0 <= scores) & (scores <= 1)).all()


def test_quality_votes_learn_wording():
    # prose and advertising made up for this test, alike in capitals, signs and word lengths
    rng = random.Random(2)
    prose = "river stone winter garden letter window mother church bridge silver autumn harbor".split()
    adverts = "casino bonus winner profit lender coupon luxury escort dollar jackpot viagra payday".split()

    def text(words):
        return " ".join(" ".join(rng.choices(words, k=6)).capitalize() + "." for _ in range(8))

    good, bad = [text(prose) for _ in range(40)], [text(adverts) for _ in range(40)]
    model = quality.NeighbourVote.fit(
        np.stack([quality.terms(t) for t in good + bad]).astype(np.float32), [1.0] * 40 + [0.0] * 40)
    scores = model.scores([text(prose) for _ in range(20)] + [text(adverts) for _ in range(20)])
    assert scores[:20].min() > 0.7 and scores[20:].max() < 0.3


def test_longest_url_rule_wins(spark):
    pages = [(1, "http://WWW.Example.com/en/1"), (2, "http://example.com/en/"), (3, "https://b.net/fr/?q"),
             (4, "http://x.org/"), (5, None), (6, "no scheme"), (7, "http://a.com"), (8, "http://a.com/b#c")]
    rules = spark.createDataFrame(urls.PAGE_RULES, "host string, path string, verdict string")
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/fr/", "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("com/", "allow")}


def test_mix_meets_capped_targets(docs):
    assert mixing.capped_targets([10, 100, 100], [3, 1, 1]) == [30.0, 90.0, 90.0]
    found = mixing.mix_sources(docs, block=16).collect()
    assert len(found) == docs.count() and all(r.taken <= 3 * r.size for r in found)
    for target in {r.target for r in found}:
        assert sum(r.taken for r in found if r.target == target) == int(target)
    mixed = mixing.mixed_documents(docs, block=16)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in found)


def test_mixed_documents_follow_the_schedule(spark):
    rows = [(k, " ".join([f"w{k}"] * 16), "b" if k < 10 else "a") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mixed = mixing.mixed_documents(docs, block=16).collect()
    repeated = [r.doc_id for r in mixed if r.source == "b"]
    assert len(set(repeated)) == 10 and repeated == repeated[:10] * 3
    shares = [sum(r.source == "b" for r in mixed[k:k + 20]) for k in range(len(mixed) - 19)]
    assert 4 <= min(shares) and max(shares) <= 8


def test_mix_tells_equal_rows_of_two_sources_apart(spark):
    rows = [(k, "one two three four", source) for k in (1, None) for source in ("a", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, block=4).collect()
    assert len(found) == 6 and all(r.taken <= 3 * r.size for r in found)
    assert sum(r.taken for r in found) == sum({r.target: int(r.target) for r in found}.values()) == 24
    mixed = mixing.mixed_documents(docs, block=4).collect()
    assert sum(len(r.text.split()) for r in mixed) == 24 and len({r.source for r in mixed}) == 3


def test_spots_follow_the_next_document(docs, texts):
    rows = {r.doc_id: r for r in spots.compare_with_edits(docs, runs=3).collect()}
    own = [t or "" for _, t, *_ in texts]
    for k, text in enumerate(own):
        changed = spots.edited(text, own[(k + 1) % len(own)])
        assert rows[k].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    assert rows[8].near_next == 1.0 and rows[8].fingerprint == rows[9].fingerprint
    assert rows[None].fingerprint == spots.fingerprint(spots.spots("no id"))
    assert rows[None].n_chars == 5 and rows[None].edited_sha256 is rows[None].near_next is None


def test_spots_of_text_without_anchors():
    menu = " | ".join(f"item{k}" for k in range(200))
    chinese = "".join(chr(0x4e00 + 7 * k) for k in range(200))
    prose = "the quick fox of a hill is in the old barn " * 40
    for text in (menu, chinese, "the " + menu):
        for following in (prose, "".join(f"other{k} " for k in range(300))):
            own, other = spots.spots(text), spots.spots(spots.edited(text, following))
            assert len(np.intersect1d(own, other)) > 0.4 * len(own)


def test_near_documents_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(40):
        words = [rng.choice(["the", "of", "a", *(f"w{k}" for k in range(30))]) for _ in range(rng.randint(3, 120))]
        texts.append(" ".join(words))
        for _ in range(3):                # copies of which a part is cut or changed
            copy = words[:rng.randint(len(words) // 2, len(words))]
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [spots.spots(t) for t in texts]
    first = [next(a for a in range(len(sets)) if np.array_equal(sets[a], own)) for own in sets]
    expected = {(a, b): spots.likeness(sets[a], sets[b]) for b in range(len(sets)) for a in range(b)
                if first[a] == a and first[b] in (a, b)}
    docs = spark.createDataFrame([*enumerate(texts), (900, texts[0]), (None, texts[0])], "doc_id long, text string")
    for least in (0.5, 0.8):
        found = {(r.doc_id, r.near_id): r.likeness for r in spots.near_documents(docs, least).collect()}
        assert found.pop((0, 900)) == 1.0
        assert found == {pair: value for pair, value in expected.items() if value >= least} and len(found) > 20


def test_licence_places(spark):
    rows = [(1, "Under the MIT License. CC BY-NC, cc by nc"), (2, "mit"), (3, None), (4, "apache license, version 2.0")]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 0, 7, "cc-by-nc,mit")
    assert found[4].labels == "apache-2" and found[2].n_base == found[3].n_base == 0 and found[3].n_words == 0


def test_common_licence_wordings(spark):
    header = ("under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation, "
              "either version {} of the License, or (at your option) any later version.")
    texts = {header.format("", 3): "gpl-3", header.format("", 2): "gpl-2", header.format("Lesser ", 3): "lgpl",
             "Licensed under the Mozilla Public License 2.0": "mpl", "// SPDX-License-Identifier: MIT": "mit",
             "Use of this source code is governed by a BSD-style license": "bsd",
             "Licensed under the Apache License, Version 2.0": "apache-2",
             "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
             "They wrote about the Mozilla Public License and the general public.": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licences.scan_licences(docs).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())
