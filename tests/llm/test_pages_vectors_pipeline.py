"""WARC round trips, exact vector search, components and the document pipeline."""

from __future__ import annotations

import hashlib
import base64

import numpy as np
import pytest

import corpus_pipeline
from panelcast.llm import secrets, topk, warc
from panelcast.llm.components import components
from panelcast.session import new_run_dir

PAGES = "page_id long, url string, html string, payload string"


def test_archives_give_every_payload_back(spark):
    odd = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    htmls = ["<p>x", None, "", odd, "<p>x", "é" * 300_000, odd * 9_000]
    pages = spark.createDataFrame([(i, "http://a/\r\nb" if i else None, h, "") for i, h in enumerate(htmls)], PAGES)
    path = new_run_dir(spark, "archives")
    warc.write_archives(pages, path)
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(htmls)
    for i, h in enumerate(htmls):
        payload = (h or "").encode()
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if i in (2, 4):
            assert (rows[i].record_type, rows[i].refers_to) == ("revisit", f"urn:page:{i - 1 if i == 2 else 0}")
        else:
            assert rows[i].record_type == "response" and bytes(rows[i].payload or b"") == payload


def test_archives_give_repeated_pages_back(spark):
    long, other = "é" * 100_000, "x" * 100_000
    rows = [(1, "http://a/", long), (1, "http://a/", long), (1, None, other), (2, "http://b/", long), (3, None, "y")]
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    got = [(int(n.split(":")[-1]), r.url, bytes(r.payload or b"").decode()) for n, r in found.items()]
    assert sorted(got, key=str) == sorted([*rows[:3], (2, "http://b/", ""), rows[4]], key=str)
    revisit, = (r for r in found.values() if r.record_type == "revisit")
    assert bytes(found[revisit.refers_to].payload).decode() == long


def test_damaged_framing_is_an_error():
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(ValueError):
        list(warc.parse_records(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nabc"))


def best_by_brute_force(ids, vectors, queries, k):
    found = []
    for i in queries:
        scores = sorted((-int(vectors[i] @ v), int(ids[j])) for j, v in enumerate(vectors) if ids[j] != ids[i])
        found += [(int(ids[i]), r, j, -s) for r, (s, j) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("spread", [1, 200])
def test_block_search_equals_brute_force(spread):
    rng = np.random.default_rng(spread)
    ids, vectors = rng.permutation(900), rng.integers(-spread, spread + 1, (900, 6))
    rows = topk.block_top_k(ids[:40], vectors[:40], ids, vectors, 5)
    want = best_by_brute_force(ids, vectors, range(40), 5)
    assert sorted(rows) == sorted((q, j, s) for q, _, j, s in want)


def test_search_over_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 3)
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [0.001, -0.001]), (8, [1.0]), (9, [-1.0, 0.0]), (10, [2.0, 2.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = topk.top_k(vectors.where("id = 0"), vectors, 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 10, 196608), (0, 2, 1, 81920), (0, 3, 2, 81920)]
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 50)] + [(9, i) for i in range(1, 9)] + [(70, 60), (60, 70), (5, 5)]
    rows = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert rows == {**{i: 20 for i in range(20, 51)}, **{i: 1 for i in range(1, 10)}, 60: 60, 70: 60}


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    words = " ".join(f"word{i}" for i in range(60))
    key = "0123456789abcdef" * 2  # a credential made up for the test
    rows = [(0, words, "en", 1, "x"), (1, words, "en", 1, "x"), (2, "123", "en", 3, "x"), (3, None, None, None, None),
            (4, f"this is the one {key} and no other", "en", 1, "x"), (5, "der hund und die katze", "de", 22, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, blob string")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, data_root)
        assert kept.columns == docs.columns
    texts = {r.doc_id: r for r in kept.collect()}
    assert set(texts) == {0, 4, 5}
    assert texts[4].text == f"this is the one {secrets.MASK} and no other" and texts[4].n_chars == len(texts[4].text)
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), data_root).count() == 0
