"""Text operators against brute force, round trips, the tokenizer library and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import bpe, fingerprints, html_text, jaccard, language, licenses, packing, secrets
from panelcast.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, ids string"


def documents(spark, texts):
    """Documents with nulls and a column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def codec():
    return bpe.AutomatonCodec(bpe.read_tokenizer(bpe.default_tokenizer()))


def test_automaton_equals_the_library(tokenizer, codec):
    rng = random.Random(5)
    signs = "aaabcth erns'<|>\t\r\n\x1c\x85\xa0 ̧́éÉΣσİßＡ１½日\U0001f600."
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(3000)]
    texts += ["".join(rng.choices("aelorst", k=rng.randint(1, 60))) for _ in range(2000)]
    texts += ["a" * n for n in (1, 2, 3, 7, 33, 5000)] + ["!" * 99, "<|startoftext|>Hi<|endoftext|>x"]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert codec.encode(text) == ids, ascii(text)
        assert codec.decode(ids) == decoded
        assert codec.round_trip(text) == (" ".join(map(str, ids)), decoded)


def test_document_digests_of_odd_texts(spark, tokenizer):
    texts = [None, "", "The house.", "The house.", "x" * 50_000]
    tokenizer_json = bpe.read_tokenizer(bpe.default_tokenizer())
    rows = bpe.encode_decode_digests(documents(spark, texts), tokenizer_json).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert bpe.encode_decode_digests(documents(spark, []), tokenizer_json).count() == 0


def test_packing_is_gapless_and_keeps_every_id(spark, tokenizer):
    texts = [None, "", "one two three", "word " * 700, "a b", "a b"]
    tokens = packing.tokenize(documents(spark, texts).repartition(3),
                              bpe.read_tokenizer(bpe.default_tokenizer())).cache()
    pieces = packing.pack(tokens, sequence_tokens=64).collect()
    by_sequence, by_doc = {}, {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_doc.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
    for sequence, parts in by_sequence.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at == 64 or sequence == max(by_sequence)
    for doc, text in enumerate(texts):
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(by_doc[doc])), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    empty = packing.tokenize(documents(spark, []), bpe.read_tokenizer(bpe.default_tokenizer()))
    assert packing.pack(empty).count() == 0


def test_words_encoded_together_equal_the_library(tokenizer):
    rng = random.Random(8)
    signs = "aabcth'erns.,%<|>\t\xa0 \u0338\u0301éÉΣσİﬁß1½日\ufb1d"
    plain = ["".join(rng.choices("abcdéÉΣß", k=rng.randint(1, 9))) + rng.choice(["", ".", "%%%", "'"]) for _ in range(2000)]
    odd = ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(2000)] + ["<|endoftext|>.", "it's,"]
    for texts in (plain, odd):
        known = packing._ChunkIds(bpe.read_tokenizer(bpe.default_tokenizer()))
        known.learn([bpe.chunks(t) for t in texts])
        assert texts is odd or len(known) > 1000
        for text in texts:
            ids = np.frombuffer(b"".join(map(known.__getitem__, bpe.chunks(text))), "<u4").tolist()
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def groups_by_brute_force(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def copies(seed):
    """Made-up texts with exact copies, chains of near copies and a passage that many share."""
    rng = random.Random(seed)
    word = lambda: "w" + str(rng.randint(0, 5000))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t", "One two", "one TWO", "É a", "é a"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([4, 5, 6, 30, 90, 200]))]
        if rng.random() < 0.6:
            words += passage
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            for _ in range(rng.randint(0, 1 + len(words) // 50)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile", [jaccard.TILE_SHINGLES, 300])
def test_jaccard_join_equals_brute_force(spark, monkeypatch, tile):
    # Small tiles cut groups into bands and parts, which otherwise only happens to huge groups.
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    monkeypatch.setattr(jaccard, "_COUNTED_TOGETHER", tile)
    texts = copies(3)
    rows = jaccard.similar_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == groups_by_brute_force(texts)


def test_jaccard_join_counts_a_common_passage_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 40)
    monkeypatch.setattr(jaccard, "_COUNTED_TOGETHER", 40)
    monkeypatch.setattr(jaccard, "_FULL_TILES", 1)
    monkeypatch.setattr(jaccard, "_DEALT_TOGETHER", 60)
    # Made-up texts: all share one passage, and some are near copies besides.
    shared = " ".join(f"s{i}" for i in range(12))
    texts = [shared + " " + " ".join(f"d{i // 2 if i < 20 else i}x{j}" for j in range(20)) + (" end" if i % 2 else "")
             for i in range(60)]
    tiles = []
    kept = jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df, label: tiles.append((label, kept(df, label))) or tiles[-1][1])
    rows = jaccard.similar_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == groups_by_brute_force(texts)
    assert dict(tiles)["large-tiles"].count() > 0


def test_jaccard_join_of_repeated_rows(spark):
    common = " ".join(f"common{i}" for i in range(60))
    texts = [common + "".join(f" own{i}x{j}" for j in range(60)) for i in range(4)]
    texts.append(texts[3] + " end")
    docs = documents(spark, texts)
    rows = jaccard.similar_groups(docs.union(docs).union(docs.where("doc_id = 1"))).collect()
    want = groups_by_brute_force(texts)
    assert [group for _, group in want] == [0, 1, 2, 3, 3]
    assert len(rows) == 2 * len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, *w) for i, w in enumerate(want)}


def test_jaccard_join_of_scattered_ids(spark):
    texts = copies(5)
    ids = [(i * 0x9E3779B97F4A7C15) % (1 << 63) - (1 << 62) for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    want = groups_by_brute_force(texts)
    first = {g: min(ids[i] for i, (_, h) in enumerate(want) if h == g) for _, g in want}
    assert found == {ids[i]: (n, first[g]) for i, (n, g) in enumerate(want)}


@pytest.mark.parametrize("text", ["one two three four five six seven", "one two", "x" * 100 + " y " + "é" * 90, " " * 70, "a" * 64 + " b",
                                  " ".join(f"W{i % 9}" for i in range(60)) + " "])
def test_long_texts_have_the_same_shingles(monkeypatch, text):
    whole, = jaccard.shingle_sets([text])
    for size in (7, 8, 16, 33):
        monkeypatch.setattr(jaccard, "_SLICE_BYTES", size)
        cut = list(jaccard.shingle_sets(["short", text, None]))
        assert len(cut) == 3 and (cut[1] == whole).all() and len(cut[1]) == len(whole)


def test_a_text_of_20_mb_takes_bounded_memory():
    import tracemalloc

    text = "some words " * 900_000 + "x" * 10_000_000
    tracemalloc.start()
    found, = jaccard.shingle_sets([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3 and peak < 150 << 20


def test_jaccard_join_of_no_documents(spark):
    assert jaccard.similar_groups(documents(spark, [])).count() == 0


def test_language_on_held_out_documents(spark, data_root):
    docs = read_table(spark, data_root + "/sf0.01", "documents")
    found = language.document_languages(spark, data_root + "/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    model = language.train(["the cat and the dog " * 9, "der hund und die katze " * 9] * 20, ["en", "de"] * 20)
    assert model.predict([None, "", "123 !?", "the dog"])[:3] == [("und", 0.0)] * 3
    assert model.predict(["the dog and the cat", "die katze"]) == model.predict(["the dog and the cat", "die katze"])
    assert language.fit(documents(spark, ["no label"])) is None


# Credentials made up for the test.
SECRETS = ['PassWord: "abcdefgh1"', "token=secret: abcdefghijk", "api_key = short", "AKIA" + "B2" * 8,
           "AKIA123", "x" + "0123456789abcdef" * 2, "token = " + "ab12" * 10, None, "", "plain text"]


def test_secrets_and_ledger(spark):
    docs = documents(spark, SECRETS + SECRETS)
    ledger = secrets.scan_unseen(docs).cache()
    assert ledger.count() == len({t or "" for t in SECRETS})
    assert secrets.scan_unseen(docs, ledger).count() == 0
    rows = secrets.spans_by_row(docs, ledger).orderBy("doc_id").collect()
    kinds = [[(s.kind, s.start, s.end) for s in r.spans] for r in rows]
    assert kinds[:len(SECRETS)] == kinds[len(SECRETS):]
    assert kinds[:8] == [[("assign", 0, 20)], [], [], [("access", 0, 20)], [], [("hex", 1, 33)],
                         [("assign", 0, 48), ("hex", 8, 48)], []]
    clean = secrets.redact(docs, ledger)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    texts = [r.text for r in clean.orderBy("doc_id").collect()]
    assert texts[6] == secrets.MASK and texts[5] == "x" + secrets.MASK and texts[7] is None and texts[9] == "plain text"


def test_licenses_ignore_names_case_and_layout(spark):
    mit = dict((k, v) for k, v in reversed(licenses.KNOWN) if len(v) > 500)["MIT"]
    texts = ["Copyright (c) 2020 Someone\n" + mit.upper().replace(" ", "  "), "Text.\nreleased under the MIT licence",
             "the MIT license is nice", None, ""]
    rows = licenses.scan_licenses(documents(spark, texts), licenses.known_digests(spark)).orderBy("doc_id").collect()
    assert [(r.license_id, r.notices) for r in rows] == [("MIT", []), (None, ["MIT"]), (None, []), (None, []), (None, [])]


def test_licenses_of_whole_texts(spark):
    mit = dict((k, v) for k, v in reversed(licenses.KNOWN) if len(v) > 500)["MIT"].partition("\n")[2]
    whole = licenses.full_texts()
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0",
            "Unlicense"} <= {name for name, _ in whole}
    cases = [("MIT", mit), ("MIT", "The MIT License (MIT)\n\nCopyright (c) Some Corporation.\n\n" + mit),
             ("MIT", "© Someone\n" + mit), ("BSD-2-Clause", "BSD 2-Clause License\n\nCopyright (c) 2020, Someone\n"
                                            + dict(whole)["BSD-2-Clause"]), *whole]
    rows = licenses.scan_licenses(documents(spark, [text for _, text in cases]), licenses.known_digests(spark))
    assert [r.license_id for r in rows.orderBy("doc_id").collect()] == [name for name, _ in cases]


def test_fingerprints_follow_the_words(spark, data_root):
    rows = fingerprints.document_fingerprints(spark, data_root + "/sf0.001").cache()
    docs = {r.doc_id: r.text or "" for r in read_table(spark, data_root + "/sf0.001", "documents").collect()}
    ids = sorted(docs)
    for r in rows.collect():
        text, after = docs[r.doc_id], docs[ids[(ids.index(r.doc_id) + 1) % len(ids)]]
        cut = len(text) // 4
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert rows.where("n_chars > 500").agg(F.percentile("near_edited", F.lit(0.1))).first()[0] > 0.4
    assert rows.where("near_edited < 0.2").count() < rows.count() / 10


def test_next_text_with_far_apart_ids(spark):
    docs = spark.createDataFrame([(i, str(i)) for i in (-5, 3, 10**12, 10**12 + 1)], "doc_id long, text string")
    rows = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert rows == {-5: "3", 3: str(10**12), 10**12: str(10**12 + 1), 10**12 + 1: "-5"}
    assert fingerprints.with_next_text(docs.limit(0)).count() == 0


def test_small_likeness_is_kept(spark):
    row = spark.sql("select sequence(1L, 100L) as a, sequence(100L, 140L) as b, array(7L) as c")
    near = row.select(*[fingerprints.likeness(row[x], row[y]) for x, y in ("ab", "ac", "bc", "aa")]).first()
    assert tuple(near) == (1 / 140, 1 / 100, 0.0, 1.0)


def test_main_text_without_boilerplate():
    prose = "The river ran to the sea and it was cold in the morning when we came to the bridge."
    page = f"""<title>T</title><script>var t="</p>";</script><nav><p>{prose}</p></nav><!-- <p>no</p> -->
        <div class="cookie notice">{prose}</div><div><h1>A &amp; B</h1><p>{prose}<p>Short <b>one</b>.</p></div>
        <div id="comments"><p>{prose}</p></div><ul><li><a href="/">{prose}</a></ul><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == f"A & B\n{prose}\nShort one."
    assert html_text.main_text(f"<p>{prose}<article><p>Hi&nbsp; you</article>") == "Hi you"
    assert [html_text.main_text(x) for x in (None, "", "<p", "<!-- x", "<script>x")] == [""] * 5


def test_names_of_wrappers_keep_the_text():
    prose = "The river ran to the sea and it was cold in the morning when we came to the bridge."
    for page in (f'<article class="post comments-open"><p>{prose}</article>', f'<main id="widget"><p>{prose}</main>',
                 f'<div class="site has-sidebar"><p>{prose}</div>', f'<div class="elementor-widget"><p>{prose}</div>',
                 f'<div class="sidebar"><div class="widget"><article><p>{prose}</article></div><p>{prose} No.</div>'):
        assert html_text.main_text(page) == prose
    long = " ".join([prose] * 3)
    page = f'<div class="widget"><h2>Title</h2><p>{long}<p>{prose}<div class="share">{prose}</div></div>'
    assert html_text.main_text(page) == f"Title\n{long}\n{prose}"


def test_comments_cards_and_notices_never_are_the_text():
    prose = "The river ran to the sea and it was cold in the morning when we came to the bridge."
    long = " ".join([prose] * 5)
    comments = f'<div id="comments"><ol class="comment-list"><li class="comment"><article class="comment-body"><p>{long}</article></ol></div>'
    cards = f'<section class="related-posts"><article><h3>Card</h3><p>{long}</article></section>'
    notices = f'<div class="cookie-banner"><p>{long}</div><div class="ad">{long}</div><div class="newsletter"><p>{long}</div>'
    for body in (f"<article><h1>Title</h1><p>{prose}</article>", f"<div><h1>Title</h1><p>{prose}</div>",
                 f'<div class="widget"><h1>Title</h1><p>{prose}</div>'):
        assert html_text.main_text(f"{notices}{body}{comments}{cards}") == f"Title\n{prose}"


def test_links_in_the_article_are_text():
    prose = "The river ran to the sea and it was cold in the morning when we came to the bridge."
    sources = "".join(f'<li><a href="/{i}">Source {i} on the long river and the sea, with all of its {i} bridges</a>' for i in range(3))
    page = f'<nav><a href="/">Home</a></nav><article><p>{prose}<p>See <a href="/x">{prose}</a><ul>{sources}</ul></article>'
    text = html_text.main_text(page).split("\n")
    assert text[:2] == [prose, f"See {prose}"] and [t[:8] for t in text[2:]] == ["Source 0", "Source 1", "Source 2"]
    assert html_text.main_text(f'<p>{prose}<p>See <a href="/x">{prose}</a>') == prose


@pytest.mark.parametrize("page", ["x<y," * 250_000, "<abc" * 250_000, "<div>" * 100_000 + "x" + "</p></b>" * 50_000, '<a b=">"' * 120_000,
                                  "<!" * 500_000, "<script>" + "</script" * 100_000, "<a b='" * 150_000 + ">"])
def test_broken_pages_take_linear_time(page):
    started = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - started < 2


def test_page_query(spark, tmp_path):
    pages = [(1, "u", "<article><p>a 𝒳  b</article>", "x"), (2, None, None, "x")]
    spark.createDataFrame(pages, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = html_text.page_texts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [tuple(r) for r in rows] == [(1, "u", "a 𝒳 b", 5), (2, None, "", 0)]


def test_crc_of_packed_pieces(spark, tokenizer):
    row = packing.packed_pieces(documents(spark, ["a b"]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).first()
    ids = np.array(tokenizer.encode("a b", add_special_tokens=False).ids + [1], "<u4")
    assert row.ids_crc32 == zlib.crc32(ids.tobytes())
