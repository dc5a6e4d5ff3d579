"""Periodic runs of words against a search over all periods and positions."""

from __future__ import annotations

import hashlib
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import periodic


def runs_by_search(words):
    """Try every period at every position; a period counts unless a smaller one fits the same words."""
    found, n = set(), len(words)
    for period in range(1, n // periodic.MIN_PERIODS + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(periodic.MIN_WORDS, periodic.MIN_PERIODS * period):
                part = words[at:end + period]
                if not any(part[d:] == part[:-d] for d in range(1, period)):
                    found.add((at, len(part), period))
            at = max(end, at) + 1
    return sorted(found)


phrases = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(phrases, st.lists(st.integers(1, 40), min_size=1, max_size=5))
def test_runs_equal_a_search_however_words_are_appended(parts, cuts):
    words = [w for phrase, times in parts for w in phrase * times]
    catcher, at, turn = periodic.RunCatcher(), 0, 0
    while at < len(words):
        step = cuts[turn % len(cuts)]
        catcher.append(np.array(words[at:at + step], "int64"))
        at, turn = at + step, turn + 1
    assert catcher.runs() == runs_by_search(words)


def test_long_runs_take_little_time():
    started = time.monotonic()
    assert periodic.runs_of([b"na"] * 1_000_000) == [(0, 1_000_000, 1)]
    phrase = [b"%d" % i for i in range(70_000)]
    assert periodic.runs_of([b"x"] + phrase * 5) == [(1, 350_000, 70_000)]
    many = [b"%d" % (i // 6) for i in range(120_000)]
    assert len(periodic.runs_of(many)) == 20_000
    assert time.monotonic() - started < 20


def test_rows_of_odd_documents(spark):
    texts = [None, "", " \t", "one two", "a b " * 4 + "c", "a b " * 4 + "c", "é " * 6, "x　y " * 6, "a\x0ba\ra a\na a b"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    got = {i: ([tuple(run) for run in r.runs], r.collapsed) for i, r in rows.items()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one two"), 4: ([(0, 8, 2)], "a b c"),
                   5: ([(0, 8, 2)], "a b c"), 6: ([(0, 6, 1)], "é"), 7: ([(0, 6, 1)], "x　y"), 8: ([(0, 6, 1)], "a b")}
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_digests_name_the_strongest_run(spark):
    text = "a " * 6 + "b " * 6 + "c d " * 7 + "c e"
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = periodic.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(first) == (1, 3, 12, 15, 2, 7500, digest("0,6,1\n6,6,1\n12,15,2\n"), digest("a b c d e"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))
    ties = spark.createDataFrame([(1, "a " * 6 + "b " * 6)], "doc_id long, text string")
    assert periodic.run_digests(ties).first().start == 0
