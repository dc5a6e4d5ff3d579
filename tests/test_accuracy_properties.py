"""go_accuracy against a brute-force Python count on random logs and
histories with revisions, tied revision times, odd decision texts and
repeated history rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.operators import evaluate

DAYS = [dt.date(2026, 4, 1) + dt.timedelta(days=i) for i in range(6)]
TIMES = [dt.datetime(2026, 3, 30, 21, 30) + dt.timedelta(minutes=30 * i) for i in range(3)]
DECISIONS = ["True", "False", "TRUE", "false", "yes", "", None, "nan"]

log_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(DAYS),
                              st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.0])),
                              st.sampled_from(DECISIONS), st.sampled_from(TIMES)), max_size=25)
hist_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(DAYS),
                               st.one_of(st.none(), st.integers(0, 300)),
                               st.one_of(st.none(), st.integers(0, 150))), max_size=15)


def decision(text):
    low = None if text is None else text.lower()
    return True if low == "true" else False if low == "false" else None


def brute(site, log, hist):
    mine = [r for r in log if r[0] == site]
    rows = [r for r in hist if r[0] == site]
    if not mine or not rows:
        span = 0
    else:
        days = [r[1] for r in mine]
        span = (max(days) - min(days)).days + 1
    latest = {}
    for r in mine:
        d = decision(r[3])
        key = (r[4], float("-inf") if r[2] is None else r[2], 2 if d else 1 if d is False else 0)
        if r[1] not in latest or key > latest[r[1]][0]:
            latest[r[1]] = (key, d)
    hits = pt = rt = 0
    for _, day, aji, vis in rows:
        if vis is None or vis <= 0 or day not in latest or latest[day][1] is None:
            continue
        actual = aji is not None and aji / vis >= 1.0
        go = latest[day][1]
        hits += go and actual
        pt += go
        rt += actual
    return (hits, pt, hits, rt, span)


@settings(max_examples=15, deadline=None)
@given(log=log_rows, hist=hist_rows)
def test_go_accuracy_matches_brute_force(spark, log, hist):
    log_df = spark.createDataFrame(log, "site string, prediction_date date, predicted_catch double, "
                                        "go_decision string, created_at timestamp")
    hist_df = spark.createDataFrame(hist, "site string, date date, aji_count bigint, visitors bigint")
    sites = spark.createDataFrame([("a",), ("b",)], "site string")
    got = {r.site: tuple(r)[1:] for r in evaluate.go_accuracy(log_df, hist_df, sites).collect()}
    assert got == {s: brute(s, log, hist) for s in ("a", "b")}
