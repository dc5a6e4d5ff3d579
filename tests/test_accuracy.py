"""Precision / recall of logged go decisions on small hand-made logs."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators import evaluate

LOG = "site string, prediction_date date, predicted_catch double, go_decision string, created_at timestamp"
HIST = "site string, date date, aji_count bigint, visitors bigint"


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def accuracy(spark, log_rows, hist_rows):
    log = spark.createDataFrame(log_rows, LOG)
    hist = spark.createDataFrame(hist_rows, HIST)
    sites = spark.createDataFrame([("a",)], "site string")
    row = evaluate.go_accuracy(log, hist, sites).collect()[0]
    return (row.precision_hits, row.precision_total, row.recall_hits, row.recall_total, row.span_days)


def test_empty_inputs_give_zeros(spark):
    assert accuracy(spark, [], []) == (0, 0, 0, 0, 0)


def test_basic_counts(spark):
    log = [("a", d("2026-04-20"), 2.0, "True", ts("2026-04-19 21:30:00")),
           ("a", d("2026-04-21"), 0.5, "False", ts("2026-04-20 21:30:00")),
           ("a", d("2026-04-22"), 1.5, "True", ts("2026-04-21 21:30:00"))]
    hist = [("a", d("2026-04-20"), 200, 100), ("a", d("2026-04-21"), 50, 100), ("a", d("2026-04-22"), 50, 100)]
    assert accuracy(spark, log, hist) == (1, 2, 1, 1, 3)


def test_newest_revision_wins(spark):
    log = [("a", d("2026-04-20"), 0.5, "False", ts("2026-04-19 21:30:00")),
           ("a", d("2026-04-20"), 2.0, "True", ts("2026-04-19 22:00:00"))]
    hist = [("a", d("2026-04-20"), 200, 100)]
    assert accuracy(spark, log, hist) == (1, 1, 1, 1, 1)


def test_zero_visitors_left_out(spark):
    log = [("a", d("2026-04-20"), 2.0, "True", ts("2026-04-19 21:30:00"))]
    hist = [("a", d("2026-04-20"), 100, 0)]
    assert accuracy(spark, log, hist) == (0, 0, 0, 0, 1)


def test_span_counts_calendar_days_of_the_log(spark):
    log = [("a", d("2026-04-01"), 0.5, "False", ts("2026-03-31 21:30:00")),
           ("a", d("2026-04-10"), 0.5, "False", ts("2026-04-09 21:30:00"))]
    hist = [("a", d("2026-04-01"), 50, 100)]
    assert accuracy(spark, log, hist) == (0, 0, 0, 0, 10)


def test_newer_null_decision_hides_older_one(spark):
    log = [("a", d("2026-04-20"), 2.0, "True", ts("2026-04-19 21:30:00")),
           ("a", d("2026-04-20"), 2.0, "nan", ts("2026-04-19 23:00:00"))]
    hist = [("a", d("2026-04-20"), 200, 100)]
    assert accuracy(spark, log, hist) == (0, 0, 0, 0, 1)


def test_ties_prefer_greater_catch_then_true(spark):
    same = ts("2026-04-19 21:30:00")
    log = spark.createDataFrame([
        ("a", d("2026-04-20"), 1.0, "False", same), ("a", d("2026-04-20"), 1.0, "TRUE", same),
        ("a", d("2026-04-20"), None, "True", same),
        ("a", d("2026-04-21"), 3.0, "false", same), ("a", d("2026-04-21"), 2.0, "true", same)], LOG)
    got = {r.prediction_date: (r.predicted_catch, r.go_decision) for r in evaluate.latest_forecasts(log).collect()}
    assert got == {d("2026-04-20"): (1.0, True), d("2026-04-21"): (3.0, False)}


@pytest.mark.parametrize("text,expected", [
    ("True", True), ("false", False), ("TRUE", True), ("yes", None), ("1", None), ("", None),
    (None, None), ("nan", None), (" true", None)])
def test_decision_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "go_decision string")
    assert df.select(evaluate.parse_decision(df.go_decision).alias("x")).collect()[0].x is expected


@pytest.mark.parametrize("hits,total,text", [(1, 8, "1/8 (12%)"), (3, 8, "3/8 (38%)"), (0, 0, "0/0"),
                                              (5, 5, "5/5 (100%)"), (0, 3, "0/3 (0%)")])
def test_accuracy_text(spark, hits, total, text):
    df = spark.createDataFrame([(hits, total)], "h bigint, t bigint")
    assert df.select(evaluate.accuracy_text(df.h, df.t).alias("x")).collect()[0].x == text


def test_sites_do_not_affect_each_other(spark):
    log = [("a", d("2026-04-20"), 2.0, "True", ts("2026-04-19 21:30:00")),
           ("b", d("2026-04-20"), 0.1, "False", ts("2026-04-19 21:30:00"))]
    hist = [("a", d("2026-04-20"), 200, 100), ("b", d("2026-04-20"), 500, 100)]
    sites = spark.createDataFrame([("a",), ("b",), ("c",)], "site string")
    out = {r.site: tuple(r)[1:] for r in evaluate.go_accuracy(
        spark.createDataFrame(log, LOG), spark.createDataFrame(hist, HIST), sites).collect()}
    assert out == {"a": (1, 1, 1, 1, 1), "b": (0, 0, 0, 1, 1), "c": (0, 0, 0, 0, 0)}
