"""Misread report values, and go thresholds against every possible one."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from panelcast.functions.text import written_number
from panelcast.operators.report_checks import misread_report_values
from panelcast.operators.scoring import best_thresholds, model_in_force, with_thresholds
from test_scoring_enrich import CONFIG

D = dt.date(2026, 1, 1)


def test_written_numbers(spark):
    cases = {"1,200人": 1200, "約１，２３４，５６７．５円": 1234567.5, "1,23": 1, "1,2345": 1, "12,345,67": 12345, "-1.5℃": -1.5, "－３": -3,
             "5-10": 5, ".5": 5, "3.": 3, "1.2.3": 1.2, "不明": None, "": None, None: None, "a -b2": 2, "0,100": 100}
    rows = spark.createDataFrame([(c,) for c in cases], "t string").select("t", written_number(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == cases


def test_misread_values(spark):
    at = dt.datetime(2026, 1, 2)
    reports = {"2026-01-01": ("来場者数,水温\n\"1,200人\",-1.5℃\n", "魚,合計\nサバ,1\nアジ　,12匹\n"),
               "2026-01-02": ("来場者数,入場者数,水温\n,55,18.5\n", "魚,合計\nアジ,7\nアジ,9\n"),
               "2026-01-03": ("来場者数,水温\n10,\n", "魚,合計\n"), "2026-01-04": ("来場者数,水温\n\"1,200\",1.2.3\n", "魚,合計\n"),
               "2026-01-05": ("入場者数,水温\n10人,不明\n", "魚,合計\nアジ,なし\n")}
    files = [(f"data/a/{day}/{kind}.csv", at, 1, text) for day, both in reports.items() for kind, text in zip(("head", "body"), both)]
    found = misread_report_values(spark.createDataFrame(files, "path string, landed_at timestamp, size_bytes long, content string"))
    assert found.columns == ["site", "date", "field", "cell", "stored_value", "read_value"]
    assert sorted((r.date.day, r.field, r.cell, r.stored_value, r.read_value) for r in found.collect()) == [
        (1, "aji_count", "12匹", 0.0, 12.0), (1, "visitors", "1,200人", 1.0, 1200.0), (1, "water_temp", "-1.5℃", 1.5, -1.5),
        (2, "visitors", "55", None, 55.0)]


def test_thresholds_against_all_candidates(spark):
    days = [D + dt.timedelta(days=i) for i in range(12)]
    catches = [0.1, 0.5, 0.5, 0.7, 0.9, 0.9000001, 1.2, 1.5, 1.5, 2.0, 2.5, 3.0]
    go = [0, 0, 1, 0, 1, 1, 0, 1, 1, 0, 1, 1]
    scored = spark.createDataFrame([(s, d, c) for s, (d, c) in product("ab", zip(days, catches))],
                                   "site string, date date, predicted_catch double")
    labels = [("a", d, bool(g)) for d, g in zip(days, go)] + [("a", days[11], True), ("b", days[0], False)]
    configs = spark.createDataFrame([(1, "a", dt.datetime(2026, 1, 1), "m", None, ["x"], 1.3),
                                     (2, "b", dt.datetime(2026, 1, 1), "m", None, ["x"], 1.3)], CONFIG)
    sites = spark.createDataFrame([("a",), ("b",)], "site string")
    tuned = best_thresholds(scored, configs, spark.createDataFrame(labels, "site string, date date, actual_go boolean"), sites)
    row, = tuned.collect()  # no compared day of b was go
    compared = [(round(c, 6), g) for c, g in zip(catches, go)] + [(3.0, 1)]
    f1 = lambda t: 2 * sum(g for c, g in compared if c >= t) / (sum(c >= t for c, _ in compared) + sum(g for _, g in compared))
    best = max((f1(t), t) for t, _ in compared)
    assert (row.f1, row.threshold) == (pytest.approx(best[0]), best[1]) and row.current_f1 == pytest.approx(f1(1.3))
    assert (row.actual_go, row.predicted_go) == (8, sum(c >= best[1] for c, _ in compared)) and row.current_threshold == 1.3
    after = with_thresholds(configs, tuned)
    assert after.columns == configs.columns
    assert {r.site: r.threshold for r in model_in_force(after).collect()} == {"a": best[1], "b": 1.3}
