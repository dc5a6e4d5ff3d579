"""Explained forecasts against a plain Python walk of the same trees."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from panelcast.operators import features
from panelcast.operators.explain import explain_forecasts
from test_scoring_enrich import CONFIG, T0, TREES, history, walk


def test_effects_equal_a_python_walk(spark):
    names = ["aji_pp_lag1", "weather_lag1_雨", "temp_ma3", "aji_pp_lag1", "dayofweek", "weather_lag1_雪"]
    rows = [(1, 0, 0, "aji_pp_lag1", 0.6, 1, 2, None), (1, 0, 1, None, None, None, None, 0.2),
            (1, 0, 2, "weather_lag1_雨", 0.5, 3, 4, None), (1, 0, 3, None, None, None, None, 0.9),
            (1, 0, 4, None, None, None, None, 1.5),
            (1, 1, 0, "temp_ma3", 18.5, 1, 2, None), (1, 1, 1, None, None, None, None, 0.1),
            (1, 1, 2, None, None, None, None, 0.3)]
    configs = spark.createDataFrame([(1, "a", T0, None, None, names, 1.0), (2, "b", T0, None, None, names, 1.0)], CONFIG)
    past = history(spark, 39)
    sites = spark.createDataFrame([("a",), ("b",)], "site string")
    found = sorted(explain_forecasts(past, configs, spark.createDataFrame(rows, TREES), sites).collect(),
                   key=lambda r: r.position)
    assert [(r.site, r.position, r.feature) for r in found] == [("a", i, n) for i, n in enumerate(names)]

    trees: dict[int, dict] = {}
    for _, tree, node, feature, split, left, right, value in rows:
        trees.setdefault(tree, {})[node] = {"feature": feature, "split": split, "left": left, "right": right, "value": value}
    predicted = lambda values: max(math.expm1(sum(walk(t, values) for t in trees.values())), 0.0)
    complete = [r.asDict() for r in features.feature_table(past, ["雨", "雪"]).orderBy("date").collect()]
    complete = [r for r in complete if all(r[n] is not None for n in names)]
    newest = complete[-1]
    assert len(complete) % 2 == 0  # the median lies between two values
    for r in found:
        usual = statistics.median(c[r.feature] for c in complete)
        assert (r.feature_date, r.value) == (newest["date"], newest[r.feature]) and math.isclose(r.usual, usual)
        assert r.effect == pytest.approx(predicted(newest) - predicted({**newest, r.feature: usual}))
    assert sum(r.effect != 0 for r in found) >= 2 and found[4].effect == 0
    assert found[0].effect == found[3].effect


def test_sites_without_a_forecast_are_left_out(spark):
    configs = spark.createDataFrame([(1, "a", T0, None, None, ["aji_pp_lag1"], 1.0)], CONFIG)
    sites = spark.createDataFrame([("a",), ("c",)], "site string")
    assert explain_forecasts(history(spark, 5), configs, spark.createDataFrame([], TREES), sites).count() == 0
    leaf = spark.createDataFrame([(1, 0, 0, None, None, None, None, 0.5)], TREES)
    assert explain_forecasts(history(spark, 5), configs, leaf, sites.where("site = 'c'")).count() == 0
    only, = explain_forecasts(history(spark, 5), configs, leaf, sites).collect()
    assert (only.effect, only.feature_date) == (0.0, dt.date(2026, 1, 5))
