"""Trees grown for all sites together against trees grown in plain Python, one site at a time."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import training
from panelcast.operators.scoring import score_site_models, validate_model_configs

AT = "2027-01-01 12:30:00"
UNIT = training.UNIT


def series(spark, sites=(("a", 130), ("b", 95), ("tiny", 4), ("few", 6))):
    rows = []
    for k, (site, n) in enumerate(sites):
        rng = np.random.default_rng(k)
        for i in range(n):
            day = dt.date(2025, 3, 1) + dt.timedelta(days=i + i // 9)
            count = None if i % 23 == 5 else int(rng.integers(0, 9) + 12 * (day.weekday() > 4))
            rows.append((site, day, count, int(rng.integers(3, 12))))
    return spark.createDataFrame(rows, "site string, date date, aji_count bigint, visitors bigint")


def tree(ranges, residual, node, depth, found):
    """Grow one tree; ``found`` gets node -> (input, range) or the leaf's value."""
    n, total = len(residual), int(residual.sum())
    best = (0.0, None)
    if depth < training.DEPTH:
        for i in range(ranges.shape[1]):
            for r in range(training.RANGES):
                side = ranges[:, i] <= r
                if min(side.sum(), n - side.sum()) >= training.MIN_DAYS:
                    left, right = int(residual[side].sum()), int(residual[~side].sum())
                    gain = left * float(left) / side.sum() + right * float(right) / (n - side.sum()) - total * float(total) / n
                    if gain > best[0] * (1 + 1e-12):
                        best = (gain, (i, r))
    if best[1] is None:
        found[node] = training.LEARNING_RATE * total / UNIT / (n + training.EXTRA_DAYS)
        return np.full(n, found[node])
    found[node], out = best[1], np.empty(n)
    side = ranges[:, best[1][0]] <= best[1][1]
    out[side] = tree(ranges[side], residual[side], 2 * node + 1, depth + 1, found)
    out[~side] = tree(ranges[~side], residual[~side], 2 * node + 2, depth + 1, found)
    return out


def test_trees_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(training, "TREES", 2)
    days = training.model_days(series(spark)).cache()
    configs, trees = training.train_site_models(days.repartition(5), AT)
    names = {r.model_id: r.site for r in configs.collect()}
    assert set(names.values()) == {"a", "b", "few"}  # a site needs five days for one to test
    grown = {}
    for r in trees.collect():
        grown.setdefault(names[r.model_id], {})[r.tree, r.node] = r
    for site in ("a", "b", "few"):
        rows = [r for r in days.orderBy("date").collect() if r.site == site and not r.is_test]
        target = np.array([r.target for r in rows])
        mean = int(np.round(target * UNIT).sum()) / len(rows) / UNIT
        assert grown[site].pop((0, 0)).value == pytest.approx(mean)
        x = np.array([[r[c] for c in training.INPUTS] for r in rows], "float64")
        known = ~np.isnan(x).any(1)
        if site == "few":  # never two days with the same weekday before it: the mean is the model
            assert not known.any() and not grown[site]
            continue
        x, target = x[known], target[known]
        cuts = [np.unique(np.quantile(c, np.arange(1, training.RANGES) / training.RANGES)) for c in x.T]
        ranges = np.stack([np.searchsorted(e, c) for e, c in zip(cuts, x.T)], 1)
        predicted = np.full(len(x), mean)
        for t in (1, 2):
            found = {}
            predicted += tree(ranges, np.round((target - predicted) * UNIT).astype("int64"), 0, 0, found)
            for node, want in found.items():
                got = grown[site].pop((t, node))
                if isinstance(want, tuple):
                    assert (got.feature, got.left, got.right) == (training.INPUTS[want[0]], 2 * node + 1, 2 * node + 2)
                    assert got.split == pytest.approx(cuts[want[0]][want[1]]) and got.value is None
                else:
                    assert got.feature is None and got.value == pytest.approx(want)
        assert not grown[site]
    assert validate_model_configs(configs, trees).where("ok").count() == 3


def test_a_day_and_later_ones_dont_change_its_forecast(spark, monkeypatch):
    monkeypatch.setattr(training, "TREES", 2)
    history = series(spark, (("a", 130),))
    configs, trees = training.train_site_models(training.model_days(history), AT)
    tested = sorted(r.date for r in training.model_days(history).where("is_test").collect())
    day = tested[len(tested) // 2]
    changed = history.withColumn("aji_count", F.when(F.col("date") < day, F.col("aji_count")).otherwise(F.lit(77)))
    before, after = ({r.date: r.predicted_catch for r in score_site_models(h, configs, trees).collect() if r.date <= day}
                     for h in (history, changed))
    assert before == after and day in before


def test_errors_beside_the_mean(spark):
    schema = "site string, date date, aji_per_person double, predicted_catch double"
    e = math.e
    tested = spark.createDataFrame([("a", None, e - 1, e - 1), ("a", None, e * e - 1, e - 1), ("a", None, 5.0, None)], schema)
    days = spark.createDataFrame([("a", 0.5, False), ("a", 1.5, False), ("a", 9.0, True)], "site string, target double, is_test boolean")
    row, = training.test_errors(tested, days).collect()
    assert (row.training_days, row.test_days, row.predicted_days) == (2, 3, 2)
    assert (row.model_error, row.mean_error) == (pytest.approx(1.0), pytest.approx(1.0))
