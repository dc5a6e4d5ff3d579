"""Tree scoring against a plain Python walk, forecast rounding, and the
enrichment rules (never overwrite, gaps only, holidays, moon phase)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from panelcast.functions.numbers import round2_half_even
from panelcast.operators import enrich, features, scoring

CONFIG = "model_id bigint, site string, registered_at timestamp, model_type string, trained_at string, " \
         "selected_features array<string>, threshold double"
TREES = "model_id bigint, tree int, node int, feature string, split double, left int, right int, value double"
T0 = dt.datetime(2026, 1, 1)


def history(spark, n=40):
    rows = [("a", dt.date(2026, 1, 1) + dt.timedelta(days=i), (i * 7) % 23, 10 + (i % 5), 15.0 + (i % 9),
             "晴れ" if i % 3 else "雨") for i in range(n)]
    return spark.createDataFrame(rows, "site string, date date, aji_count bigint, visitors bigint, "
                                       "water_temp double, weather string")


def walk(nodes, values):
    node = nodes[0]
    while node["feature"] is not None:
        x = values[node["feature"]]
        node = nodes[node["left"] if x <= node["split"] else node["right"]]
    return node["value"]


def test_tree_walk_matches_python(spark):
    tree_rows = [(1, 0, 0, "aji_pp_lag1", 0.8, 1, 2, None), (1, 0, 1, None, None, None, None, -0.5),
                 (1, 0, 2, "weather_lag1_雨", 0.5, 3, 4, None), (1, 0, 3, None, None, None, None, 0.25),
                 (1, 0, 4, None, None, None, None, 1.5),
                 (1, 1, 0, "temp_ma3", 18.0, 1, 2, None), (1, 1, 1, None, None, None, None, 0.1),
                 (1, 1, 2, None, None, None, None, 0.3)]
    configs = spark.createDataFrame([(1, "a", T0, None, None, ["aji_pp_lag1", "weather_lag1_雨", "temp_ma3"], 1.0)],
                                    CONFIG)
    trees = spark.createDataFrame(tree_rows, TREES)
    hist = history(spark)
    scored = {r.date: r.raw for r in scoring.score_site_models(hist, configs, trees).collect()}
    table = features.feature_table(hist, ["雨"]).collect()
    by_tree = {}
    for m, t, n, f, s, l, r, v in tree_rows:
        by_tree.setdefault(t, {})[n] = {"feature": f, "split": s, "left": l, "right": r, "value": v}
    expected = {}
    for row in table:
        values = row.asDict()
        if all(values[f] is not None for f in ("aji_pp_lag1", "weather_lag1_雨", "temp_ma3")):
            expected[row.date] = sum(walk(by_tree[t], values) for t in sorted(by_tree))
    assert scored.keys() == expected.keys() and len(expected) > 30
    assert all(math.isclose(scored[k], expected[k]) for k in expected)


def test_unbalanced_and_single_leaf_trees(spark):
    # A chain of five splits with spread-out node numbers, and a tree of one leaf.
    ids = [0, 70, 12, 40, 31]
    chain = [(1, 0, n, "x", float(i), 100 + i, (ids + [99])[i + 1], None) for i, n in enumerate(ids)]
    leaves = [(1, 0, 100 + i, None, None, None, None, float(i)) for i in range(5)] + [(1, 0, 99, None, None, None, None, 50.0)]
    packed = scoring.model_trees_packed(spark.createDataFrame(
        chain + leaves + [(1, 3, 0, None, None, None, None, 0.5)], TREES))
    assert [t.depth for t in packed.first().trees] == [5, 0]
    rows = spark.createDataFrame([({"x": x},) for x in (-1.0, 0.0, 0.5, 3.0, 3.5, 9.0)], "values map<string,double>")
    got = rows.crossJoin(packed).select("values", scoring.walk_trees(F.col("trees"), F.col("values")).alias("y"))
    assert {r["values"]["x"]: r.y for r in got.collect()} == {-1.0: 0.5, 0.0: 0.5, 0.5: 1.5, 3.0: 3.5, 3.5: 4.5, 9.0: 50.5}


def test_forecast_uses_unrounded_value_and_rounds_half_even(spark):
    df = spark.createDataFrame([(0.996,), (2.675,), (0.125,)], "x double")
    assert [r.y for r in df.select(round2_half_even(df.x).alias("y")).collect()] == [1.0, 2.67, 0.12]
    raw = math.log1p(0.996)
    configs = spark.createDataFrame([(1, "a", T0, None, None, ["aji_lag1"], 1.0)], CONFIG)
    trees = spark.createDataFrame([(1, 0, 0, None, None, None, None, raw)], TREES)
    sites = spark.createDataFrame([("a",), ("b",)], "site string")
    out = {r.site: r for r in scoring.forecast_next_day(history(spark), configs, trees, sites).collect()}
    assert out["a"].predicted_catch == 1.0 and out["a"].go_decision is False
    assert out["a"].prediction_date == dt.date(2027, 1, 2) and out["b"].error == "no_history"


def test_unknown_features_and_bad_trees_are_flagged(spark):
    configs = spark.createDataFrame([(1, "a", T0, None, None, ["aji_lag1", "nope"], 1.0),
                                     (2, "b", T0, None, None, ["aji_lag1"], 1.0),
                                     (3, "c", T0, None, None, ["aji_lag1"], 1.0)], CONFIG)
    trees = spark.createDataFrame([(1, 0, 0, None, None, None, None, 0.0),
                                   (2, 0, 0, "visitors_lag1", 1.0, 1, 5, None), (2, 0, 1, None, None, None, None, 0.1)],
                                  TREES)
    got = {r.model_id: (r.unknown_features, r.unselected_splits, r.bad_trees, r.ok)
           for r in scoring.validate_model_configs(configs, trees).collect()}
    assert got == {1: (["nope"], False, False, False), 2: ([], True, True, False), 3: ([], False, True, False)}


def test_enrichment_never_overwrites_and_fills_only_the_gap(spark):
    rows = [("a", dt.date(2026, 1, d), 1, 1, 20.0, "晴れ", w, None, None, None, None, None, None, None, m, h)
            for d, w, m, h in [(1, 5.0, None, None), (2, None, 3.0, 1), (3, 7.0, None, None), (4, None, None, None),
                               (5, 9.0, None, None)]]
    schema = ("site string, date date, aji_count bigint, visitors bigint, water_temp double, weather string, "
              "wind_speed_max double, wind_direction double, precipitation double, pressure_msl double, "
              "wave_height_max double, wave_direction double, wave_period_max double, swell_height_max double, "
              "moon_phase double, is_holiday int")
    hist = spark.createDataFrame(rows, schema)
    weather = spark.createDataFrame([("a", dt.date(2026, 1, d), 100.0 + d, 1.0, 2.0, 3.0) for d in range(1, 6)],
                                    "site string, date date, wind_speed_max double, wind_direction double, "
                                    "precipitation double, pressure_msl double")
    cal = spark.createDataFrame([(dt.date(2026, 1, 3),)], "date date")
    out = {r.date.day: r for r in enrich.enrich_history(hist, weather, None, cal).collect()}
    assert [out[d].wind_speed_max for d in range(1, 6)] == [5.0, 102.0, 7.0, 104.0, 9.0]
    assert out[1].wind_direction is None and out[3].wind_direction == 1.0
    assert out[2].moon_phase == 3.0 and all(out[d].moon_phase is not None for d in range(1, 6))
    assert [out[d].is_holiday for d in range(1, 6)] == [0, 1, 1, 0, 0]
    assert out[1].wave_height_max is None


def test_astronomical_moon_phase_at_eclipses(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 4, 8), None), ("a", dt.date(2022, 11, 8), None)],
                               "site string, date date, moon_phase double")
    got = {r.date: r.moon_phase for r in enrich.fill_moon_phase(df, 1.0).collect()}
    # New moon 2024-04-08 18:21 UTC and full moon 2022-11-08 11:02 UTC: at
    # midnight the phase is that many hours short of 0 (or 1) and 0.5.
    synodic_hours = 29.530589 * 24
    assert abs(got[dt.date(2024, 4, 8)] - (1 - 18.35 / synodic_hours)) < 0.01
    assert abs(got[dt.date(2022, 11, 8)] - (0.5 - 11.03 / synodic_hours)) < 0.01
