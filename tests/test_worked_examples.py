"""Worked examples for report parsing, accuracy texts, digest lists and model inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.functions.text import cells, records, strip_space
from panelcast.operators.evaluate import accuracy_text
from panelcast.operators.features import build_features, weather_indicators
from panelcast.operators.enrich import feed_coverage
from panelcast.operators.scoring import backtest_accuracy, model_inputs
from panelcast.plans.daily import daily_digest, digest_requests
from panelcast.schemas import MARINE_COLUMNS, WEATHER_COLUMNS


def parsed(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(F.transform(records(F.col("t")), cells).alias("r")).first()["r"]


def test_long_quoted_cell_and_many_quoted_rows(spark):
    long_cell = "x,\n" * 100_000
    assert parsed(spark, f'a,"{long_cell}",b\r\nc,d') == [["a", long_cell, "b"], ["c", "d"]]
    assert parsed(spark, '"a","b ""c"""\n' * 20_000) == [["a", 'b "c"']] * 20_000


def test_stray_quote_ends_no_later_record(spark):
    assert parsed(spark, 'a,5" x\nb,c')[0][0] == "a"


def test_percentages_round_the_true_ratio(spark):
    df = spark.createDataFrame([(23, 40), (109, 200), (1, 8), (0, 0)], "h long, t long")
    assert [r[0] for r in df.select(accuracy_text(F.col("h"), F.col("t"))).collect()] == [
        "23/40 (58%)", "109/200 (54%)", "1/8 (12%)", "0/0"]


def test_strip_space_removes_every_kind(spark):
    df = spark.createDataFrame([("\t　 a b \n",)], "t string")
    assert df.select(strip_space(F.col("t"))).first()[0] == "a b"


RESULT = ("site string, display_name string, prediction_date date, predicted_catch double, go_decision boolean, "
          "latest_date date, latest_visitors long, latest_aji_count long, latest_per_person double, "
          "precision_hits long, precision_total long, recall_hits long, recall_total long, span_days long, error string")


def test_digest_follows_the_request_and_names_failures(spark):
    day = dt.date(2026, 5, 2)
    ok = lambda s: (s, s.upper(), day, 1.5, True, dt.date(2026, 5, 1), 10, 20, 2.0, 1, 2, 1, 1, 9, None)
    failed = ("c", "C", day, *[None] * 11, "no model")
    results = spark.createDataFrame([ok("a"), ok("b"), failed], RESULT)
    lists = spark.createDataFrame([(1, " t ", "b,　A\t, b,,zz,c"), (2, "", "c"), (3, None, "a"), (4, "t", " , ")],
                                  "list_id long, topic string, sites string")
    rows = {r.list_id: r for r in daily_digest(results, digest_requests(lists)).collect()}
    assert set(rows) == {1, 3}
    assert [s.splitlines()[0] for s in rows[1].body.split("\n\n")] == ["== B ==", "== A ==", "== zz ==", "== C =="]
    assert "not registered" in rows[1].body and "no model" in rows[1].body
    assert rows[1].topic == "t" and rows[3].topic is None


def test_model_inputs_keep_each_models_order(spark):
    day = dt.date(2026, 1, 1)
    features = spark.createDataFrame([("a", day, 1.0, 2.0, 0, 0.5), ("b", day, 3.0, 4.0, 1, 0.5)],
                                     "site string, date date, x double, y double, row_no int, moon_phase_mean double")
    configs = spark.createDataFrame(
        [(1, "a", dt.datetime(2025, 1, 1), "t", "v", ["y", "gone", "x"], 1.0)],
        "model_id long, site string, registered_at timestamp, model_type string, trained_at string, "
        "selected_features array<string>, threshold double")
    rows = {r.site: r for r in model_inputs(features, configs).collect()}
    assert (rows["a"].feature_names, rows["a"].feature_values) == (["y", "gone", "x"], [2.0, None, 1.0])
    assert (rows["b"].feature_names, rows["b"].feature_values) == (["x", "y"], [3.0, 4.0])


def test_previous_weather_is_one_hot(spark):
    day = lambda n: dt.date(2026, 1, n)
    history = spark.createDataFrame(
        [("a", day(1), 1, 1, 1.0, "rain"), ("a", day(2), 1, 1, 1.0, None), ("a", day(3), 1, 1, 1.0, "fog")],
        "site string, date date, aji_count long, visitors long, water_temp double, weather string")
    rows = weather_indicators(history, ["rain", "snow"]).orderBy("date").collect()
    assert [r.weather_lag1 for r in rows] == [None, "rain", None]
    assert [r.previous_weather for r in rows] == [{}, {"rain": 1}, {}]
    assert [(r.weather_lag1_rain, r.weather_lag1_snow) for r in rows] == [(0, 0), (1, 0), (0, 0)]
    configs = spark.createDataFrame(
        [(1, "a", dt.datetime(2025, 1, 1), "t", "v", ["weather_lag1_snow", "weather_lag1_rain", "aji_lag1"], 1.0)],
        "model_id long, site string, registered_at timestamp, model_type string, trained_at string, "
        "selected_features array<string>, threshold double")
    inputs = model_inputs(build_features(history), configs).orderBy("date").collect()
    assert [r.feature_values for r in inputs] == [[0.0, 0.0, None], [0.0, 1.0, 1.0], [0.0, 0.0, 1.0]]


def test_feed_coverage_of_missing_and_empty_days(spark):
    day = lambda n: dt.date(2026, 1, n)
    history = spark.createDataFrame([("a", day(n)) for n in (1, 2, 2, 3, 4)], "site string, date date")
    values = lambda *names: "site string, date date, " + ", ".join(f"{n} double" for n in names)
    weather = spark.createDataFrame(
        [("a", day(1), 1.0, None, None, None), ("a", day(2), None, None, None, None), ("a", day(3), 0.0, 1.0, 1.0, 1.0),
         ("a", day(9), 1.0, 1.0, 1.0, 1.0), ("b", day(4), 1.0, 1.0, 1.0, 1.0)], values(*WEATHER_COLUMNS))
    marine = spark.createDataFrame([("a", day(n), 1.0, 1.0, 1.0, None) for n in (1, 2, 3, 4)], values(*MARINE_COLUMNS))
    assert [tuple(r) for r in feed_coverage(history, weather, marine).orderBy("feed").collect()] == [
        ("a", "marine", 4, 4, 1.0, 0, None, None), ("a", "weather", 4, 3, 0.75, 1, day(2), day(4))]


def test_backtest_counts_right_decisions(spark):
    day = lambda n: dt.date(2026, 1, n)
    scored = spark.createDataFrame([("a", day(1), 2.0), ("a", day(2), 1.5), ("a", day(3), 1.4), ("a", day(4), 9.0)],
                                   "site string, date date, predicted_catch double")
    configs = spark.createDataFrame(
        [(1, "a", dt.datetime(2025, 1, 1), "t", "v", ["x"], 9.0), (2, "a", dt.datetime(2025, 2, 1), "t", "v", ["x"], 1.5)],
        "model_id long, site string, registered_at timestamp, model_type string, trained_at string, "
        "selected_features array<string>, threshold double")
    labels = spark.createDataFrame([("a", day(1), True), ("a", day(1), True), ("a", day(2), False), ("a", day(3), True),
                                    ("a", day(5), True)], "site string, date date, actual_go boolean")
    sites = spark.createDataFrame([("a",), ("b",)], "site string")
    assert [tuple(r) for r in backtest_accuracy(scored, configs, labels, sites).orderBy("site").collect()] == [
        ("a", 4, 2, 3, 2, 3), ("b", 0, 0, 0, 0, 0)]
