"""Feature semantics on a tiny series, and the shape of the feature plan."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest

from panelcast.operators import features

RATES = [2.0, None, 4.0, 0.0, 0.0, 3.0]


def series(spark, rates, site="a"):
    # Visitors of 0 make the smoothed rate equal the count itself.
    rows = [(site, dt.date(2026, 1, 1) + dt.timedelta(days=2 * i), None if r is None else int(r), 0, 20.0, "晴れ")
            for i, r in enumerate(rates)]
    return spark.createDataFrame(rows, "site string, date date, aji_count bigint, visitors bigint, "
                                       "water_temp double, weather string")


def column(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def close(got, want):
    return all((g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, abs_tol=1e-4))
               for g, w in zip(got, want, strict=True))


def test_rolling_mean_skips_nulls_but_counts_slots(spark):
    out = features.family(series(spark, RATES), "rolling_means")
    assert close(column(out, "aji_pp_ma3"), [None, 2, 2, 3, 2, 1.3333])


def test_rolling_deviation_needs_two_values(spark):
    out = features.family(series(spark, RATES), "rolling_deviations")
    assert close(column(out, "aji_pp_std3"), [None, None, None, 1.4142, 2.8284, 2.3094])


def test_percent_change_forward_fills(spark):
    out = features.family(series(spark, RATES), "change_features")
    assert close(column(out, "aji_pp_pct_change"), [None, None, 0, 1, -1, None])


def test_lags_count_rows_not_days(spark):
    out = features.family(series(spark, RATES), "core_lag_features")
    assert column(out, "aji_lag1") == [None, 2, None, 4, 0, 0]


@pytest.mark.parametrize("day,week,weekday", [("2020-12-31", 53, 3), ("2021-01-03", 53, 6), ("2024-12-30", 1, 0)])
def test_iso_calendar(spark, day, week, weekday):
    df = spark.createDataFrame([("a", dt.date.fromisoformat(day), 1, 1)],
                               "site string, date date, aji_count bigint, visitors bigint")
    row = features.family(df, "calendar_features").collect()[0]
    assert (row.week_of_year, row.dayofweek) == (week, weekday)


def test_later_rows_do_not_change_earlier_features(spark):
    base = features.feature_table(series(spark, RATES), []).orderBy("date").collect()
    longer = features.feature_table(series(spark, RATES + [9.0, 1.0]), []).orderBy("date").collect()
    assert [r.asDict() for r in base] == [r.asDict() for r in longer[:len(base)]]


def test_repeated_days_keep_the_greatest_count(spark):
    df = spark.createDataFrame([("a", dt.date(2026, 1, 1), 3, 1), ("a", dt.date(2026, 1, 1), 7, 1),
                                ("a", dt.date(2026, 1, 1), None, 1), ("a", dt.date(2026, 1, 1), 7, 1)],
                               "site string, date date, aji_count bigint, visitors bigint")
    assert column(features.family(df, "smoothed_rate"), "aji_per_person") == [3.5]


def test_full_history_adds_145_columns(spark, data_root):
    hist = spark.read.parquet(f"{data_root}/sf0.001/daily_history.parquet")
    table = features.feature_table(hist, [])
    added = set(table.columns) - set(hist.columns) - {"row_no", "moon_phase_mean", "temp_optimal"}
    assert len(added) == 144 and "weather_lag1" in added


def test_minimal_history_adds_83_columns(spark):
    df = spark.createDataFrame([("a", dt.date(2026, 1, 1), 1, 1)], "site string, date date, aji_count bigint, visitors bigint")
    table = features.feature_table(df, [])
    added = set(table.columns) - set(df.columns) - {"row_no", "moon_phase_mean"}
    assert len(added) == 83


def test_feature_plan_has_no_python_and_one_window_shuffle(spark, data_root):
    hist = spark.read.parquet(f"{data_root}/sf0.001/daily_history.parquet")
    plan = features.feature_table(hist, ["晴れ"])._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # One shuffle on (site, date) for the partially aggregated de-duplication,
    # then a single shuffle on site shared by every window.
    assert len(re.findall(r"Exchange hashpartitioning\(site#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(site#\d+, date#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange") == 2


def test_seasonal_means_shuffle_once_by_site(spark, data_root):
    history = spark.read.parquet(f"{data_root}/sf0.001/daily_history.parquet")
    plan = features.family(history, "seasonal_means")._jdf.queryExecution().executedPlan().toString()
    # One shuffle removes repeated rows, one serves every window.
    assert plan.count("Exchange hashpartitioning") == 2
