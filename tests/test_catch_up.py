"""Made-up forecasts against single runs of the daily forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators.scoring import forecast_next_day
from panelcast.plans import catch_up
from panelcast.plans.catch_up import missed_days, replay_runs
from panelcast.schemas import FORECAST_LOG_SCHEMA
from test_scoring_enrich import CONFIG, TREES

DAY = dt.timedelta(days=1)
LAST = dt.date(2026, 12, 31)


def logged(spark, site, days):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(site, d, 1.0, "True", at, "m", "") for d in days], FORECAST_LOG_SCHEMA)


def test_missed_days(spark):
    sites = spark.createDataFrame([("a",), ("new",), ("full",)], "site string")
    log = (logged(spark, "a", [LAST - 3 * DAY, LAST - DAY, LAST - DAY]).union(logged(spark, "gone", [LAST - DAY]))
           .union(logged(spark, "full", [LAST + 2 * DAY])))
    found = sorted(map(tuple, missed_days(log, sites, "2026-12-31").collect()))
    assert found == [("a", LAST - 2 * DAY), ("a", LAST), ("a", LAST + DAY), ("new", LAST + DAY)]


def test_replays_equal_single_runs(spark):
    # Two years with skipped days and missing counts; the cut at one year changes the seasonal mean.
    first = dt.date(2025, 1, 1)
    rows = [("a", first + i * DAY, None if i % 11 == 0 else i * i % 37, 10 + i % 7) for i in range(730) if i % 5]
    rows += [("late", LAST - i * DAY, i, 9) for i in range(4)]
    history = spark.createDataFrame(rows, "site string, date date, aji_count bigint, visitors bigint")
    midday = dt.datetime(2026, 6, 1, 12, 30)
    names = ["aji_pp_dayofweek_avg", "aji_pp_lag2"]
    configs = spark.createDataFrame([
        (1, "a", dt.datetime(2026, 3, 1), "old", None, names, 1.0), (2, "a", midday, None, "x", names, 1.9),
        (3, "a", midday + dt.timedelta(seconds=1), "bare", None, names, 0.0),
        (4, "late", dt.datetime(2026, 1, 1), None, None, ["aji_pp_lag1"], 0.5)], CONFIG)
    leaf = lambda model, node, value: (model, 0, node, None, None, None, None, value)
    trees = spark.createDataFrame([
        (1, 0, 0, names[0], 1.45, 1, 2, None), leaf(1, 1, 0.5), (1, 0, 2, names[1], 1.2, 3, 4, None), leaf(1, 3, 0.9),
        leaf(1, 4, 1.3), (2, 0, 0, names[0], 1.44, 1, 2, None), leaf(2, 1, 0.7), leaf(2, 2, 1.1), leaf(4, 0, 0.4)], TREES)
    sites = spark.createDataFrame([("a",), ("late",)], "site string")
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 4, 7), dt.date(2026, 6, 2), dt.date(2026, 6, 3)]
    missed = spark.createDataFrame([(s, d) for s in ("a", "late") for d in (*days, LAST - DAY, LAST)],
                                   "site string, prediction_date date")
    made_up = {(r.site, r.prediction_date): r for r in replay_runs(missed, history, configs, trees, "2026-12-31").collect()}
    assert len(made_up) == missed.count()
    for day in (*days, LAST - DAY, LAST):
        run = day - DAY
        time = dt.datetime.combine(run, dt.time(12, 30))
        single = forecast_next_day(history.where(F.col("date").between(run - 365 * DAY, run)),
                                   configs.where(F.col("registered_at") <= F.lit(time)), trees, sites, run.isoformat())
        for r in single.collect():
            got = made_up[r.site, day]
            assert (got.error, got.predicted_catch) == (r.error, r.predicted_catch)
            assert got.go_decision == (None if r.error else str(r.go_decision))
    assert made_up["a", dt.date(2026, 6, 2)].model_version == "lgbm_regressor"
    assert {made_up["a", d].error for d in days} == {None, "no_model"}
    assert made_up["late", days[0]].error == "no_history"
    # A second run finds only what has no forecast.
    log = logged(spark, "a", [days[0]])
    results = replay_runs(missed_days(log, sites, "2026-03-04"), history, configs, trees, "2026-03-04").collect()
    done = [r.prediction_date for r in results if r.error is None]
    assert sorted(done) == [days[0] + i * DAY for i in range(1, 5)]
    left = missed_days(log.union(logged(spark, "a", done)), sites, "2026-03-04")
    assert [tuple(r) for r in left.collect()] == [("late", dt.date(2026, 3, 5))]


def test_many_runs_are_dealt_out_over_tasks(spark, monkeypatch):
    # A few stored days become many rows once each run has its own copy of them.
    history = spark.createDataFrame([(s, LAST - 400 * DAY + i * DAY, i, 9) for s in "abcde" for i in range(3)],
                                    "site string, date date, aji_count bigint, visitors bigint")
    missed = spark.createDataFrame([(s, LAST - 390 * DAY + i * DAY) for s in "abcde" for i in range(340)],
                                   "site string, prediction_date date")
    runs_by_task = []

    def forecast(seen, *others, **more):
        by_task = seen.select("site", F.spark_partition_id().alias("task")).distinct().groupBy("task").count()
        runs_by_task.extend(r["count"] for r in by_task.collect())
        return forecast_next_day(seen, *others, **more)

    monkeypatch.setattr(catch_up, "forecast_next_day", forecast)
    none = spark.createDataFrame([], CONFIG), spark.createDataFrame([], TREES)
    results = replay_runs(missed, history, *none, LAST.isoformat())
    assert {(r["error"], r["count"]) for r in results.groupBy("error").count().collect()} == {("no_model", 1700)}
    assert sum(runs_by_task) == 1700 and max(runs_by_task) < 600


def test_nothing_is_missed_without_sites(spark):
    none = spark.createDataFrame([], "site string")
    assert missed_days(logged(spark, "a", [LAST]), none, "2026-12-31").count() == 0
