"""History jobs: backfill, incremental update, the bucketed store, and the
streaming fold checked against a one-notification-at-a-time replay.

Report texts and notifications are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.operators.ingest import parse_daily_reports
from panelcast.plans import history_jobs
from panelcast.schemas import BASE_COLUMNS, HISTORY_COLUMNS
from panelcast.sources.history_store import read_history_store, replace_sites
from panelcast.streaming.history_stream import batch_appends

FILES = "path string, landed_at timestamp, size_bytes bigint, content string"
HIST = ("site string, date date, aji_count bigint, visitors bigint, water_temp double, weather string")


def head(v):
    return f"日付,天気,水温,来場者数\n2026/05/01,晴れ,18℃,{v}人\n"


def body(n):
    return f"魚,合計\nアジ,{n}\n"


def at(day, hour):
    return dt.datetime(2026, 5, day, hour)


def report_rows(spark):
    rows = []
    for site in ("a", "b"):
        for day in range(1, 9):
            if site == "a" and day == 4:
                continue  # a day without reports
            rows.append((f"data/{site}/2026-05-0{day}/head.csv", at(day, 10), head(100 + day)))
            if not (site == "b" and day == 6):
                rows.append((f"data/{site}/2026-05-0{day}/body.csv", at(day, 11), body(day * 10)))
    rows.append(("data/a/2026-05-05/body.csv", at(5, 20), body(999)))   # a later re-scrape
    rows.append(("data/b/2026-05-06/body.csv", at(9, 9), body(66)))     # a body landed days late
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows], FILES)


def sites(spark):
    return spark.createDataFrame([("a",), ("b",), ("c",)], "site string")


def history(spark):
    return spark.createDataFrame([("a", dt.date(2026, 5, 2), 20, 102, 18.0, "晴れ")], HIST)


def test_incremental_update_parses_only_days_after_the_mark_and_is_idempotent(spark):
    files, reg, hist = report_rows(spark), sites(spark), history(spark)
    out = history_jobs.incremental_update(hist, files, reg, "2026-05-07")
    new = sorted((r.site, r.date.day, r.aji_count) for r in out.where("is_new").collect())
    assert new == [("a", 3, 30), ("a", 5, 999), ("a", 6, 60), ("a", 7, 70), ("b", 7, 70)]
    again = history_jobs.incremental_update(out.drop("is_new"), files, reg, "2026-05-07")
    assert again.where("is_new").count() == 0


def test_replacing_sites_leaves_other_sites_untouched(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="store-"), "history")
    full = history(spark).unionByName(
        spark.createDataFrame([("b", dt.date(2026, 5, 1), 1, 1, 1.0, "雨")], HIST))
    cols = {c: F.lit(None).cast(t) for c, t in [(c, "double") for c in HISTORY_COLUMNS[6:-1]] + [("is_holiday", "int")]}
    replace_sites(spark, full.withColumns(cols), folder, buckets=1)
    newer = spark.createDataFrame([("a", dt.date(2026, 5, 9), 5, 5, 5.0, "晴れ")], HIST).withColumns(cols)
    replace_sites(spark, newer, folder, buckets=1)
    got = sorted((r.site, r.date.day) for r in read_history_store(spark, folder).collect())
    assert got == [("a", 9), ("b", 1)]


def sequential_replay(spark, arrivals, files, hist):
    """The update rule applied one notification at a time, in received order."""
    rows = {(r.site, r.date): r for r in hist.collect()}
    appended = []
    for a in sorted(arrivals, key=lambda x: (x[1], x[0])):
        site, target = a[3], a[4]
        dates = [d for (s, d) in rows if s == site]
        if dates:
            mark = max(dates)
            if target <= mark:
                continue
            days = [mark + dt.timedelta(days=i) for i in range(1, (target - mark).days + 1)]
        else:
            days = [target]
        parsed = {r.date: r for r in parse_daily_reports(files, at=str(a[1])).where(
            (F.col("site") == site) & F.col("error").isNull()).collect()}
        for d in days:
            if d in parsed:
                r = parsed[d]
                rows[(site, d)] = r
                appended.append((site, d, r.aji_count, r.visitors))
    return sorted(appended)


def test_stream_fold_matches_one_at_a_time_replay(spark):
    files = report_rows(spark)
    key = '{{"Records":[{{"eventTime":"{t}","s3":{{"object":{{"key":"data/{s}/2026-05-0{d}/body.csv"}}}}}}]}}'
    plan = [("a", 3, at(3, 12)), ("a", 3, at(3, 13)), ("b", 2, at(2, 9)), ("b", 2, at(2, 12)),
            ("a", 6, at(6, 12)), ("b", 6, at(6, 12)), ("a", 5, at(5, 21)), ("b", 8, at(9, 10)),
            ("c", 1, at(1, 12)), ("a", 8, at(8, 12))]
    arrivals = [(i, t, key.format(t=t.isoformat(), s=s, d=d), s, dt.date(2026, 5, d))
                for i, (s, d, t) in enumerate(plan)]
    df = spark.createDataFrame([a[:3] for a in arrivals], "arrival_id bigint, received_at timestamp, payload string")
    hist = history(spark)
    got = sorted((r.site, r.date, r.aji_count, r.visitors)
                 for r in batch_appends(df, hist, files, sites(spark)).collect())
    assert got == sequential_replay(spark, arrivals, files, hist)
    assert len(got) >= 5


@pytest.mark.parametrize("cuts", [[], [2], [1, 2, 3]])
def test_stream_result_does_not_depend_on_batches(spark, cuts):
    """The same file is announced before and after its day is complete."""
    sent = "2026-05-03T10:00:00"
    key = json.dumps({"Records": [{"eventTime": sent, "s3": {"object": {"key": "data/new/2026-05-03/head.csv"}}}]})
    files = spark.createDataFrame(
        [("data/new/2026-05-03/head.csv", at(3, 10), head(5)), ("data/new/2026-05-03/body.csv", at(3, 15), body(7))],
        "path string, landed_at timestamp, content string")
    arrivals = [(i, at(3, hour), key) for i, hour in enumerate([11, 12, 16, 17])]
    stored, added = history(spark), []
    for a, b in zip([0, *cuts], [*cuts, len(arrivals)]):
        batch = spark.createDataFrame(arrivals[a:b], "arrival_id bigint, received_at timestamp, payload string")
        new = batch_appends(batch, stored, files, spark.createDataFrame([("new",)], "site string")).collect()
        added += [(r.site, r.date) for r in new]
        if new:
            stored = stored.unionByName(spark.createDataFrame(new, stored.select(*BASE_COLUMNS).schema))
    assert added == [("new", dt.date(2026, 5, 3))]


def test_backfill_summary_counts_and_errors(spark):
    files, reg = report_rows(spark), sites(spark)
    summary = {r.site: r for r in history_jobs.backfill_summary(history_jobs.backfill_parse(files, reg), reg).collect()}
    assert (summary["a"].days_found, summary["a"].days_loaded, summary["a"].days_rejected) == (7, 7, 0)
    assert (summary["b"].days_found, summary["b"].days_loaded) == (8, 8)
    assert summary["c"].error == "no_data" and summary["c"].first_date is None
    rows = history_jobs.backfill_rows(history_jobs.backfill_parse(files, reg))
    assert sorted(rows.columns) == sorted(BASE_COLUMNS)


def test_history_csv_round_trip(spark, data_root):
    from panelcast.sources.history_store import export_history_csv, read_history_csv

    hist = spark.read.parquet(f"{data_root}/odd/daily_history.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "history")
    export_history_csv(hist, folder)
    back = read_history_csv(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, hist.collect()), key=repr)
    assert read_history_csv(spark, folder + "-absent").count() == 0
