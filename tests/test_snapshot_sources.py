"""Latest snapshot rules, the folder-tree report reader and registry defaults."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from panelcast.operators import scoring, snapshot
from panelcast.sources import reports

HIST = "site string, date date, aji_count bigint, visitors bigint"


def test_latest_snapshot_rules(spark):
    rows = [("a", dt.date(2026, 5, 1), 1, 1), ("a", dt.date(2026, 5, 2), 107, 40), ("a", dt.date(2026, 5, 2), 535, 200),
            ("b", dt.date(2026, 5, 3), 12, None), ("c", dt.date(2026, 5, 3), None, 10)]
    got = {r.site: r for r in snapshot.latest_snapshot(spark.createDataFrame(rows, HIST)).collect()}
    # 535 / 200 = 2.675, stored as 2.67499..., so it rounds down.
    assert (got["a"].latest_visitors, got["a"].latest_aji_count, got["a"].latest_per_person) == (200, 535, 2.67)
    assert (got["b"].latest_visitors, got["b"].latest_per_person, got["b"].error) == (0, 0.0, None)
    assert got["c"].error == "missing_count" and got["c"].latest_aji_count is None


def test_report_folder_reader(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    day = os.path.join(root, "data", "a", "2026-05-01")
    os.makedirs(day)
    with open(os.path.join(day, "head.csv"), "w", encoding="utf-8") as f:
        f.write("日付,水温,来場者数\n2026/05/01,18℃,10人\n")
    with open(os.path.join(day, "body.csv"), "w", encoding="utf-8") as f:
        f.write("魚,合計\nアジ,12\n")
    files = reports.read_report_folder(spark, root)
    assert sorted(r.path for r in files.collect()) == ["data/a/2026-05-01/body.csv", "data/a/2026-05-01/head.csv"]
    days = reports.day_files(files).collect()
    assert len(days) == 1 and days[0].head_content.startswith("日付")


def test_registry_defaults_and_newest_config(spark):
    t0 = dt.datetime(2026, 1, 1)
    configs = spark.createDataFrame(
        [(1, "a", t0, None, None, ["aji_lag1"], 1.0), (2, "a", t0, "gbdt_v2", "", ["aji_lag2"], 2.0),
         (3, "b", t0 - dt.timedelta(days=1), None, None, ["aji_lag1"], 1.0)],
        "model_id bigint, site string, registered_at timestamp, model_type string, trained_at string, "
        "selected_features array<string>, threshold double")
    trees = spark.createDataFrame([(2, 0, 0, None, None, None, None, 0.1), (2, 1, 0, None, None, None, None, 0.2)],
                                  "model_id bigint, tree int, node int, feature string, split double, left int, "
                                  "right int, value double")
    got = {r.site: r for r in scoring.model_registry(configs, trees).collect()}
    assert (got["a"].model_id, got["a"].model_type, got["a"].trained_at, got["a"].n_trees) == (2, "gbdt_v2", "", 2)
    assert (got["b"].model_type, got["b"].trained_at, got["b"].n_trees) == ("lgbm_regressor", "", 0)
