"""Importing CSV forecast logs and JSON models from folders that the test writes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from panelcast.operators.evaluate import read_forecast_log
from panelcast.operators.scoring import score_site_models
from panelcast.sources import imports
from test_scoring_enrich import history

D = dt.date


def put(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8", newline="")


def test_csv_logs(spark, tmp_path):
    put(tmp_path / "a", "predictions.csv", "prediction_date,predicted_catch,go_decision,created_at,model_version,model_trained_at\n"
        '2026-01-02,0.5,TRUE,2026-01-01 12:30:00,"x ""y"", z\nw", t\n2026-01-02,0.5,TRUE,2026-01-01 12:30:00,NA,\n')
    put(tmp_path / "b c+d%", "predictions.csv", "﻿go_decision,created_at,prediction_date\r\n false,2026-07-01 00:00:00,2026-07-02\r\n")
    put(tmp_path / "empty", "predictions.csv", "prediction_date,go_decision\n")
    put(tmp_path / "a", "other.csv", "prediction_date\n2020-01-01\n")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = read_forecast_log(imports.read_csv_logs(spark, str(tmp_path))).selectExpr(
            "site", "prediction_date", "predicted_catch", "go_decision", "unix_seconds(created_at) as at", "model_version",
            "model_trained_at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = int(dt.datetime(2026, 1, 1, 12, 30, tzinfo=dt.timezone.utc).timestamp())
    july = int(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", D(2026, 1, 2), 0.5, True, at, 'x "y", z\nw', " t"), ("a", D(2026, 1, 2), 0.5, True, at, None, None),
        ("b c+d%", D(2026, 7, 2), None, None, july, None, None)], key=str)
    assert imports.read_csv_logs(spark, str(tmp_path / "nothing")).count() == 0


def leaf(value):
    return {"leaf_value": value}


def split(feature, threshold, left, right, kind="<="):
    return {"split_feature": feature, "threshold": threshold, "decision_type": kind, "left_child": left, "right_child": right}


MODEL = {"feature_names": ["temp_ma3", "aji_pp_lag1"], "tree_info": [
    {"tree_index": 3, "tree_structure": split(1, 0.8, split(0, 18.5, leaf(1), leaf(0.2)), leaf(-0.5))},
    {"tree_index": 4, "tree_structure": leaf(0.25)}]}


def test_trees_are_numbered_depth_first():
    assert imports.flat_trees(json.dumps(MODEL)) == [
        (3, 0, "aji_pp_lag1", 0.8, 1, 4, None), (3, 1, "temp_ma3", 18.5, 2, 3, None), (3, 2, None, None, None, None, 1.0),
        (3, 3, None, None, None, None, 0.2), (3, 4, None, None, None, None, -0.5), (4, 0, None, None, None, None, 0.25)]
    chain = leaf(1)
    for _ in range(300):
        chain = split(0, 1.0, chain, leaf(0))
    assert len(imports.flat_trees(json.dumps({"feature_names": ["x"], "tree_info": [
        {"tree_index": 0, "tree_structure": chain}]}))) == 601
    with pytest.raises(ValueError):
        imports.flat_trees(json.dumps({"feature_names": ["x"], "tree_info": [
            {"tree_index": 0, "tree_structure": split(0, 1.0, leaf(0), leaf(1), "==")}]}))


def test_models_with_bad_files_dont_stop_the_others(spark, tmp_path):
    config = json.dumps({"selected_features": ["aji_pp_lag1", "temp_ma3"], "threshold": 0.1 + 0.2}, indent=1)
    model = json.dumps(MODEL)
    for site, c, m in (("a", config, model), ("no model", config, None), ("no config", None, model), ("broken", config, model[:-9]),
                       ("other splits", config, model.replace("<=", "==")), ("bad config", '{"threshold": "x"}', model)):
        for name, text in (("config.json", c), ("model.json", m)):
            if text:
                put(tmp_path / site, name, text)
    sites = spark.createDataFrame([("a",), ("absent",)], "site string")
    models = imports.read_json_models(spark, str(tmp_path), sites)
    errors = {r.site: r.error for r in models.collect()}
    assert errors.pop("a") is None and errors.pop("absent") == "no config" and errors.pop("no config") == "no config"
    assert errors.pop("no model") == "no model" and errors.pop("bad config") == "unreadable config"
    assert set(errors) == {"broken", "other splits"} and all("unreadable" in e for e in errors.values())
    configs, trees = imports.as_stored_models(models, "2026-01-01 00:00:00+00:00")
    only, = configs.collect()
    assert (only.site, only.model_type, only.trained_at, only.threshold) == ("a", "lgbm_regressor", "", 0.1 + 0.2)
    raws = {round(r.raw, 9) for r in score_site_models(history(spark, 40), configs, trees).collect()}
    assert raws <= {1.25, 0.45, -0.25} and len(raws) > 1
