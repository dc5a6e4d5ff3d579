"""Bringing existing forecast logs and trained models along.

Other systems keep one folder per site:

    predictions/{site}/predictions.csv     its forecast log
    models/{site}/config.json              inputs and threshold of its model
    models/{site}/model.json               the trees, as nested JSON

Each file is small and read whole, by its own header or keys. Files are spread over the
cluster like any other input, so the number of sites doesn't matter.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.scoring import DEFAULT_MODEL_TYPE
from panelcast.sources.forecast_log import LOG_COLUMNS
from panelcast.sources.history_store import store_exists
from panelcast.sources.reports import with_parsed_rows

_NODE = ("tree", "node", "feature", "split", "left", "right", "value")


def _site_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``site`` and ``content`` of every ``{folder}/{site}/{name}``; none if the folder doesn't exist."""
    if not store_exists(spark, folder):
        return spark.createDataFrame([], "site string, content string")
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name)
             .text(folder, wholetext=True).select("value", "_metadata.file_path"))
    segment = F.element_at(F.split("file_path", "/"), -2)
    return files.select(F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))).alias("site"), F.col("value").alias("content"))


def read_csv_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every site's CSV forecast log, in the columns of the stored log.

    Columns may come in any order; absent ones, empty cells and missing-value tokens
    are null. Times are in UTC. Decisions stay as text, as in the stored log.
    """
    files = with_parsed_rows(_site_files(spark, folder, "predictions.csv"), "content", "rows")
    rows = files.select("site", F.inline("rows")).where("row_no > 0")
    cell = lambda name: F.try_element_at("cells", F.lit(name))
    typed = {"prediction_date": F.try_to_date(cell("prediction_date"), "yyyy-MM-dd"),
             "predicted_catch": cell("predicted_catch").try_cast("double"),
             "created_at": F.concat(cell("created_at"), F.lit("+00:00")).try_cast("timestamp")}
    return rows.select("site", *[typed.get(c, cell(c)).alias(c) for c in LOG_COLUMNS if c != "site"])


def flat_trees(model: str) -> list[tuple[Any, ...]]:
    """The nodes of a nested model, numbered within their tree depth first, left before right.

    Raises an error for anything but splits of the form "value <= threshold".
    """
    spec = json.loads(model)
    nodes: list[list[Any]] = []
    for info in spec["tree_info"]:
        number = 0
        waiting = [(info["tree_structure"], None, "")]
        while waiting:
            node, parent, side = waiting.pop()
            row = [int(info["tree_index"]), number, None, None, None, None, None]
            if parent is not None:
                parent[4 if side == "left" else 5] = number
            if "leaf_value" in node:
                row[6] = float(node["leaf_value"])
            elif node["decision_type"] != "<=":
                raise ValueError(f"unsupported split {node['decision_type']!r}")
            else:
                row[2], row[3] = spec["feature_names"][node["split_feature"]], float(node["threshold"])
                waiting += [(node["right_child"], row, "right"), (node["left_child"], row, "left")]
            nodes.append(row)
            number += 1
    return [tuple(row) for row in nodes]


_READ_MODEL = ("nodes array<struct<tree: int, node: int, feature: string, split: double, left: int, right: int, "
               "value: double>>, error string")


def _read_trees(models: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in models:
        nodes, errors = [], []
        for model in batch:
            try:
                nodes.append([dict(zip(_NODE, row)) for row in flat_trees(model)])
                errors.append(None)
            except (ValueError, KeyError, IndexError, TypeError) as e:
                nodes.append(None)
                errors.append(f"unreadable model: {e}")
        yield pd.DataFrame({"nodes": pd.Series(nodes, dtype=object), "error": pd.Series(errors, dtype=object)})


def read_json_models(spark: SparkSession, folder: str, sites: DataFrame) -> DataFrame:
    """The model of each site: its config, ``nodes`` (rows of a stored tree) and ``error``.

    ``sites`` are the sites that should have one, besides those with a file. A missing
    or unreadable file gives an error for its site alone.
    """
    config = F.from_json("content", "selected_features array<string>, threshold double, model_type string, trained_at string")
    configs = _site_files(spark, folder, "config.json").select("site", config.alias("config"), F.lit(True).alias("has_config"))
    read_trees = F.pandas_udf(_read_trees, _READ_MODEL)
    models = _site_files(spark, folder, "model.json").select("site", read_trees("content").alias("model"))
    found = sites.select("site").distinct().join(configs, "site", "full").join(models, "site", "full")
    usable: Column = F.col("config.selected_features").isNotNull() & F.col("config.threshold").isNotNull()
    error = (F.when(F.col("has_config").isNull(), "no config").when(~usable, "unreadable config")
             .when(F.col("model").isNull(), "no model").otherwise(F.col("model.error")))
    return found.select("site", F.coalesce("config.model_type", F.lit(DEFAULT_MODEL_TYPE)).alias("model_type"),
                        F.coalesce("config.trained_at", F.lit("")).alias("trained_at"), "config.selected_features",
                        "config.threshold", "model.nodes", error.alias("error"))


def as_stored_models(models: DataFrame, registered_at: str) -> tuple[DataFrame, DataFrame]:
    """The models without an error in the form of stored configs and trees."""
    at = F.lit(registered_at).cast("timestamp")
    ok = models.where(F.col("error").isNull()).withColumn("model_id", F.xxhash64("site", at))
    return (ok.select("model_id", "site", at.alias("registered_at"), "model_type", "trained_at", "selected_features", "threshold"),
            ok.select("model_id", F.inline("nodes")))
