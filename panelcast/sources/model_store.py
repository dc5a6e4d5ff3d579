"""Stored models: one table of configs and one of trees, to which new models are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_models(configs: DataFrame, trees: DataFrame, path: str) -> None:
    """Add models to the store. Trees come first, so a config that can be read has its trees."""
    trees.write.mode("append").parquet(f"{path}/model_trees")
    configs.write.mode("append").parquet(f"{path}/model_configs")


def read_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The stored configs and trees, as scoring takes them."""
    return spark.read.parquet(f"{path}/model_configs"), spark.read.parquet(f"{path}/model_trees")
