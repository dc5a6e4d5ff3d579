"""Reading the stored tables of one deployment from a folder of Parquet tables.

Every table lives at ``{root}/{name}.parquet``. Reads are lazy, so filters and
column selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sites", "report_files", "arrivals", "daily_history", "feed_payloads",
          "holiday_payloads", "model_configs", "model_trees", "forecast_log", "digest_lists")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TableSet:
    """Lazy access to the tables under one root folder, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
