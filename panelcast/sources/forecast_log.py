"""The append-only forecast log: one row per logged forecast, revisions kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import FORECAST_LOG_SCHEMA

LOG_COLUMNS = [f.name for f in FORECAST_LOG_SCHEMA.fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_log_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored log; a log that does not exist yet reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], FORECAST_LOG_SCHEMA)
    return spark.read.schema(FORECAST_LOG_SCHEMA).parquet(path)


def log_rows(forecasts: DataFrame, registry: DataFrame, created_at: str) -> DataFrame:
    """Log rows for successful forecasts: decision as 'True' / 'False' text, the
    run time, and the model's type and training time as its version."""
    ok = forecasts.where(F.col("error").isNull())
    meta = registry.select("site", F.col("model_type").alias("model_version"),
                           F.col("trained_at").alias("model_trained_at"))
    decision = F.when(F.col("go_decision"), F.lit("True")).otherwise(F.lit("False"))
    return (ok.join(meta, "site", "left")
            .select("site", "prediction_date", "predicted_catch", decision.alias("go_decision"),
                    F.lit(created_at).cast("timestamp").alias("created_at"),
                    "model_version", "model_trained_at"))


def append_to_log(rows: DataFrame, path: str) -> None:
    """Append rows to the stored log, creating it when absent. Existing rows
    are never rewritten and nothing is deduplicated."""
    rows.select(*LOG_COLUMNS).write.mode("append").parquet(path)
