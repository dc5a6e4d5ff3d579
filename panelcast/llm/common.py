"""Helpers shared by the corpus operators: tables kept in the shared folder and size-checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import new_run_dir

#: A join side is broadcast only when its measured size stays below this many bytes.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files every executor can reach, so neither a
    lost executor nor a second use computes the rows again.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/{label}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark ``df`` for a broadcast join when its counted rows fit, else leave the join to a shuffle.

    ``row_bytes`` is the size of one row in memory. ``df`` should be cheap to
    count, such as a stored table.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
