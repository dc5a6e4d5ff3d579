"""The per-site daily series every feature is computed on.

The stored history may hold exact repeated rows and a few repeated
``(site, date)`` keys with other counts. A series keeps one row per key: the
one with the greatest ``aji_count`` (NULL lowest), ties broken by the other
columns so the choice is deterministic. The choice is an aggregation on
``(site, date)`` with a map-side partial step, so repeated rows are combined
before they are shuffled, however many copies one key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def site_order() -> Window:
    """Window over a site's series in date order; frames count rows, not days."""
    return Window.partitionBy("site").orderBy("date")


def daily_series(history: DataFrame) -> DataFrame:
    """One row per ``(site, date)``: exact repeats once, else the row with the
    greatest ``aji_count`` (NULL lowest)."""
    others = [c for c in history.columns if c not in ("site", "date", "aji_count")]
    ranked = F.max(F.struct(F.col("aji_count"), *[F.col(c) for c in others])).alias("_row")
    return (history.groupBy("site", "date").agg(ranked)
            .select("site", "date", *[F.col(f"_row.{c}").alias(c) for c in ["aji_count"] + others]))


def chronological_order(history: DataFrame) -> DataFrame:
    """Number each site's series rows in date order, from 0, without gaps for
    skipped calendar days."""
    series = daily_series(history.select("site", "date", "aji_count"))
    return series.select("site", "date", (F.row_number().over(site_order()) - 1).cast("int").alias("row_no"))
