"""The newest stored day of each site, as reported beside a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import round2_half_even, safe_ratio


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Per site: the newest day's date, visitors (0 when missing or not
    positive), catch, and catch per visitor to two decimals (0 without
    visitors). A missing catch is reported as error 'missing_count' with the
    counts left empty."""
    newest = F.max(F.struct("date", "aji_count", "visitors")).alias("_l")
    latest = history.groupBy("site").agg(newest).select(
        "site", F.col("_l.date").alias("latest_date"),
        F.col("_l.aji_count").alias("aji"), F.col("_l.visitors").alias("v"))
    visitors = F.when(F.col("v") > 0, F.col("v")).otherwise(F.lit(0).cast("bigint"))
    missing = F.col("aji").isNull()
    per_person = F.when(visitors == 0, F.lit(0.0)).otherwise(round2_half_even(safe_ratio(F.col("aji"), visitors)))
    return latest.select(
        "site", "latest_date",
        F.when(~missing, visitors).alias("latest_visitors"),
        F.col("aji").alias("latest_aji_count"),
        F.when(~missing, per_person).alias("latest_per_person"),
        F.when(missing, F.lit("missing_count")).alias("error"))
