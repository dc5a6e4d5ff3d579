"""Bringing the stored history in line with all landed reports.

An update only reads the days after a site's last stored one. Reports that land late,
and counts that are corrected afterwards, would never be stored. A repair compares
every report day with the stored rows, adds what is missing, corrects what differs and
writes only the months of sites in which something changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.enrich import conform_history, enrich_history
from panelcast.plans.history_jobs import Feeds, backfill_parse, backfill_rows
from panelcast.schemas import BASE_COLUMNS, ENRICHMENT_COLUMNS, HISTORY_COLUMNS
from panelcast.session import written
from panelcast.sources.versioned_history import read_history, replace_months

_MEASURES = BASE_COLUMNS[2:]


def compare_with_reports(history: DataFrame, reports: DataFrame) -> DataFrame:
    """The history as the reports say it should be, with ``change`` and ``rewrite``.

    ``reports`` has one row of base columns per accepted report day. Such a day has
    one row with the report's values: 'added' without a stored row, 'corrected' if any
    stored row differs from it, else 'same'. Rows of other days are 'kept' as they are,
    repeats included. Enrichment values of corrected days stay. ``rewrite`` tells
    whether what is stored for the day has to change.
    """
    history = conform_history(history).select(*HISTORY_COLUMNS)
    values = F.struct(*_MEASURES)
    # Of repeated rows, one that has a value counts before those that have none.
    enrichment = [F.max_by(c, F.struct(F.col(c).isNotNull(), F.col("aji_count"), F.col(c))).alias(c)
                  for c in ENRICHMENT_COLUMNS]
    stored = history.groupBy("site", "date").agg(
        F.min(values).alias("_least"), F.max(values).alias("_greatest"), F.count(F.lit(1)).alias("_rows"), *enrichment)
    same = F.col("_least").eqNullSafe(values) & F.col("_greatest").eqNullSafe(values)
    change = F.when(F.col("_rows").isNull(), "added").when(same, "same").otherwise("corrected")
    reported = (reports.select(*BASE_COLUMNS).join(stored, ["site", "date"], "left")
                .select(*HISTORY_COLUMNS, change.alias("change"), F.coalesce(F.col("_rows") > 1, F.lit(False)).alias("_more")))
    reported = reported.select(*HISTORY_COLUMNS, "change", (F.col("_more") | (F.col("change") != "same")).alias("rewrite"))
    kept = history.join(reports.select("site", "date"), ["site", "date"], "left_anti")
    return reported.unionByName(kept.withColumns({"change": F.lit("kept"), "rewrite": F.lit(False)}))


def enrich_changed_sites(compared: DataFrame, feeds: Feeds) -> DataFrame:
    """Fill the empty feed, moon and holiday cells of every site with a day to rewrite.

    Rows that gained a value are to be rewritten as well. Other sites are left out.
    """
    changed = compared.join(compared.where("rewrite").select("site").distinct(), "site", "left_semi")
    empty = lambda: sum((F.col(c).isNull().cast("int") for c in ENRICHMENT_COLUMNS), F.lit(0))
    filled = enrich_history(changed.withColumn("_empty", empty()), feeds.weather, feeds.marine, feeds.holidays)
    return filled.withColumn("rewrite", F.col("rewrite") | (empty() < F.col("_empty"))).drop("_empty")


def repair_history(spark: SparkSession, report_files: DataFrame, sites: DataFrame, feeds: Feeds,
                   store_path: str) -> DataFrame:
    """Repair a versioned store and return the compared rows: base columns and ``change``.

    Rejected report days and sites that aren't registered change nothing. A second
    repair finds nothing to write.
    """
    reports = written(backfill_rows(backfill_parse(report_files, sites)), "report-days")
    compared = written(compare_with_reports(read_history(spark, store_path), reports), "compared-days")
    enriched = written(enrich_changed_sites(compared, feeds), "enriched-days")
    month = F.date_format("date", "yyyy-MM")
    months = enriched.where("rewrite").select("site", month.alias("_month")).distinct()
    rows = enriched.withColumn("_month", month).join(months, ["site", "_month"], "left_semi").select(*HISTORY_COLUMNS)
    replace_months(spark, rows, store_path)
    return compared.select(*BASE_COLUMNS, "change")


def repair_summary(repaired: DataFrame) -> DataFrame:
    """Per site, the report days that a repair added, corrected and found unchanged, and the rows it kept."""
    return repaired.groupBy("site").agg(*[F.count_if(F.col("change") == c).alias(n) for c, n in (
        ("added", "days_added"), ("corrected", "days_corrected"), ("same", "days_same"), ("kept", "rows_kept"))])
