"""Building and extending the stored daily history from raw reports.

``backfill`` rebuilds every registered site from all of its report day
folders; ``incremental_update`` only parses the days after each site's
high-water mark (its greatest stored date) up to a target day, so late or
corrected reports for earlier days are never loaded (see
:func:`panelcast.operators.sites.late_report_days`). Both enrich the sites
they change and write only those sites.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.text import strip_space
from panelcast.operators.enrich import enrich_history
from panelcast.operators.ingest import assemble_days
from panelcast.operators.sites import history_marks, pending_days
from panelcast.schemas import BASE_COLUMNS
from panelcast.session import written
from panelcast.sources.history_store import replace_sites
from panelcast.sources.reports import newest_per_day, report_file_rows


@dataclass
class Feeds:
    """Flattened feeds used to enrich; None stands for a failed fetch."""
    weather: DataFrame | None = None
    marine: DataFrame | None = None
    holidays: DataFrame | None = None


def registered_day_files(report_files: DataFrame, sites: DataFrame, at: str | None = None,
                         days: DataFrame | None = None) -> DataFrame:
    """Current head and body files per report day of registered sites. A
    path's site segment names a registered site when it equals the key after
    trimming white space; rows carry the registered key.

    File versions are matched to the registered keys (and, when ``days`` of
    ``(site, date)`` is given, to those days) before versions are reduced,
    so only the files of the wanted days are shuffled and parsed.
    """
    keys = sites.select(F.col("site").alias("_key")).distinct()
    rows = report_file_rows(report_files, at).join(keys, strip_space(F.col("site")) == F.col("_key"), "inner")
    if days is not None:
        wanted = days.select(F.col("site").alias("_want"), F.col("date").alias("_day")).distinct()
        rows = rows.join(wanted, (F.col("_key") == F.col("_want")) & (F.col("date") == F.col("_day")),
                         "left_semi")
    # Two spellings of a site are one site: its newest files count.
    return newest_per_day(rows.withColumn("site", F.col("_key")).drop("_key"), ("site", "date"))


def backfill_parse(report_files: DataFrame, sites: DataFrame) -> DataFrame:
    """Every report day of every registered site, parsed or rejected."""
    return assemble_days(registered_day_files(report_files, sites))


def backfill_rows(parsed: DataFrame) -> DataFrame:
    """Accepted days in the base history columns."""
    return parsed.where(F.col("error").isNull()).select(*BASE_COLUMNS)


def backfill_summary(parsed: DataFrame, sites: DataFrame) -> DataFrame:
    """Per registered site: day folders found, loaded and rejected, the loaded
    date range, and 'no_data' / 'no_usable_day' when nothing could load."""
    counts = parsed.groupBy("site").agg(
        F.count(F.lit(1)).alias("days_found"),
        F.count_if(F.col("error").isNull()).alias("days_loaded"),
        F.min(F.when(F.col("error").isNull(), F.col("date"))).alias("first_date"),
        F.max(F.when(F.col("error").isNull(), F.col("date"))).alias("last_date"))
    zero = F.lit(0).cast("bigint")
    out = sites.select("site").distinct().join(counts, "site", "left").select(
        "site", F.coalesce("days_found", zero).alias("days_found"),
        F.coalesce("days_loaded", zero).alias("days_loaded"),
        "first_date", "last_date")
    return out.select(
        "site", "days_found", "days_loaded",
        (F.col("days_found") - F.col("days_loaded")).alias("days_rejected"),
        "first_date", "last_date",
        F.when(F.col("days_found") == 0, F.lit("no_data"))
        .when(F.col("days_loaded") == 0, F.lit("no_usable_day")).alias("error"))


def backfill(spark: SparkSession, report_files: DataFrame, sites: DataFrame, feeds: Feeds,
             store_path: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild, enrich and store the history of every registered site with at
    least one usable day; returns (stored rows, load summary). Sites without
    a usable day keep whatever was stored and get an error in the summary. Reports
    are parsed once; everything else starts from the stored days."""
    parsed = written(backfill_parse(report_files, sites), "report-days")
    rows = backfill_rows(parsed)
    enriched = enrich_history(rows, feeds.weather, feeds.marine, feeds.holidays)
    replace_sites(spark, enriched, store_path)
    return rows, backfill_summary(parsed, sites)


def new_report_rows(history: DataFrame, report_files: DataFrame, sites: DataFrame,
                    target: str) -> DataFrame:
    """Accepted report days after each registered site's mark up to ``target``
    (only the target for a site without history). Files of other days are
    dropped before any parsing."""
    pending = pending_days(history, sites, target).select("site", "date")
    files = registered_day_files(report_files, sites, days=pending)
    return assemble_days(files).where(F.col("error").isNull()).select(*BASE_COLUMNS)


def incremental_update(history: DataFrame, report_files: DataFrame, sites: DataFrame,
                       target: str = "2026-12-31") -> DataFrame:
    """The history extended with the new report days: stored rows unchanged
    with ``is_new`` false, new rows with ``is_new`` true."""
    return extended_history(history, new_report_rows(history, report_files, sites, target))


def extended_history(history: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows and the new ones, told apart by ``is_new``."""
    old = history.withColumn("is_new", F.lit(False))
    return old.unionByName(new.withColumn("is_new", F.lit(True)), allowMissingColumns=True)


def update_summary(history: DataFrame, updated: DataFrame, sites: DataFrame) -> DataFrame:
    """Per registered site: mark before the update, rows added, total rows and
    last date after it, and whether the site was rewritten."""
    before = history_marks(history).withColumnRenamed("mark", "mark_before")
    after = updated.groupBy("site").agg(
        F.count_if("is_new").alias("rows_added"), F.count(F.lit(1)).alias("total_rows"),
        F.max("date").alias("last_date"))
    zero = F.lit(0).cast("bigint")
    return (sites.select("site").distinct().join(before, "site", "left").join(after, "site", "left")
            .select("site", "mark_before", F.coalesce("rows_added", zero).alias("rows_added"),
                    F.coalesce("total_rows", zero).alias("total_rows"), "last_date",
                    (F.coalesce("rows_added", zero) > 0).alias("written")))


def store_update(spark: SparkSession, updated: DataFrame, feeds: Feeds, store_path: str) -> None:
    """Enrich and write only the sites that gained rows; their stored rows are
    replaced by the full extended history of the site."""
    gained = updated.where("is_new").select("site").distinct()
    changed = updated.join(gained, "site", "left_semi").drop("is_new")
    enriched = enrich_history(changed, feeds.weather, feeds.marine, feeds.holidays)
    replace_sites(spark, enriched, store_path)
