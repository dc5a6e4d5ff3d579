"""Sites and report days: which keys are registered, what an update must
fetch, and which landed days an update will never load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import strip_space


def resolve_sites(report_files: DataFrame, sites: DataFrame) -> DataFrame:
    """Every site segment seen in ``data/`` paths (as written), matched after
    trimming to the registered sites, with its number of valid day folders."""
    seg = F.split(F.col("path"), "/")
    in_data = (F.size(seg) >= 3) & (F.try_element_at(seg, F.lit(1)) == "data")
    folder = F.try_element_at(seg, F.lit(3))
    day = F.when((F.size(seg) >= 4) & folder.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(folder, "yyyy-MM-dd"))
    seen = (report_files.where(in_data)
            .select(F.try_element_at(seg, F.lit(2)).alias("site"), day.alias("_day"))
            .groupBy("site").agg(F.countDistinct("_day").alias("n_days")))
    registered = sites.select(F.col("site").alias("_key"), "lat", "lon", "display_name",
                              F.lit(True).alias("_known"))
    return (seen.join(registered, strip_space(F.col("site")) == F.col("_key"), "left")
            .select("site", F.coalesce("_known", F.lit(False)).alias("known"),
                    "lat", "lon", "display_name", "n_days"))


def history_marks(history: DataFrame) -> DataFrame:
    """Per site with history: its greatest stored date (the high-water mark)."""
    return history.groupBy("site").agg(F.max("date").alias("mark"))


def pending_days(history: DataFrame, sites: DataFrame, target: str = "2026-12-31") -> DataFrame:
    """Per registered site, the calendar days an update must fetch: mark + 1
    through ``target`` (none when the target is not later), or only the
    target for a site without history."""
    t = F.lit(target).cast("date")
    marked = sites.select("site").distinct().join(history_marks(history), "site", "left")
    days = (F.when(F.col("mark").isNull(), F.array(t))
            .when(F.date_add("mark", 1) <= t, F.sequence(F.date_add("mark", 1), t))
            .otherwise(F.array().cast("array<date>")))
    return marked.select("site", F.explode(days).alias("date"), "mark")


def late_report_days(history: DataFrame, report_files: DataFrame) -> DataFrame:
    """Report days landed for dates at or before the site's mark, which an
    incremental update skips: whether the history has the day, when its
    files landed and how many versions there are."""
    seg = F.split(F.col("path"), "/")
    folder = F.try_element_at(seg, F.lit(3))
    valid = ((F.size(seg) >= 4) & (F.try_element_at(seg, F.lit(1)) == "data")
             & folder.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    files = (report_files.where(valid)
             .select(F.try_element_at(seg, F.lit(2)).alias("site"),
                     F.try_to_date(folder, "yyyy-MM-dd").alias("date"), "path", "landed_at")
             .where(F.col("date").isNotNull()))
    marks = history_marks(history)
    stored = history.select("site", "date").distinct().withColumn("in_history", F.lit(True))
    per_day = (files.join(marks, "site", "inner").where(F.col("date") <= F.col("mark"))
               .groupBy("site", "date", "mark")
               .agg(F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
                    F.count_distinct("path", "landed_at").alias("n_versions")))
    return (per_day.join(stored, ["site", "date"], "left")
            .select("site", "date", "mark", F.coalesce("in_history", F.lit(False)).alias("in_history"),
                    "first_landed", "last_landed", "n_versions"))


# Reference SQL (DuckDB) for pending and late report days.

PENDING_DAYS_SQL = """
WITH m AS (SELECT site, MAX(date) AS mark FROM daily_history GROUP BY site),
s AS (SELECT DISTINCT r.site, m.mark FROM sites r LEFT JOIN m ON m.site = r.site)
SELECT site, CAST(d AS DATE) AS date, mark FROM s,
  unnest(CASE WHEN mark IS NULL THEN [TIMESTAMP '2026-12-31']
              WHEN mark < DATE '2026-12-31'
              THEN generate_series(CAST(mark + 1 AS TIMESTAMP), TIMESTAMP '2026-12-31', INTERVAL 1 DAY)
              ELSE [] END) AS t(d)
"""

LATE_REPORT_DAYS_SQL = """
WITH f AS (
  SELECT string_split(path, '/') AS seg, path, landed_at FROM report_files),
v AS (
  SELECT seg[2] AS site, TRY_CAST(seg[3] AS DATE) AS date, path, landed_at FROM f
  WHERE len(seg) >= 4 AND seg[1] = 'data' AND regexp_full_match(seg[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
m AS (SELECT site, MAX(date) AS mark FROM daily_history GROUP BY site),
d AS (
  SELECT v.site, v.date, m.mark, MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed,
         COUNT(DISTINCT (path, landed_at)) AS n_versions
  FROM v JOIN m ON m.site = v.site WHERE v.date IS NOT NULL AND v.date <= m.mark GROUP BY 1, 2, 3)
SELECT d.site, d.date, d.mark,
       EXISTS (SELECT 1 FROM daily_history h WHERE h.site = d.site AND h.date = d.date) AS in_history,
       first_landed, last_landed, n_versions
FROM d
"""

RESOLVE_SITES_SQL = """
WITH f AS (SELECT string_split(path, '/') AS seg FROM report_files WHERE starts_with(path, 'data/')),
seen AS (
  SELECT seg[2] AS site,
         COUNT(DISTINCT CASE WHEN len(seg) >= 4 AND regexp_full_match(seg[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN TRY_CAST(seg[3] AS DATE) END) AS n_days
  FROM f WHERE len(seg) >= 3 GROUP BY 1)
SELECT s.site, r.site IS NOT NULL AS known, ROUND(r.lat, 9) + 0.0 AS lat, ROUND(r.lon, 9) + 0.0 AS lon,
       r.display_name, s.n_days
FROM seen s LEFT JOIN sites r ON r.site = trim(s.site)
"""
