"""How often logged go / no-go decisions were right.

Actual go days come from the stored history (catch per visitor of at least
one, on days with visitors); decisions come from the forecast log, where a
predicted day can be logged several times and the newest entry counts. All
steps are joins and aggregations keyed by ``(site, date)`` or ``site``, with
partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import safe_ratio
from panelcast.operators.series import site_order

#: Catch per visitor from which a day counts as an actual go day.
ACTUAL_GO_THRESHOLD = 1.0


def parse_decision(text: Column) -> Column:
    """Logged decision text as a boolean: 'true' / 'false' in any case, untrimmed;
    anything else (including 'yes', '1' or empty) is NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def read_forecast_log(log: DataFrame) -> DataFrame:
    """The forecast log with typed decisions; every row kept."""
    return log.withColumn("go_decision", parse_decision(F.col("go_decision")))


def latest_forecasts(log: DataFrame) -> DataFrame:
    """The newest logged forecast of each ``(site, prediction_date)``.

    Newest means greatest ``created_at``; ties go to the greater
    ``predicted_catch`` (NULL lowest), then true before false before NULL.
    """
    typed = read_forecast_log(log)
    decision_rank = F.when(F.col("go_decision"), 2).when(~F.col("go_decision"), 1).otherwise(0)
    newest = F.max(F.struct(F.col("created_at"), F.col("predicted_catch"),
                            decision_rank.alias("rank"), F.col("go_decision"))).alias("_n")
    return (typed.groupBy("site", "prediction_date").agg(newest)
            .select("site", "prediction_date", "_n.predicted_catch", "_n.go_decision", "_n.created_at"))


def label_actuals(history: DataFrame, threshold: float = ACTUAL_GO_THRESHOLD) -> DataFrame:
    """History rows with visitors, labelled ``actual_go`` when the catch per
    visitor reached ``threshold``; a missing count labels false. Repeats kept."""
    rate = safe_ratio(F.col("aji_count"), F.col("visitors"))
    return (history.where(F.col("visitors") > 0)
            .select("site", "date", F.coalesce(rate >= F.lit(threshold), F.lit(False)).alias("actual_go")))


def matched_decisions(history: DataFrame, log: DataFrame) -> DataFrame:
    """Each labelled day paired with the newest logged decision for that day.

    A newer NULL decision hides older ones, since the newest entry is chosen
    before NULL decisions are dropped.
    """
    labels = label_actuals(history)
    latest = latest_forecasts(log).select(
        "site", F.col("prediction_date").alias("date"), "go_decision")
    return (labels.join(latest, ["site", "date"], "inner")
            .where(F.col("go_decision").isNotNull())
            .select("site", "date", "go_decision", "actual_go"))


def prediction_span(log: DataFrame) -> DataFrame:
    """Per site in the log: first and last predicted day and the inclusive span."""
    return (log.groupBy("site")
            .agg(F.min("prediction_date").alias("first_date"), F.max("prediction_date").alias("last_date"))
            .withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("int")))


def go_accuracy(log: DataFrame, history: DataFrame, sites: DataFrame) -> DataFrame:
    """Precision and recall counts of logged go decisions, per site in ``sites``.

    Both hit counts are matched days predicted go that were actual go days;
    ``precision_total`` counts matched days predicted go and ``recall_total``
    matched actual go days. ``span_days`` covers the site's whole log, and is
    0 when the site has no log rows or no history rows.
    """
    matched = matched_decisions(history, log)
    counts = matched.groupBy("site").agg(
        F.count_if(F.col("go_decision") & F.col("actual_go")).alias("hits"),
        F.count_if(F.col("go_decision")).alias("precision_total"),
        F.count_if(F.col("actual_go")).alias("recall_total"))
    spans = prediction_span(log).select("site", "span_days")
    with_history = history.select("site").distinct().withColumn("_has_history", F.lit(True))
    registered = sites.select("site").distinct()
    zero = F.lit(0).cast("bigint")
    return (registered
            .join(counts, "site", "left")
            .join(spans, "site", "left")
            .join(with_history, "site", "left")
            .select("site",
                    F.coalesce("hits", zero).alias("precision_hits"),
                    F.coalesce("precision_total", zero).alias("precision_total"),
                    F.coalesce("hits", zero).alias("recall_hits"),
                    F.coalesce("recall_total", zero).alias("recall_total"),
                    F.when(F.col("_has_history"), F.coalesce("span_days", F.lit(0)))
                    .otherwise(F.lit(0)).cast("int").alias("span_days")))


def trailing_days(history: DataFrame, as_of: str | None, days: int | None = 365) -> DataFrame:
    """Rows dated on or after ``as_of - days``, with no upper bound. ``days``
    (or ``as_of``) None keeps every row."""
    if days is None or as_of is None:
        return history
    start = F.date_sub(F.lit(as_of).cast("date"), int(days))
    return history.where(F.col("date") >= start)


def trailing_year_accuracy(log: DataFrame, history: DataFrame, sites: DataFrame,
                           as_of: str = "2027-01-01", days: int = 365) -> DataFrame:
    """Accuracy as the daily run reports it: actuals from the trailing year only,
    while the span still covers the whole log."""
    return go_accuracy(log, trailing_days(history, as_of, days), sites)


def accuracy_text(hits: Column, total: Column) -> Column:
    """'hits/total (pct%)' with the percentage rounded half to even; '0/0'
    when ``total`` is 0."""
    pct = F.rint(F.lit(100.0) * hits.cast("double") / total.cast("double")).cast("bigint")
    text = F.format_string("%d/%d (%d%%)", hits.cast("bigint"), total.cast("bigint"), pct)
    return F.when(total == 0, F.lit("0/0")).otherwise(text)


def accuracy_labels(accuracy: DataFrame) -> DataFrame:
    """Precision and recall of each site rendered as short text."""
    return accuracy.select(
        "site",
        accuracy_text(F.col("precision_hits"), F.col("precision_total")).alias("precision_text"),
        accuracy_text(F.col("recall_hits"), F.col("recall_total")).alias("recall_text"))


def rate_rule_forecast(series: DataFrame, threshold: float = 1.0, window: int = 7) -> DataFrame:
    """A stand-in forecast: go when the mean smoothed catch rate of the
    previous ``window`` rows reaches ``threshold`` (no prediction without a
    non-NULL rate in the frame)."""
    rate = safe_ratio(F.col("aji_count"), F.col("visitors") + F.lit(1))
    mean = F.avg(rate).over(site_order().rowsBetween(-window, -1))
    return series.select("site", "date", "aji_count", "visitors",
                         F.when(mean.isNotNull(), mean >= F.lit(threshold)).alias("predicted_go"))


def rate_rule_scores(series: DataFrame, threshold: float = 1.0, window: int = 7) -> DataFrame:
    """Hits, predicted go days and actual go days of the rate rule per site, over
    days having both a prediction and visitors. Sites of ``series`` without
    such days give zeros."""
    forecast = rate_rule_forecast(series, threshold, window)
    actual = F.when(F.col("visitors") > 0,
                    F.coalesce(safe_ratio(F.col("aji_count"), F.col("visitors")) >= F.lit(ACTUAL_GO_THRESHOLD),
                               F.lit(False)))
    scored = forecast.select("site", F.col("predicted_go"), actual.alias("actual_go"))
    both = F.col("predicted_go").isNotNull() & F.col("actual_go").isNotNull()
    return scored.groupBy("site").agg(
        F.count_if(both & F.col("predicted_go") & F.col("actual_go")).alias("hits"),
        F.count_if(both & F.col("predicted_go")).alias("predicted_go"),
        F.count_if(both & F.col("actual_go")).alias("actual_go"))


# Reference SQL (DuckDB, over views named after the stored tables) for the
# evaluation queries; doubles are rounded to nine decimals as the jobs do.

_DECISION_SQL = "CASE WHEN lower(go_decision) = 'true' THEN TRUE WHEN lower(go_decision) = 'false' THEN FALSE END"

READ_FORECAST_LOG_SQL = f"""
SELECT site, prediction_date, ROUND(predicted_catch, 9) + 0.0 AS predicted_catch,
       {_DECISION_SQL} AS go_decision, created_at, model_version, model_trained_at
FROM forecast_log
"""

_LATEST_CTE = f"""
typed AS (
  SELECT site, prediction_date, predicted_catch, {_DECISION_SQL} AS go_decision, created_at
  FROM forecast_log),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY site, prediction_date
      ORDER BY created_at DESC, predicted_catch DESC NULLS LAST,
               CASE WHEN go_decision THEN 2 WHEN NOT go_decision THEN 1 ELSE 0 END DESC) AS rn
  FROM typed),
latest AS (SELECT site, prediction_date, predicted_catch, go_decision, created_at FROM ranked WHERE rn = 1)
"""

LATEST_FORECASTS_SQL = f"""
WITH {_LATEST_CTE}
SELECT site, prediction_date, ROUND(predicted_catch, 9) + 0.0 AS predicted_catch, go_decision, created_at
FROM latest
"""

LABEL_ACTUALS_SQL = """
SELECT site, date, COALESCE(aji_count::DOUBLE / visitors >= 1.0, FALSE) AS actual_go
FROM daily_history WHERE visitors > 0
"""

_MATCHED_CTE = f"""{_LATEST_CTE},
labels AS ({LABEL_ACTUALS_SQL}),
matched AS (
  SELECT l.site, l.date, f.go_decision, l.actual_go
  FROM labels l JOIN latest f ON l.site = f.site AND l.date = f.prediction_date
  WHERE f.go_decision IS NOT NULL)
"""

MATCHED_DECISIONS_SQL = f"""
WITH {_MATCHED_CTE}
SELECT site, date, go_decision, actual_go FROM matched
"""

PREDICTION_SPAN_SQL = """
SELECT site, MIN(prediction_date) AS first_date, MAX(prediction_date) AS last_date,
       CAST(MAX(prediction_date) - MIN(prediction_date) + 1 AS INTEGER) AS span_days
FROM forecast_log GROUP BY site
"""


def _accuracy_sql(history_filter: str) -> str:
    return f"""
WITH hist AS (SELECT * FROM daily_history WHERE {history_filter}),
{_MATCHED_CTE.replace('FROM daily_history WHERE visitors > 0', 'FROM hist WHERE visitors > 0')},
counts AS (
  SELECT site, COUNT(*) FILTER (WHERE go_decision AND actual_go) AS hits,
         COUNT(*) FILTER (WHERE go_decision) AS pt, COUNT(*) FILTER (WHERE actual_go) AS rt
  FROM matched GROUP BY site),
spans AS (SELECT site, CAST(MAX(prediction_date) - MIN(prediction_date) + 1 AS INTEGER) AS span
          FROM forecast_log GROUP BY site),
has_hist AS (SELECT DISTINCT site FROM hist)
SELECT s.site,
       CAST(COALESCE(c.hits, 0) AS BIGINT) AS precision_hits,
       CAST(COALESCE(c.pt, 0) AS BIGINT) AS precision_total,
       CAST(COALESCE(c.hits, 0) AS BIGINT) AS recall_hits,
       CAST(COALESCE(c.rt, 0) AS BIGINT) AS recall_total,
       CAST(CASE WHEN h.site IS NULL THEN 0 ELSE COALESCE(p.span, 0) END AS INTEGER) AS span_days
FROM (SELECT DISTINCT site FROM sites) s
LEFT JOIN counts c ON c.site = s.site
LEFT JOIN spans p ON p.site = s.site
LEFT JOIN has_hist h ON h.site = s.site
"""


GO_ACCURACY_SQL = _accuracy_sql("TRUE")

TRAILING_YEAR_ACCURACY_SQL = _accuracy_sql("date >= DATE '2026-01-01'")

ACCURACY_LABELS_SQL = f"""
WITH acc AS ({GO_ACCURACY_SQL})
SELECT site,
       CASE WHEN precision_total = 0 THEN '0/0' ELSE
         precision_hits || '/' || precision_total || ' ('
         || CAST(round_even(100.0::DOUBLE * precision_hits / precision_total, 0) AS BIGINT) || '%)' END
         AS precision_text,
       CASE WHEN recall_total = 0 THEN '0/0' ELSE
         recall_hits || '/' || recall_total || ' ('
         || CAST(round_even(100.0::DOUBLE * recall_hits / recall_total, 0) AS BIGINT) || '%)' END
         AS recall_text
FROM acc
"""

TRAILING_YEAR_HISTORY_SQL = """
SELECT site, date, aji_count, visitors, ROUND(water_temp, 9) + 0.0 AS water_temp, weather
FROM daily_history WHERE date >= DATE '2026-01-01'
"""

#: The series rule: one row per (site, date), exact repeats once, else the
#: greatest aji_count (NULL lowest), other columns breaking ties.
SERIES_CTE = """
series AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY site, date
        ORDER BY aji_count DESC NULLS LAST, visitors DESC NULLS LAST, water_temp DESC NULLS LAST,
                 weather DESC NULLS LAST, wind_speed_max DESC NULLS LAST, wind_direction DESC NULLS LAST,
                 precipitation DESC NULLS LAST, pressure_msl DESC NULLS LAST,
                 wave_height_max DESC NULLS LAST, wave_direction DESC NULLS LAST,
                 wave_period_max DESC NULLS LAST, swell_height_max DESC NULLS LAST,
                 moon_phase DESC NULLS LAST, is_holiday DESC NULLS LAST) AS rn
    FROM daily_history) WHERE rn = 1)
"""

RATE_RULE_ACCURACY_SQL = f"""
WITH {SERIES_CTE},
p AS (
  SELECT site, date, aji_count, visitors,
         AVG(aji_count::DOUBLE / (visitors + 1)) OVER (PARTITION BY site ORDER BY date
             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m
  FROM series),
s AS (
  SELECT site, CASE WHEN m IS NULL THEN NULL ELSE m >= 1 END AS pg,
         CASE WHEN visitors > 0 THEN COALESCE(aji_count::DOUBLE / visitors >= 1, FALSE) END AS ag
  FROM p)
SELECT site,
       CAST(COUNT(*) FILTER (WHERE pg IS NOT NULL AND ag IS NOT NULL AND pg AND ag) AS BIGINT) AS hits,
       CAST(COUNT(*) FILTER (WHERE pg IS NOT NULL AND ag IS NOT NULL AND pg) AS BIGINT) AS predicted_go,
       CAST(COUNT(*) FILTER (WHERE pg IS NOT NULL AND ag IS NOT NULL AND ag) AS BIGINT) AS actual_go
FROM s GROUP BY site
"""
