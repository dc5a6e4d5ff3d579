"""The daily forecast run and its digest.

For every registered site the run cuts the history to the trailing year,
forecasts the next day from the newest complete row, reports the newest
stored day and the accuracy of past decisions, then appends the successful
forecasts to the log. A site that cannot be forecast yields a row with an
error and no log row; the other sites are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import round2_half_even
from panelcast.functions.text import strip_space
from panelcast.operators.evaluate import accuracy_text, go_accuracy, trailing_days
from panelcast.operators.scoring import forecast_next_day, model_registry
from panelcast.operators.snapshot import latest_snapshot
from panelcast.sources.forecast_log import append_to_log, log_rows

#: Days of history a daily run looks back.
HISTORY_DAYS = 365


def daily_run(history: DataFrame, log: DataFrame, configs: DataFrame, trees: DataFrame,
              sites: DataFrame, as_of: str = "2027-01-01", days: int = HISTORY_DAYS) -> DataFrame:
    """One row per registered site: the forecast (or its error), the newest
    stored day and the accuracy counts over the trailing year."""
    recent = trailing_days(history, as_of, days)
    forecast = forecast_next_day(recent, configs, trees, sites, as_of)
    snapshot = latest_snapshot(recent).withColumnRenamed("error", "snapshot_error")
    accuracy = go_accuracy(log, recent, sites)
    names = sites.select("site", strip_space(F.coalesce("display_name", "site")).alias("display_name"))
    joined = (forecast.join(names, "site", "left").join(snapshot, "site", "left")
              .join(accuracy, "site", "left"))
    error = F.coalesce(F.col("error"), F.when(F.col("snapshot_error").isNotNull(), F.col("snapshot_error")))
    return joined.select(
        "site", "display_name", "prediction_date", "feature_date", "predicted_catch", "go_decision",
        "threshold", "latest_date", "latest_visitors", "latest_aji_count", "latest_per_person",
        "precision_hits", "precision_total", "recall_hits", "recall_total", "span_days",
        error.alias("error"))


def log_daily_run(results: DataFrame, configs: DataFrame, trees: DataFrame,
                  log_path: str, created_at: str) -> DataFrame:
    """Append the run's successful forecasts to the stored log (created when
    absent) and return the appended rows."""
    rows = log_rows(results, model_registry(configs, trees), created_at)
    append_to_log(rows, log_path)
    return rows


def digest_requests(lists: DataFrame) -> DataFrame:
    """The sites that each digest list asks for, in the order it names them.

    ``lists`` has ``list_id``, ``topic`` and ``sites``, keys separated by commas.
    White space and case don't matter, empty items are skipped and a repeated key
    counts once, at its first place. Returns ``list_id``, ``topic``, ``site`` and
    ``position``. A list's sites depend on its request alone.
    """
    keys = F.filter(F.transform(F.split("sites", ","), lambda k: F.lower(strip_space(k))), lambda k: k != "")
    topic = strip_space(F.col("topic"))
    return lists.select("list_id", F.when(topic != "", topic).alias("topic"),
                        F.posexplode(F.array_distinct(keys)).alias("position", "site"))


def _section() -> F.Column:
    head = F.format_string("== %s ==", F.col("display_name"))
    ok = F.concat_ws(
        "\n", head,
        F.format_string("Forecast catch: %s per visitor", F.format_number(round2_half_even(F.col("predicted_catch")), 2)),
        F.when(F.col("go_decision"), F.lit("Recommendation: GO")).otherwise(F.lit("Recommendation: stay home")),
        F.format_string("Latest day (%s): %s visitors, %s caught, %s per visitor",
                        F.date_format("latest_date", "yyyy-MM-dd"),
                        F.format_number(F.col("latest_visitors"), 0),
                        F.format_number(F.col("latest_aji_count"), 0),
                        F.format_number(F.col("latest_per_person"), 2)),
        F.format_string("Accuracy over %d days: precision %s, recall %s", F.col("span_days"),
                        accuracy_text(F.col("precision_hits"), F.col("precision_total")),
                        accuracy_text(F.col("recall_hits"), F.col("recall_total"))))
    failed = F.concat_ws("\n", head, F.format_string("Forecast failed: %s", F.col("error")))
    return F.when(F.col("error").isNull(), ok).otherwise(failed)


def daily_digest(results: DataFrame, requests: DataFrame) -> DataFrame:
    """One message per requested list with a section per site in request order.

    A site that failed or isn't registered gets an error section. A list in which
    every site failed gets no message. ``requests`` is as ``digest_requests`` returns
    it.
    """
    known = results.select(F.lower("site").alias("site"), "prediction_date", F.col("error").isNull().alias("ok"), _section().alias("section"))
    unknown = F.format_string("== %s ==\nForecast failed: the site is not registered", F.col("site"))
    sections = (requests.join(known, "site", "left")
                .withColumn("section", F.coalesce("section", unknown)))
    per_list = sections.groupBy("list_id", "topic").agg(
        F.max(F.when(F.col("ok"), F.col("prediction_date"))).alias("prediction_date"),
        F.array_sort(F.collect_list(F.struct("position", "section"))).alias("_s"))
    return (per_list.where(F.col("prediction_date").isNotNull())
            .select("list_id", "topic", "prediction_date",
                    F.format_string("Catch forecast for %s", F.date_format("prediction_date", "yyyy-MM-dd")).alias("subject"),
                    F.array_join(F.transform("_s", lambda s: s["section"]), "\n\n").alias("body")))
