"""Making up the daily forecasts that the log misses.

An evening without a run leaves a hole in the log, and accuracy is counted from that
log. Each missed forecast is made as that evening's run would have made it: from the
year of history before it, cut at its own date, and with the model in force then.

All missed runs are computed together. A run stands in for a site: it gets the history
rows and the models its site had that evening, and the features, models and decision
rule of the daily forecast then work on runs as they do on sites. The work grows with
the number of missed evenings, each with a year of rows. It is dealt out by the number
of runs, so a task needs no more memory when more evenings were missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.scoring import forecast_next_day, model_registry
from panelcast.operators.series import daily_series
from panelcast.plans.daily import HISTORY_DAYS
from panelcast.session import written
from panelcast.sources.forecast_log import LOG_COLUMNS, log_rows

#: When the daily run starts, in UTC.
RUN_TIME = "12:30:00+00:00"

#: Runs that one task computes, on average. Each has a feature row for every day of its
#: year, which takes a few kilobytes of memory while the task sorts them.
RUNS_PER_TASK = 512


def _run_time(day: Column) -> Column:
    """The start of the run on ``day``, whatever the session's time zone."""
    return F.concat(day.cast("string"), F.lit(f" {RUN_TIME}")).cast("timestamp")


def missed_days(log: DataFrame, sites: DataFrame, as_of: str) -> DataFrame:
    """The ``site`` and ``prediction_date`` of every forecast that no log row names.

    A registered site is expected to have one for each day from its first logged one
    through the day after ``as_of``; a site that was never logged only for that day.
    """
    last = F.date_add(F.lit(as_of).cast("date"), 1)
    logged = log.groupBy("site").agg(F.min("prediction_date").alias("first"), F.collect_set("prediction_date").alias("days"))
    expected = (sites.select("site").distinct().join(logged, "site", "left")
                .withColumn("first", F.coalesce("first", last)).where(F.col("first") <= last))
    # Only missed days become rows; the others stay inside their site's two lists of days.
    missed = F.array_except(F.sequence("first", last), F.coalesce("days", F.array().cast("array<date>")))
    return expected.select("site", F.explode(missed).alias("prediction_date"))


def replay_runs(missed: DataFrame, history: DataFrame, configs: DataFrame, trees: DataFrame, as_of: str,
                days: int = HISTORY_DAYS) -> DataFrame:
    """Forecast each of the ``missed`` days as the run on the evening before would have.

    Returns the columns of the log, with ``as_of`` as the time of creation, and
    ``error``: null, or why the run has no forecast (see ``forecast_next_day``).
    """
    evening = F.date_sub(F.col("run.prediction_date"), 1)
    parts = missed.count() // RUNS_PER_TASK + 1
    runs = missed.distinct().select(F.struct("site", "prediction_date").alias("run"), F.col("site").alias("_of"))

    def then(table: DataFrame, known: Column) -> DataFrame:
        """The rows of ``table`` that each run could see, with the run in place of the site."""
        # Small tables make many rows here, so the number of tasks can't follow from their size.
        rows = runs.repartition(parts, "_of").join(table.repartition(parts, "site"), (F.col("_of") == F.col("site")) & known)
        return (rows.select(F.col("run").alias("site"), *[c for c in table.columns if c != "site"])
                .repartition(parts, "site"))

    # A cut by date keeps or drops all rows of a day, so each day is settled once, not once per run.
    seen = then(daily_series(history), F.col("date").between(F.date_sub(evening, days), evening))
    models = then(configs, F.col("registered_at") <= _run_time(evening))
    forecasts = written(forecast_next_day(seen, models, trees, runs.select(F.col("run").alias("site")), as_of, dedupe=False),
                        "replayed-runs")
    rows = log_rows(forecasts, model_registry(models, trees), f"{as_of} {RUN_TIME}")
    return (missed.select(F.struct("site", "prediction_date").alias("run"))
            .join(rows.withColumnRenamed("site", "run").drop("prediction_date"), "run", "left")
            .join(forecasts.select(F.col("site").alias("run"), "error"), "run")
            .select("run.*", *[c for c in LOG_COLUMNS if c not in ("site", "prediction_date")], "error"))
