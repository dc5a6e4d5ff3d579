"""Runnable jobs over a deployment's stored tables, one per published query.

Each function takes a session and the folder holding the stored tables
(``{root}/{table}.parquet``) and returns a lazy DataFrame. Jobs that write
(the history store, the forecast log, a stream's checkpoint) write into a
fresh folder under the session's shared checkpoint folder and return what
they read back. Doubles are rounded to nine decimals and negative zero is
normalised, so results compare stably across engines; stored values stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import (
    enrich, evaluate, explain, features, ingest, report_checks, scoring, series, sites, snapshot,
    training)
from panelcast.plans import catch_up, daily, history_jobs, repair
from panelcast.session import new_run_dir, written
from panelcast.sources import (
    arrivals, feeds, forecast_log, history_store, model_store, reports, versioned_history)
from panelcast.sources.tables import TableSet

AS_OF = "2027-01-01"
TARGET = "2026-12-31"
RUN_TIME = "2027-01-01 12:30:00"


def tidy(df: DataFrame, digits: int = 9, stored: tuple[str, ...] = ()) -> DataFrame:
    """Round double columns to ``digits`` decimals and turn -0.0 into 0.0.

    Columns named in ``stored`` hold values as they are stored and stay unchanged.
    """
    cols = [(F.round(F.col(f"`{n}`"), digits) + F.lit(0.0)).alias(n) if t == "double" and n not in stored else F.col(f"`{n}`")
            for n, t in df.dtypes]
    return df.select(*cols)


def _t(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def _feeds(t: TableSet) -> history_jobs.Feeds:
    return history_jobs.Feeds(feeds.weather_feed(t.feed_payloads), feeds.marine_feed(t.feed_payloads),
                              feeds.holiday_calendar(t.holiday_payloads))


# Sources and feeds -----------------------------------------------------------

def weather_feed(spark: SparkSession, root: str) -> DataFrame:
    """Daily wind, precipitation and pressure per site and day from the newest landed weather response."""
    return tidy(feeds.weather_feed(_t(spark, root).feed_payloads))


def marine_feed(spark: SparkSession, root: str) -> DataFrame:
    """Daily wave and swell values per site and day from the newest landed marine response."""
    return tidy(feeds.marine_feed(_t(spark, root).feed_payloads))


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct public holiday dates named by the landed holiday responses."""
    return feeds.holiday_calendar(_t(spark, root).holiday_payloads)


def read_forecast_log(spark: SparkSession, root: str) -> DataFrame:
    """The forecast log with decisions typed as booleans; every row kept."""
    return evaluate.read_forecast_log(_t(spark, root).forecast_log)


def current_report_versions(spark: SparkSession, root: str, at: str | None = None) -> DataFrame:
    """The version in force of every report path (newest landed, optionally as of ``at``)."""
    return reports.current_report_versions(_t(spark, root).report_files, at)


def discover_day_folders(spark: SparkSession, root: str) -> DataFrame:
    """Each site's YYYY-MM-DD day folders seen in landed paths, with file counts."""
    return reports.discover_day_folders(_t(spark, root).report_files)


def read_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every current head and body file as rows of header-to-cell maps."""
    return reports.read_daily_reports(_t(spark, root).report_files)


def parse_arrival_keys(spark: SparkSession, root: str) -> DataFrame:
    """The site and report day each notification names, or why it names none."""
    return arrivals.parse_arrival_keys(_t(spark, root).arrivals).drop("event_time")


def distinct_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct notified object event, redeliveries collapsed."""
    return arrivals.distinct_arrivals(_t(spark, root).arrivals)


def model_registry(spark: SparkSession, root: str) -> DataFrame:
    """The model in force per site with its features, threshold and metadata."""
    t = _t(spark, root)
    return scoring.model_registry(t.model_configs, t.model_trees)


def validate_model_configs(spark: SparkSession, root: str) -> DataFrame:
    """Checks of every registered model: unknown names, unselected splits, bad trees."""
    t = _t(spark, root)
    return scoring.validate_model_configs(t.model_configs, t.model_trees)


# Ingest ------------------------------------------------------------------------

def parse_report_heads(spark: SparkSession, root: str) -> DataFrame:
    """Weather, visitors and water temperature from each day's current head file."""
    return tidy(ingest.parse_report_heads(_t(spark, root).report_files))


def target_species_counts(spark: SparkSession, root: str) -> DataFrame:
    """The horse mackerel total from each day's current body file."""
    return ingest.target_species_counts(_t(spark, root).report_files)


def parse_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """One daily record per report day from its head and body, or the reason it is rejected."""
    return tidy(ingest.parse_daily_reports(_t(spark, root).report_files))


def misread_report_values(spark: SparkSession, root: str) -> DataFrame:
    """Report values that are stored otherwise than the report says, such as 1,200 visitors read as 1."""
    return report_checks.misread_report_values(_t(spark, root).report_files)


def resolve_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every site key seen in report paths, matched to the registered sites."""
    t = _t(spark, root)
    return tidy(sites.resolve_sites(t.report_files, t.sites))


def pending_days(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Per registered site, the days an update up to ``target`` must fetch."""
    t = _t(spark, root)
    return sites.pending_days(t.daily_history, t.sites, target)


def late_report_days(spark: SparkSession, root: str) -> DataFrame:
    """Report days landed at or before a site's mark, which updates skip."""
    t = _t(spark, root)
    return sites.late_report_days(t.daily_history, t.report_files)


# Enrichment --------------------------------------------------------------------

def enrichment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the date range and count of days missing the sentinel feed column."""
    return enrich.enrichment_gaps(_t(spark, root).daily_history)


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site and feed, the share of stored days that landed responses cover, and the range to fetch again."""
    t = _t(spark, root)
    return enrich.feed_coverage(t.daily_history, feeds.weather_feed(t.feed_payloads), feeds.marine_feed(t.feed_payloads))


def fill_weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The history's weather cells with gaps filled from the weather feed."""
    t = _t(spark, root)
    out = enrich.fill_weather_gaps(t.daily_history, feeds.weather_feed(t.feed_payloads))
    return tidy(out.select("site", "date", "wind_speed_max", "wind_direction", "precipitation", "pressure_msl"))


def fill_marine_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The history's wave and swell cells with wind-gap days filled from the marine feed."""
    t = _t(spark, root)
    out = enrich.fill_marine_gaps(t.daily_history, feeds.marine_feed(t.feed_payloads))
    return tidy(out.select("site", "date", "wave_height_max", "wave_direction", "wave_period_max",
                           "swell_height_max"))


def flag_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The history's holiday cells filled from the holiday calendar."""
    t = _t(spark, root)
    return enrich.flag_holidays(t.daily_history, feeds.holiday_calendar(t.holiday_payloads)) \
        .select("site", "date", "is_holiday")


def fill_moon_phase(spark: SparkSession, root: str, scale: float = enrich.MOON_SCALE) -> DataFrame:
    """The history's moon phase cells filled with the astronomical phase (lunar-age scale)."""
    return tidy(enrich.fill_moon_phase(_t(spark, root).daily_history, scale).select("site", "date", "moon_phase"))


def enrich_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole history with every empty feed, moon and holiday cell filled where possible."""
    t = _t(spark, root)
    f = _feeds(t)
    return tidy(enrich.enrich_history(t.daily_history, f.weather, f.marine, f.holidays))


# Evaluation --------------------------------------------------------------------

def trailing_year_history(spark: SparkSession, root: str, as_of: str = AS_OF, days: int | None = 365) -> DataFrame:
    """History rows from ``as_of`` minus ``days`` on, as the daily run reads them."""
    h = _t(spark, root).daily_history
    return evaluate.trailing_days(h, as_of, days).select("site", "date", "aji_count", "visitors", "water_temp", "weather")


def latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The newest logged forecast of each site and predicted day."""
    return tidy(evaluate.latest_forecasts(_t(spark, root).forecast_log))


def label_actuals(spark: SparkSession, root: str, threshold: float = evaluate.ACTUAL_GO_THRESHOLD) -> DataFrame:
    """History days with visitors, labelled as actual go days or not."""
    return evaluate.label_actuals(_t(spark, root).daily_history, threshold)


def matched_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled day paired with the newest logged decision for it."""
    t = _t(spark, root)
    return evaluate.matched_decisions(t.daily_history, t.forecast_log)


def prediction_span(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the first and last predicted day of the log and its calendar span."""
    return evaluate.prediction_span(_t(spark, root).forecast_log)


def go_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per registered site, precision and recall counts of logged go decisions, and the log span."""
    t = _t(spark, root)
    return evaluate.go_accuracy(t.forecast_log, t.daily_history, t.sites)


def trailing_year_accuracy(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Accuracy counts with actuals from the trailing year only, as the daily run reports."""
    t = _t(spark, root)
    return evaluate.trailing_year_accuracy(t.forecast_log, t.daily_history, t.sites, as_of)


def accuracy_labels(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each site as short text such as 1/8 (12%)."""
    return evaluate.accuracy_labels(go_accuracy(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each site's newest stored day: date, visitors, catch and catch per visitor."""
    return tidy(snapshot.latest_snapshot(_t(spark, root).daily_history))


def rate_rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the seven-row mean catch-rate rule against actual go days, per site."""
    h = _t(spark, root).daily_history
    return evaluate.rate_rule_scores(series.daily_series(h.select("site", "date", "aji_count", "visitors")))


# Features ----------------------------------------------------------------------

def _family(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return tidy(features.family(_t(spark, root).daily_history, name))
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} of every site's series."
    return run


smoothed_rate = _family("smoothed_rate")
core_lag_features = _family("core_lag_features")
external_lag_features = _family("external_lag_features")
calendar_features = _family("calendar_features")
seasonal_means = _family("seasonal_means")
moon_features = _family("moon_features")
mean_moon_phase = _family("mean_moon_phase")
temperature_trend_features = _family("temperature_trend_features")
rolling_means = _family("rolling_means")
rolling_deviations = _family("rolling_deviations")
rolling_extrema = _family("rolling_extrema")
change_features = _family("change_features")
interaction_features = _family("interaction_features")
baseline_ratios = _family("baseline_ratios")


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    """Each site's series rows numbered in date order from zero."""
    return series.chronological_order(_t(spark, root).daily_history)


def weather_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The previous row's weather text and one 0/1 column per weather value seen."""
    return features.weather_indicators(_t(spark, root).daily_history)


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The whole feature table of every site's series."""
    return tidy(features.build_features(_t(spark, root).daily_history))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The inputs of each site's model for every stored day, in the model's order."""
    t = _t(spark, root)
    return scoring.model_inputs(features.build_features(t.daily_history), t.model_configs)


# Scoring and the daily run -----------------------------------------------------

def complete_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per site with a usable model, its newest complete feature row and counts."""
    t = _t(spark, root)
    return scoring.complete_feature_rows(t.daily_history, t.model_configs, t.model_trees)


def score_site_models(spark: SparkSession, root: str) -> DataFrame:
    """Every complete row of every site scored with the site's own trees (a backtest)."""
    t = _t(spark, root)
    return scoring.score_site_models(t.daily_history, t.model_configs, t.model_trees)


def forecast_backtest_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per registered site, how often its current model's go decisions were right over the stored history."""
    t = _t(spark, root)
    scored = scoring.score_site_models(t.daily_history, t.model_configs, t.model_trees)
    return scoring.backtest_accuracy(scored, t.model_configs, evaluate.label_actuals(t.daily_history), t.sites)


def tune_go_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The go threshold that would have served each site best, stored for the next forecasts."""
    t = _t(spark, root)
    scored = written(scoring.score_site_models(t.daily_history, t.model_configs, t.model_trees), "scored-days")
    return written(scoring.best_thresholds(scored, t.model_configs, evaluate.label_actuals(t.daily_history), t.sites),
                   "go-thresholds")


def forecast_next_day(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each registered site's next-day forecast and go decision, or why it has none."""
    t = _t(spark, root)
    forecasts = scoring.forecast_next_day(t.daily_history, t.model_configs, t.model_trees, t.sites, as_of)
    return tidy(forecasts, stored=("threshold",))


def _trained(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Train and store a model for each site; the days it was made from and the predicted test days."""
    history = _t(spark, root).daily_history
    days = written(training.model_days(history), "model-days")
    path = new_run_dir(spark, "models")
    model_store.append_models(*training.train_site_models(days, RUN_TIME), path)
    configs, trees = model_store.read_models(spark, path)
    if not scoring.validate_model_configs(configs, trees).where(~F.col("ok")).isEmpty():
        raise RuntimeError(f"a trained model can't be used for scoring: {path}")
    scored = scoring.score_site_models(history, configs, trees).select("site", "date", "predicted_catch")
    tested = days.where("is_test").select("site", "date", "aji_per_person")
    return days, tested.join(scored, ["site", "date"], "left")


def train_site_models(spark: SparkSession, root: str) -> DataFrame:
    """Train and store a catch model for each site and predict its newest fifth of days with it."""
    return _trained(spark, root)[1]


def trained_model_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per site the error of a newly trained model on its newest days, beside that of the mean."""
    days, tested = _trained(spark, root)
    return training.test_errors(tested, days)


def explain_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The inputs of each site's next-day forecast, their usual values and how far each moved the forecast."""
    t = _t(spark, root)
    return explain.explain_forecasts(t.daily_history, t.model_configs, t.model_trees, t.sites)


def append_forecast_log(spark: SparkSession, root: str, as_of: str = AS_OF,
                        created_at: str = RUN_TIME) -> DataFrame:
    """Append the day's successful forecasts to a log store (created by the
    first append) and return the given log's rows followed by the appended
    rows read back from the store."""
    t = _t(spark, root)
    forecasts = scoring.forecast_next_day(t.daily_history, t.model_configs, t.model_trees, t.sites, as_of)
    rows = forecast_log.log_rows(forecasts, scoring.model_registry(t.model_configs, t.model_trees), created_at)
    path = new_run_dir(spark, "forecast-log")
    forecast_log.append_to_log(rows, path)
    appended = forecast_log.read_log_store(spark, path)
    return t.forecast_log.select(*forecast_log.LOG_COLUMNS).unionByName(appended)


def _missed_forecasts(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Every forecast that the log misses, made up or with the reason why it can't be."""
    t = _t(spark, root)
    missed = written(catch_up.missed_days(t.forecast_log, t.sites, as_of), "missed-days")
    return written(catch_up.replay_runs(missed, t.daily_history, t.model_configs, t.model_trees, as_of), "missed-forecasts")


def catch_up_forecasts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The forecast log with every missed forecast made up as its own evening's run would have made it.

    The made-up rows (``is_new``) are appended to a log store under the shared folder;
    the logged rows stay as they are.
    """
    made_up = _missed_forecasts(spark, root, as_of).where(F.col("error").isNull())
    path = new_run_dir(spark, "forecast-log")
    forecast_log.append_to_log(made_up, path)
    logged = _t(spark, root).forecast_log.select(*forecast_log.LOG_COLUMNS)
    return (logged.withColumn("is_new", F.lit(False))
            .unionByName(forecast_log.read_log_store(spark, path).withColumn("is_new", F.lit(True))))


def forecasts_still_missed(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The forecasts that the log misses and that can't be made up either, with the reason."""
    return (_missed_forecasts(spark, root, as_of).where(F.col("error").isNotNull())
            .select("site", "prediction_date", "error"))


def daily_run(spark: SparkSession, root: str, as_of: str = AS_OF, created_at: str = RUN_TIME) -> DataFrame:
    """Forecast, latest actuals and accuracy per site; the forecasts are
    appended to a log store under the shared folder."""
    t = _t(spark, root)
    results = daily.daily_run(t.daily_history, t.forecast_log, t.model_configs, t.model_trees, t.sites, as_of)
    shared = written(results, "daily-results")
    daily.log_daily_run(shared, t.model_configs, t.model_trees, new_run_dir(spark, "daily-log"), created_at)
    return tidy(shared, stored=("threshold",))


def daily_digest(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One forecast message per digest list, with a section per requested site."""
    t = _t(spark, root)
    results = daily.daily_run(t.daily_history, t.forecast_log, t.model_configs, t.model_trees, t.sites, as_of)
    return daily.daily_digest(results, daily.digest_requests(t.digest_lists))


# History jobs ------------------------------------------------------------------

def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and store every registered site; returns the stored base columns."""
    t = _t(spark, root)
    path = new_run_dir(spark, "history")
    history_jobs.backfill(spark, t.report_files, t.sites, _feeds(t), path)
    stored = history_store.read_history_store(spark, path)
    return tidy(stored.select("site", "date", "aji_count", "visitors", "water_temp", "weather"))


def backfill_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per registered site, day folders found, loaded and rejected by a full rebuild."""
    t = _t(spark, root)
    return history_jobs.backfill_summary(history_jobs.backfill_parse(t.report_files, t.sites), t.sites)


def repair_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history in line with all landed reports: late days added, changed ones corrected.

    The history is put into a versioned store under the shared folder and repaired there.
    """
    t = _t(spark, root)
    path = new_run_dir(spark, "history")
    versioned_history.replace_months(spark, enrich.conform_history(t.daily_history), path)
    return repair.repair_history(spark, t.report_files, t.sites, _feeds(t), path)


def repair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site, how many report days a repair adds, corrects and leaves, and how many rows it keeps."""
    return repair.repair_summary(repair_history(spark, root))


def incremental_update(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Extend the stored history up to ``target``; the sites that gained rows
    are enriched and written to a fresh store under the shared folder."""
    t = _t(spark, root)
    new = written(history_jobs.new_report_rows(t.daily_history, t.report_files, t.sites, target), "new-days")
    updated = history_jobs.extended_history(t.daily_history, new)
    history_jobs.store_update(spark, updated, _feeds(t), new_run_dir(spark, "history"))
    return updated.select("site", "date", "aji_count", "visitors", "water_temp", "weather", "is_new")


def update_summary(spark: SparkSession, root: str, target: str = TARGET) -> DataFrame:
    """Per registered site, rows added by an incremental update and the stored range after it."""
    t = _t(spark, root)
    updated = history_jobs.incremental_update(t.daily_history, t.report_files, t.sites, target)
    return history_jobs.update_summary(t.daily_history, updated, t.sites)


def stream_history_updates(spark: SparkSession, root: str) -> DataFrame:
    """Replay the arrivals as a stream over the stored history and return the
    final history with ``is_new`` for rows the stream appended."""
    from panelcast.streaming.history_stream import replay_arrivals

    t = _t(spark, root)
    return tidy(replay_arrivals(spark, f"{root.rstrip('/')}/arrivals.parquet", t.daily_history,
                                t.report_files, t.sites, _feeds(t), new_run_dir(spark, "stream")))
