"""Keeping the stored history current as report files arrive.

Object-created notifications are read as a Structured Streaming source. Each
notification naming a registered site's report day ``d`` triggers an update
of that site up to ``d``: days after the site's high-water mark (its greatest
stored date; only ``d`` itself for a site without rows) are parsed from the
file versions landed by the time the notification was received, accepted
days are appended and the mark moves to the newest appended day. A day at or
before the mark is late and changes nothing. A notification delivered again
counts at its own receipt time: it can load a day whose files were incomplete
before, and the history is the same however the stream is cut into batches.
The query's checkpoint makes a restart resume where it stopped.

Within a micro-batch the notifications of a site must take effect in
received order. Rather than looping over them, the batch is solved with joins
and aggregations. Writing ``m0`` for a site's mark at the batch start and
``B_i`` for the newest day in ``(m0, d_i]`` that parses at notification
``i``'s receipt time, the mark after ``i`` is ``max(m0, B_1..B_i)``. A day
``x`` is appended exactly when the first notification that can accept it
(``F_x``) is also the first whose ``B`` reaches ``x`` (``G_x``); it then
takes the values parsed at ``F_x``. Steps are keyed by notification or by ``(site,
day)``; the one window over a site's notifications (a running maximum that
narrows each notification's range of open days) spans one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.enrich import enrich_history
from panelcast.operators.ingest import assemble_days
from panelcast.operators.sites import history_marks
from panelcast.plans.history_jobs import Feeds
from panelcast.schemas import ARRIVALS_SCHEMA, BASE_COLUMNS, HISTORY_COLUMNS
from panelcast.sources.arrivals import parse_arrival_keys
from panelcast.sources.history_store import read_history_store, replace_sites
from panelcast.sources.reports import report_file_rows
from panelcast.session import written

_ORDER = ["received_at", "arrival_id"]


def batch_appends(arrivals: DataFrame, history: DataFrame, report_files: DataFrame,
                  sites: DataFrame) -> DataFrame:
    """The days a batch of notifications appends, in base history columns."""
    keys = parse_arrival_keys(arrivals).where(F.col("error").isNull())
    registered = sites.select("site").distinct()
    named = keys.join(registered, "site", "left_semi").select(*_ORDER, "site", "date").distinct()
    spans = named.groupBy("site").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    marks = history_marks(history.join(spans, "site", "left_semi"))
    arrivals_m = named.join(marks, "site", "left")
    # No notification of the batch can load a day outside this span.
    opened = spans.join(marks, "site", "left").select(
        "site", F.coalesce(F.date_add("mark", 1), "_first").alias("_first"), "_last")
    files = (report_file_rows(report_files).join(opened, "site")
             .where(F.col("date").between(F.col("_first"), F.col("_last"))).drop("_first", "_last"))
    # Parsed once per batch and stored: the states are read by three lookups below.
    states = written(day_states(files), "day-states")

    # Sites without rows: the first notification whose own day parses starts them.
    empty = arrivals_m.where(F.col("mark").isNull()).select("site", "date", *_ORDER)
    empty_ok = _ok_pairs(empty, states)
    starts = (empty_ok.groupBy("site")
              .agg(F.min(F.struct(*_ORDER, "date")).alias("_s"))
              .select("site", F.col("_s.received_at").alias("_start_at"),
                      F.col("_s.arrival_id").alias("_start_id"), F.col("_s.date").alias("_start_day")))
    start_rows = (empty_ok.join(starts, "site")
                  .where((F.col("received_at") == F.col("_start_at")) & (F.col("arrival_id") == F.col("_start_id")))
                  .select(*BASE_COLUMNS))

    # A notification whose own day parses at its receipt leaves the mark at
    # or past that day, so the running maximum of such days over earlier
    # notifications bounds the mark from below; ranges start there instead
    # of at the batch-start mark, which keeps them to the days still open.
    point_ok = _ok_pairs(arrivals_m.select("site", "date", *_ORDER), states).select(
        "site", *_ORDER, F.col("date").alias("_ok_day"))
    earlier = Window.partitionBy("site").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    bounded = (arrivals_m.join(point_ok, ["site", *_ORDER], "left")
               .withColumn("_prev_ok", F.max("_ok_day").over(earlier)))

    # Every site with a mark (stored, or just started) continues with the
    # range rule for the notifications after its start.
    later = (bounded.join(starts, "site", "left")
             .where(F.col("mark").isNotNull()
                    | (F.struct(*_ORDER) > F.struct(F.col("_start_at"), F.col("_start_id"))))
             .select("site", "date", *_ORDER,
                     F.greatest(F.coalesce("mark", "_start_day"), F.col("_prev_ok")).alias("m0")))
    pairs = (later.where(F.col("date") > F.col("m0"))
             .select("site", *_ORDER, F.col("date").alias("target"),
                     F.explode(F.sequence(F.date_add("m0", 1), F.col("date"))).alias("date")))
    ok = _ok_pairs(pairs.select("site", "date", *_ORDER, "target"), states)
    reach = ok.groupBy("site", *_ORDER).agg(F.max("date").alias("reach"))
    first_ok = ok.groupBy("site", "date").agg(F.min(F.struct(*_ORDER)).alias("f"))
    first_reach = (pairs.join(reach, ["site", *_ORDER], "inner").where(F.col("date") <= F.col("reach"))
                   .groupBy("site", "date").agg(F.min(F.struct(*_ORDER)).alias("g")))
    winners = first_ok.join(first_reach, ["site", "date"]).where(F.col("f") == F.col("g"))
    range_rows = (ok.join(winners, ["site", "date"])
                  .where(F.struct(*_ORDER) == F.col("f"))
                  .select(*BASE_COLUMNS))
    return start_rows.unionByName(range_rows)


def day_states(files: DataFrame) -> DataFrame:
    """Every state a report day's files pass through, parsed once.

    Each distinct landing time of a day's files starts a state holding the
    newest head and body landed by then; it lasts until the next landing.
    The window is per ``(site, date)``, so it holds one day's versions only.
    """
    by_time = Window.partitionBy("site", "date").orderBy("landed_at").rangeBetween(Window.unboundedPreceding, 0)

    def newest(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.struct("landed_at", "content"))).over(by_time)

    states = (files.select("site", "date", "landed_at",
                           newest("head")["content"].alias("head_content"),
                           newest("body")["content"].alias("body_content"))
              .dropDuplicates(["site", "date", "landed_at"]))
    parsed = assemble_days(states)
    following = Window.partitionBy("site", "date").orderBy("landed_at")
    return parsed.select("site", "date", *BASE_COLUMNS[2:], "error",
                         F.col("landed_at").alias("valid_from"),
                         F.lead("landed_at").over(following).alias("valid_to"))


def _ok_pairs(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """Pairs (notification, day) whose day parses as of the notification's
    receipt, with the parsed values: an as-of lookup of the day's state."""
    in_force = (F.col("valid_from") <= F.col("received_at")) & (
        F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to")))
    return (pairs.join(states, ["site", "date"], "inner").where(in_force & F.col("error").isNull())
            .drop("valid_from", "valid_to"))


def update_from_batch(spark: SparkSession, batch: DataFrame, report_files: DataFrame,
                      sites: DataFrame, feeds: Feeds, store_path: str) -> None:
    """Apply one micro-batch of notifications to the history store: only the
    sites that gained rows are enriched and rewritten."""
    stored = read_history_store(spark, store_path)
    new = written(batch_appends(batch, stored, report_files, sites), "new-days")
    if new.isEmpty():
        return
    gained = new.select("site").distinct()
    site_rows = stored.join(gained, "site", "left_semi").unionByName(new, allowMissingColumns=True)
    enriched = enrich_history(site_rows.select(*HISTORY_COLUMNS), feeds.weather, feeds.marine, feeds.holidays)
    replace_sites(spark, enriched, store_path)


def stream_updates(spark: SparkSession, arrivals_dir: str, report_files: DataFrame, sites: DataFrame,
                   feeds: Feeds, store_path: str, checkpoint_path: str,
                   file_pattern: str | None = None, max_files_per_trigger: int | None = None):
    """Start the streaming update over notification files landing in
    ``arrivals_dir`` and process what is available; returns the finished
    query. Each micro-batch is applied by :func:`update_from_batch`."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(arrivals_dir).select("arrival_id", "received_at", "payload")

    def apply(batch: DataFrame, _batch_id: int) -> None:
        update_from_batch(spark, batch, report_files, sites, feeds, store_path)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def replay_arrivals(spark: SparkSession, arrivals_path: str, history: DataFrame, report_files: DataFrame,
                    sites: DataFrame, feeds: Feeds, run_dir: str) -> DataFrame:
    """Seed a history store with ``history``, stream the notification file at
    ``arrivals_path`` through it, and return the final history's base columns
    with ``is_new`` for the rows the stream appended."""
    store = f"{run_dir}/history"
    replace_sites(spark, history.select(*HISTORY_COLUMNS), store)
    folder, name = arrivals_path.rsplit("/", 1)
    stream_updates(spark, folder, report_files, sites, feeds, store, f"{run_dir}/checkpoint", file_pattern=name)
    marks = history_marks(history)
    final = read_history_store(spark, store).join(marks, "site", "left")
    appended = (final.where(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
                .select(*BASE_COLUMNS).withColumn("is_new", F.lit(True)))
    return history.select(*BASE_COLUMNS).withColumn("is_new", F.lit(False)).unionByName(appended)
