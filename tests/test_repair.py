"""Repairs of a versioned store, and what readers see while one is under way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.plans.history_jobs import Feeds
from panelcast.plans.repair import repair_history, repair_summary
from panelcast.schemas import HISTORY_SCHEMA
from panelcast.session import new_run_dir
from panelcast.sources import versioned_history as store

D = dt.date


def rows(spark, *days):
    """History rows from (site, date, aji_count, visitors, wind); other columns are null."""
    return spark.createDataFrame([(s, d, a, v, None, None, w, *[None] * 9) for s, d, a, v, w in days], HISTORY_SCHEMA)


def reports(spark, *days):
    """Landed files from (site, date text, aji_count, visitors)."""
    at, files = dt.datetime(2026, 6, 1), []
    for site, day, aji, visitors in days:
        files += [(f"data/{site}/{day}/head.csv", at, 1, f"来場者数\n{visitors}\n"),
                  (f"data/{site}/{day}/body.csv", at, 1, f"魚,合計\nアジ,{aji}\n")]
    return spark.createDataFrame(files, "path string, landed_at timestamp, size_bytes long, content string")


def files_of(spark, path, version):
    return [r.f for r in spark.read.parquet(f"{path}/rows/version={version}").select(F.input_file_name().alias("f")).distinct().collect()]


def test_repair_adds_corrects_and_keeps(spark):
    path = new_run_dir(spark, "history")
    old = [("a", D(2026, 1, 1), 5, 10, 3.0), ("a", D(2026, 1, 2), 5, 10, 4.0), ("a", D(2026, 2, 1), 1, 1, None),
           ("a", D(2026, 2, 1), 1, 1, None), ("a", D(2026, 3, 1), 7, 7, 1.0), ("b", D(2026, 1, 1), 2, 2, 1.0),
           ("c", D(2026, 1, 1), 9, 9, None)]
    store.replace_months(spark, rows(spark, *old), path)
    landed = reports(spark, ("a", "2026-01-01", 5, 10), ("a", "2026-01-02", 6, 10), ("a", "2025-12-31", 3, 3),
                     ("b", "2026-01-01", 2, 2), ("stranger", "2026-01-01", 1, 1))
    # A rejected day (no body) and an unregistered site change nothing.
    landed = landed.where("path not like '%b/2026-01-01/body%'")
    sites = spark.createDataFrame([("a",), ("b",), ("c",)], "site string")
    wind = spark.createDataFrame([("a", D(2025, 12, 31), 8.0), ("a", D(2026, 2, 1), 9.0), ("c", D(2026, 1, 1), 9.0)],
                                 "site string, date date, wind_speed_max double").withColumns(
        {c: F.lit(None).cast("double") for c in ("wind_direction", "precipitation", "pressure_msl")})
    repaired = repair_history(spark, landed, sites, Feeds(weather=wind), path)
    assert sorted((r.site, r.date, r.aji_count, r.change) for r in repaired.collect()) == [
        ("a", D(2025, 12, 31), 3, "added"), ("a", D(2026, 1, 1), 5, "same"), ("a", D(2026, 1, 2), 6, "corrected"),
        ("a", D(2026, 2, 1), 1, "kept"), ("a", D(2026, 2, 1), 1, "kept"), ("a", D(2026, 3, 1), 7, "kept"),
        ("b", D(2026, 1, 1), 2, "kept"), ("c", D(2026, 1, 1), 9, "kept")]
    summary = {r.site: tuple(r)[1:] for r in repair_summary(repaired).collect()}
    assert summary == {"a": (1, 1, 1, 3), "b": (0, 0, 0, 1), "c": (0, 0, 0, 1)}
    # Stored enrichment stays, gaps of the changed site are filled, other sites are as they were.
    stored = sorted((r.site, r.date, r.aji_count, r.wind_speed_max) for r in store.read_history(spark, path).collect() if r.site != "c")
    assert stored == [("a", D(2025, 12, 31), 3, 8.0), ("a", D(2026, 1, 1), 5, 3.0), ("a", D(2026, 1, 2), 6, 4.0),
                      ("a", D(2026, 2, 1), 1, 9.0), ("a", D(2026, 2, 1), 1, 9.0), ("a", D(2026, 3, 1), 7, 1.0),
                      ("b", D(2026, 1, 1), 2, 1.0)]
    assert store.read_history(spark, path).where("site = 'c' and wind_speed_max is null").count() == 1

    version = store.current_version(spark, path)
    again = repair_history(spark, landed, sites, Feeds(weather=wind), path)
    assert {r.change for r in again.collect()} == {"same", "kept"} and again.count() == repaired.count()
    assert store.current_version(spark, path) == version


def test_only_touched_months_are_written_and_marks_come_from_the_manifest(spark):
    path = new_run_dir(spark, "history")
    assert store.read_history(spark, path).count() == 0 and store.stored_marks(spark, path).count() == 0
    store.replace_months(spark, rows(spark, *[(s, D(2026, m, 1), m, 1, None) for s in ("a", "b") for m in (1, 2, 3)]), path)
    store.replace_months(spark, rows(spark, ("a", D(2026, 2, 5), 20, 1, None)), path)
    assert all("month=2026-02" in f for f in files_of(spark, path, 2))
    found = sorted((r.site, r.date, r.aji_count) for r in store.read_history(spark, path).collect())
    assert found == [("a", D(2026, 1, 1), 1), ("a", D(2026, 2, 5), 20), ("a", D(2026, 3, 1), 3),
                     ("b", D(2026, 1, 1), 1), ("b", D(2026, 2, 1), 2), ("b", D(2026, 3, 1), 3)]
    assert store.read_history(spark, path, 1).where("aji_count = 20").count() == 0
    marks = store.stored_marks(spark, path)
    assert dict(map(tuple, marks.collect())) == {"a": D(2026, 3, 1), "b": D(2026, 3, 1)}
    assert "/rows/" not in marks._jdf.queryExecution().toString()


def test_an_interrupted_change_leaves_the_old_version(spark):
    path = new_run_dir(spark, "history")
    store.replace_months(spark, rows(spark, ("a", D(2026, 1, 1), 1, 1, None)), path)
    changed = rows(spark, ("a", D(2026, 1, 1), 2, 1, None))
    # What a change leaves that ends after its rows and within its manifest.
    changed.withColumns(store._part()).write.partitionBy(*store.PART).parquet(f"{path}/rows/version=2")
    manifest = store.read_manifest(spark, path).withColumn("part_version", F.lit(2).cast("long"))
    manifest.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/manifest/version=2")
    assert [r.aji_count for r in store.read_history(spark, path).collect()] == [1]
    assert store.replace_months(spark, changed, path) == 3
    assert [r.aji_count for r in store.read_history(spark, path).collect()] == [2]
