"""Results do not depend on row order or on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from panelcast.operators import evaluate, ingest
from panelcast.operators.features import family


@pytest.mark.parametrize("parts", [1, 7])
def test_parsing_and_accuracy_ignore_partitioning(spark, data_root, parts):
    root = f"{data_root}/odd"
    files = spark.read.parquet(f"{root}/report_files.parquet")
    shuffled = files.orderBy(F.rand(7)).repartition(parts)
    assert spark_rows(ingest.parse_daily_reports(files)) == spark_rows(ingest.parse_daily_reports(shuffled))
    log = spark.read.parquet(f"{root}/forecast_log.parquet")
    hist = spark.read.parquet(f"{root}/daily_history.parquet")
    sites = spark.read.parquet(f"{root}/sites.parquet")
    assert spark_rows(evaluate.go_accuracy(log, hist, sites)) == spark_rows(
        evaluate.go_accuracy(log.repartition(parts), hist.orderBy(F.rand(3)).repartition(parts), sites))
    assert spark_rows(family(hist, "rolling_means")) == spark_rows(
        family(hist.orderBy(F.rand(5)).repartition(parts), "rolling_means"))
