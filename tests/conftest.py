"""Shared fixtures: one local Spark session, the test table folders, and a
comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from panelcast.sources.tables import TABLES


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("panelcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(sql: str, folder: str, columns: list[str]) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES + ("lineitem",):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df, sql: str, folder: str):
    got = spark_rows(df)
    want = duck_rows(sql, folder, [f'"{c}"' for c in df.columns])
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}")
