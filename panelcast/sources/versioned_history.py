"""A stored history that is changed in versions.

Rows lie in parts, one for each site bucket and month. A change writes the parts that
it touches into new folders and then a manifest: where the current rows of every part
are, and which sites and dates they hold. The manifest's success marker is written
last and makes the new version current in one step. Until then readers see the old
version, and what an interrupted change left behind is never read.

    {path}/rows/version=N/site_bucket=B/month=YYYY-MM/...
    {path}/manifest/version=N/...

One writer at a time is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import HISTORY_SCHEMA
from panelcast.sources.history_store import BUCKET_COLUMN, site_bucket, store_exists

COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
PART = [BUCKET_COLUMN, "month"]
MANIFEST_SCHEMA = (f"site string, {BUCKET_COLUMN} int, month string, part_version long, first_date date, "
                   "last_date date, n_rows long")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The version numbers that have a folder under ``path``."""
    if not store_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in files]
    return [int(n.partition("=")[2]) for n in names if n.startswith("version=")]


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest version that was written to its end; None for an empty store."""
    done = (v for v in sorted(_versions(spark, f"{path}/manifest"), reverse=True)
            if store_exists(spark, f"{path}/manifest/version={v}/_SUCCESS"))
    return next(done, None)


def read_manifest(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One row per site and month of a version, the current one by default."""
    version = current_version(spark, path) if version is None else version
    if version is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest/version={version}")


def stored_marks(spark: SparkSession, path: str) -> DataFrame:
    """Each site's last stored date (``mark``), taken from the manifest without reading a row."""
    return read_manifest(spark, path).groupBy("site").agg(F.max("last_date").alias("mark"))


def _read_parts(spark: SparkSession, path: str, manifest: DataFrame) -> DataFrame:
    """The rows of the parts in ``manifest``, with the columns that name the part.

    The parts are few, whatever the number of sites, so Spark can use them to skip
    the folders of all others.
    """
    if not store_exists(spark, f"{path}/rows"):
        return spark.createDataFrame([], HISTORY_SCHEMA).withColumns(_part())
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in HISTORY_SCHEMA)}, version long, {BUCKET_COLUMN} int, month string"
    parts = manifest.select(*PART, F.col("part_version").alias("version")).distinct()
    rows = spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(f"{path}/rows")
    return rows.join(F.broadcast(parts), [*PART, "version"], "left_semi").select(*COLUMNS, *PART)


def _part() -> dict[str, Column]:
    return {BUCKET_COLUMN: site_bucket(F.col("site")), "month": F.date_format("date", "yyyy-MM")}


def read_history(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The stored rows of a version, the current one by default; none for an empty store."""
    return _read_parts(spark, path, read_manifest(spark, path, version)).select(*COLUMNS)


def replace_months(spark: SparkSession, rows: DataFrame, path: str) -> int | None:
    """Store ``rows`` in place of all stored rows of the same site and month, as a new version.

    Only the parts that hold such a month are written; other sites' rows in them are
    carried over. Returns the new version, or the current one if ``rows`` is empty.
    ``rows`` is used more than once and should be cheap to read, such as a checkpoint.
    """
    old = current_version(spark, path)
    if rows.isEmpty():
        return old
    version = max([0, *_versions(spark, f"{path}/rows"), *_versions(spark, f"{path}/manifest")]) + 1
    manifest = read_manifest(spark, path, old) if old is not None else spark.createDataFrame([], MANIFEST_SCHEMA)
    new = rows.select(*COLUMNS).withColumns(_part())
    months = new.select("site", *PART).distinct()
    touched = manifest.join(F.broadcast(months.select(*PART).distinct()), PART, "left_semi")
    kept = _read_parts(spark, path, touched).join(months, ["site", *PART], "left_anti")
    folder = f"{path}/rows/version={version}"
    new.unionByName(kept).repartition(*PART).write.partitionBy(*PART).parquet(folder)
    schema = f"site string, date date, {BUCKET_COLUMN} int, month string"
    written = (spark.read.schema(schema).parquet(folder).groupBy("site", *PART)
               .agg(F.lit(version).cast("long").alias("part_version"), F.min("date").alias("first_date"),
                    F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")))
    same = manifest.join(F.broadcast(months.select(*PART).distinct()), PART, "left_anti")
    same.unionByName(written).coalesce(8).write.parquet(f"{path}/manifest/version={version}")
    return version
