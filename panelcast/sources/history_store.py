"""The stored daily history: a Parquet table bucketed by a hash of the site.

Rewriting one file per site does not scale to many sites, so rows are
partitioned into a fixed number of site buckets. Replacing some sites
rewrites only the buckets holding them (dynamic partition overwrite); rows of
other sites in those buckets are carried over unchanged. The new bucket
contents are written elsewhere before the overwrite, so the write never reads the
files it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import HISTORY_SCHEMA
from panelcast.session import written

BUCKET_COLUMN = "site_bucket"
DEFAULT_BUCKETS = 64


def site_bucket(site, buckets: int = DEFAULT_BUCKETS):
    """Bucket number of a site key."""
    return F.pmod(F.xxhash64(site), F.lit(buckets)).cast("int")


def store_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_history_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored history; a store that does not exist yet reads as empty
    (any other read error is raised, not taken for an empty history)."""
    columns = [f.name for f in HISTORY_SCHEMA.fields]
    if not store_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.parquet(path).select(*columns)


def replace_sites(spark: SparkSession, rows: DataFrame, path: str,
                  buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the stored rows of every site present in ``rows`` and leave all
    other sites untouched."""
    columns = [f.name for f in HISTORY_SCHEMA.fields]
    new = rows.select(*columns).withColumn(BUCKET_COLUMN, site_bucket(F.col("site"), buckets))
    if store_exists(spark, path):
        touched = new.select("site", BUCKET_COLUMN).distinct()
        existing = spark.read.parquet(path)
        kept = (existing.join(touched.select(BUCKET_COLUMN).distinct(), BUCKET_COLUMN, "left_semi")
                .join(touched.select("site"), "site", "left_anti")
                .select(*columns, BUCKET_COLUMN))
        new = new.unionByName(kept)
    # Spread by (bucket, site): a large bucket is written by many tasks, and
    # each file still holds whole sites.
    staged = written(new.repartition(BUCKET_COLUMN, "site"), "staged-history")
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN).parquet(path))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a history exported as CSV (one header line, ISO dates) with the
    stored schema; columns absent from the file are added as NULLs. A path
    that does not exist reads as an empty history."""
    columns = [f.name for f in HISTORY_SCHEMA.fields]
    if not store_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    raw = (spark.read.option("header", "true").option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    types = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}
    present = set(raw.columns)
    return raw.select(*[(F.col(c).cast(types[c]) if c in present else F.lit(None).cast(types[c])).alias(c)
                        for c in columns])


def export_history_csv(history: DataFrame, path: str) -> None:
    """Write a history as CSV files with a header, replacing the folder; rows
    are sorted by site and date within each file and texts keep their spaces."""
    columns = [f.name for f in HISTORY_SCHEMA.fields if f.name in history.columns]
    (history.select(*columns).repartition("site").sortWithinPartitions("site", "date")
     .write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
