"""Raw report files: versions, day folders and per-file CSV rows.

Reports land as objects ``data/{site}/{YYYY-MM-DD}/head.csv`` (the day's
conditions) and ``.../body.csv`` (one row per species). The same path can land
many times; the version in force at a time is the newest one landed by then.
Files are read either from a table of landed versions (``path``,
``landed_at``, ``size_bytes``, ``content``) or straight from a folder tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import text

#: A valid report day folder name.
DAY_FOLDER_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
#: A head or body report file inside a day folder.
REPORT_PATH_PATTERN = r"^data/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/(head|body)\.csv$"


def read_report_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree of landed report objects into the landed-files
    shape. Paths are made relative to ``root``; the file modification time
    stands for the landing time."""
    prefix = root.rstrip("/") + "/"
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(prefix, wholetext=True).select("value", "_metadata.file_path", "_metadata.file_modification_time",
                                  "_metadata.file_size"))
    rel = F.regexp_replace(F.col("file_path"), r"^(file:)?/*", "/")
    base = F.regexp_replace(F.lit(prefix), r"^(file:)?/*", "/")
    return files.select(
        F.substring(rel, F.length(base) + 1, 1 << 30).alias("path"),
        F.col("file_modification_time").alias("landed_at"),
        F.col("file_size").alias("size_bytes"),
        F.col("value").alias("content"))


def current_report_versions(report_files: DataFrame, at: str | None = None) -> DataFrame:
    """For each path, the version in force at ``at`` (every version when None):
    the newest landed by then, with the number of distinct landing times."""
    files = report_files
    if at is not None:
        files = files.where(F.col("landed_at") <= F.lit(at).cast("timestamp"))
    newest = F.max(F.struct("landed_at", "size_bytes", "content")).alias("_v")
    return (files.groupBy("path")
            .agg(newest, F.countDistinct("landed_at").alias("n_versions"))
            .select("path", "_v.landed_at", "_v.size_bytes", "_v.content", "n_versions"))


def report_path_parts(path: Column) -> dict[str, Column]:
    """Site, day and kind of a head or body report path (NULL when the path is
    not one, or the day is no real date)."""
    ok = path.rlike(REPORT_PATH_PATTERN)
    day = F.try_to_date(F.regexp_extract(path, REPORT_PATH_PATTERN, 2), "yyyy-MM-dd")
    return {
        "site": F.when(ok & day.isNotNull(), F.regexp_extract(path, REPORT_PATH_PATTERN, 1)),
        "date": F.when(ok, day),
        "kind": F.when(ok & day.isNotNull(), F.regexp_extract(path, REPORT_PATH_PATTERN, 3)),
    }


def report_file_rows(report_files: DataFrame, at: str | None = None) -> DataFrame:
    """Head and body file versions with the site segment, day and kind of
    their path (versions landed after ``at`` dropped)."""
    files = report_files
    if at is not None:
        files = files.where(F.col("landed_at") <= F.lit(at).cast("timestamp"))
    parts = report_path_parts(F.col("path"))
    return (files.select(parts["site"].alias("site"), parts["date"].alias("date"),
                         parts["kind"].alias("kind"), "landed_at", "content")
            .where(F.col("site").isNotNull()))


def newest_per_day(rows: DataFrame, keys: tuple[str, ...] = ("site", "date")) -> DataFrame:
    """Per day, the content of the newest head and body version (NULL when
    that file is missing). A partial aggregation runs before the shuffle, so
    a path re-landed many times costs one row per map task."""

    def newest(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.struct("landed_at", "content"))).alias(kind)

    return (rows.groupBy(*keys).agg(newest("head"), newest("body"))
            .select(*keys, F.col("head.content").alias("head_content"),
                    F.col("body.content").alias("body_content")))


def day_files(report_files: DataFrame, at: str | None = None) -> DataFrame:
    """One row per ``(site, date)`` having a head or body file: the content of
    the version in force of each (NULL when that file is missing)."""
    return newest_per_day(report_file_rows(report_files, at))


def pinned(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    The value is produced by a one-element generator, so the optimizer cannot
    copy its expression into later filters or projections (it would otherwise
    substitute it into every reference, re-running costly text parsing).
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def with_parsed_rows(df: DataFrame, content: str, out: str) -> DataFrame:
    """Add column ``out``: the data rows of the CSV text in ``content`` as
    ``array<struct<row_no, cells>>``.

    ``cells`` maps each header name (first column of a repeated name) to the
    cell text as written; missing-value tokens and empty cells are NULL and
    short rows are padded with NULLs. A header-only file gives one row
    ``(0, {})``; an empty file one row ``(0, NULL)``; a missing file NULL.

    The file is split into records and cells once, in its own projection;
    the header lookups and per-row maps then read that column, so the text
    is never rescanned per row, per cell or per filter.
    """
    c, h, k = f"_{out}_cells", f"_{out}_header", f"_{out}_keep"
    src = F.col(content)
    df = pinned(df, c, F.when(src.isNotNull(), F.transform(text.records(src), text.cells)))
    df = df.withColumn(h, F.try_element_at(F.col(c), F.lit(1)))
    df = df.withColumn(k, F.filter(
        F.sequence(F.lit(1), F.greatest(F.coalesce(F.size(F.col(h)), F.lit(1)), F.lit(1))),
        lambda i: F.array_position(F.col(h), F.try_element_at(F.col(h), i)) == i))
    names = F.transform(F.col(k), lambda i: F.coalesce(F.try_element_at(F.col(h), i), F.lit("")))
    n = F.size(F.col(c))
    data = F.slice(F.col(c), 2, F.greatest(n - 1, F.lit(1)))

    def row(values: Column, idx: Column) -> Column:
        cells = F.map_from_arrays(names, F.transform(
            F.col(k), lambda i: text.null_if_missing(F.try_element_at(values, i))))
        return F.struct((idx + 1).cast("int").alias("row_no"), cells.alias("cells"))

    empty_map = F.create_map().cast("map<string,string>")
    header_only = F.array(F.struct(F.lit(0).alias("row_no"), empty_map.alias("cells")))
    empty = F.array(F.struct(F.lit(0).alias("row_no"), F.lit(None).cast("map<string,string>").alias("cells")))
    rows = (F.when(src.isNull(), F.lit(None))
            .when(n == 0, empty)
            .when(n == 1, header_only)
            .otherwise(F.transform(data, row)))
    return pinned(df, out, rows).drop(c, h, k)


def read_daily_reports(report_files: DataFrame, at: str | None = None) -> DataFrame:
    """Every current head and body file as rows of header-to-cell maps, each
    file read by its own header."""
    days = day_files(report_files, at)
    heads = days.where(F.col("head_content").isNotNull()).select(
        "site", "date", F.lit("head").alias("kind"), F.col("head_content").alias("content"))
    bodies = days.where(F.col("body_content").isNotNull()).select(
        "site", "date", F.lit("body").alias("kind"), F.col("body_content").alias("content"))
    files = with_parsed_rows(heads.unionByName(bodies), "content", "rows")
    return (files.select("site", "date", "kind", F.inline(F.col("rows")))
            .select("site", "date", "kind", "row_no", "cells"))


def discover_day_folders(report_files: DataFrame) -> DataFrame:
    """Each site's day folders found in landed paths, as a full rebuild lists
    them: the folder must be named ``YYYY-MM-DD`` (impossible dates included)
    and hold at least one file."""
    seg = F.split(F.col("path"), "/")
    valid = ((F.size(seg) >= 4) & (F.try_element_at(seg, F.lit(1)) == "data")
             & F.try_element_at(seg, F.lit(3)).rlike(DAY_FOLDER_PATTERN))
    return (report_files.where(valid)
            .select(F.try_element_at(seg, F.lit(2)).alias("site"),
                    F.try_element_at(seg, F.lit(3)).alias("folder"), "path", "landed_at")
            .groupBy("site", "folder")
            .agg(F.countDistinct("path").alias("n_files"), F.max("landed_at").alias("last_landed")))


# Reference SQL (DuckDB) for file versions and day folders.

CURRENT_REPORT_VERSIONS_SQL = """
SELECT path, MAX(landed_at) AS landed_at, arg_max(size_bytes, landed_at) AS size_bytes,
       arg_max(content, landed_at) AS content, COUNT(DISTINCT landed_at) AS n_versions
FROM report_files GROUP BY path
"""

DISCOVER_DAY_FOLDERS_SQL = """
WITH s AS (SELECT string_split(path, '/') AS seg, path, landed_at FROM report_files)
SELECT seg[2] AS site, seg[3] AS folder, COUNT(DISTINCT path) AS n_files, MAX(landed_at) AS last_landed
FROM s WHERE len(seg) >= 4 AND seg[1] = 'data' AND regexp_full_match(seg[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
GROUP BY 1, 2
"""
