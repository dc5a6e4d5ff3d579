"""Secret scanning with a ledger of scanned blobs.

A corpus keeps the same content under many ids and versions. Each content is a
blob, named by its SHA-256. The ledger holds one row per blob and version of the
rules, with what was found. A scan reads only blobs that the ledger lacks for the
rules in force, and one join brings the findings back to every row that holds the
blob.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import small_or_shuffled, stored
from panelcast.sources.tables import read_table

RULES_VERSION = 1
KINDS = ("assign", "access", "hex")
MASK = "[REDACTED]"
_SPANS = "array<struct<kind:string,start:int,end:int>>"
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
# A run is taken whole or not at all, so its least length can stand in the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, in code points, by start and then by kind.

    ``assign``: a value of eight or more characters given to a password, token or
    key; ``access``: an access key id; ``hex``: a run of 32 or more hex digits.
    """
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _spans_of(text: Column) -> Column:
    @F.pandas_udf(_SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text)]
                          for text in texts], dtype=object)

    return spans(text)


def blob_of(text_col: str) -> Column:
    """The content address of a text; a null text is the empty blob."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scan the blobs that ``ledger`` lacks for the rules in force; returns their new ledger rows.

    A ledger row has ``blob``, ``rules_version`` and ``spans``. Append the result
    to the ledger and pass both on next time. One row per blob is scanned,
    however many rows hold it. The result is stored in the shared folder.
    """
    versions = docs.select(F.col(id_col).alias("path"), F.col(text_col).alias("content"),
                           blob_of(text_col).alias("blob"))
    # Most blobs have one row, so only the repeated ones are joined to choose theirs.
    repeated = (versions.groupBy("blob").agg(F.min("path").alias("first"), F.count("*").alias("rows"))
                .where("rows > 1").select("blob", "first"))
    rows = (versions.join(small_or_shuffled(stored(repeated, "repeated-blobs"), 160).withColumn("again", F.lit(True)),
                          "blob", "left")
            .where(F.col("again").isNull() | F.col("path").eqNullSafe(F.col("first"))))
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob")
        rows = rows.join(small_or_shuffled(seen, 128), "blob", "left_anti")
    scanned = (rows.select("blob", F.lit(RULES_VERSION).alias("rules_version"),
                           _spans_of(F.col("content")).alias("spans"))
               .dropDuplicates(["blob"]))
    return stored(scanned, "ledger")


def findings(ledger: DataFrame) -> DataFrame:
    """The blobs with secrets under the rules in force, ready to join: ``blob`` and ``spans``."""
    hits = ledger.where((F.col("rules_version") == RULES_VERSION) & (F.size("spans") > 0))
    return small_or_shuffled(hits.select("blob", "spans").dropDuplicates(["blob"]), 400)


def spans_by_row(docs: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and the spans of its blob (an empty array if it holds no secret)."""
    return (docs.select(id_col, blob_of(text_col).alias("blob")).join(findings(ledger), "blob", "left")
            .select(id_col, F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")))


def redact(docs: DataFrame, ledger: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mask."""
    hits = findings(ledger).select(F.struct("blob", "spans").alias("_hit"))
    text = F.col(text_col)

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, F.lit(MASK))).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(F.col("_hit.spans"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return (docs.join(hits, blob_of(text_col) == F.col("_hit.blob"), "left")
            .select(*[F.when(F.col("_hit").isNull(), text).otherwise(masked).alias(c) if c == text_col
                      else F.col(f"`{c}`") for c in docs.columns]))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans as text and their digest."""
    docs = read_table(spark, root, "documents")
    found = spans_by_row(docs, scan_unseen(docs))
    count = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
             for kind in KINDS]
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (found.select("doc_id", *count, text.alias("spans"))
            .select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("spans", 256).alias("base_sha256"), "spans"))
