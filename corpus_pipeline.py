"""Corpus preparation in stages: documents in, packed training sequences out.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame. ``run``
writes every stage's result to the shared folder and reads it back, so that each
stage starts from files that survive a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import jaccard, language, packing, secrets
from panelcast.llm.common import small_or_shuffled, stored
from panelcast.sources.tables import read_table

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language can't be told.

    Learns from the labels of ``docs`` itself. Without any label nothing can be
    told apart, and every document stays.
    """
    model = language.fit(docs)
    if model is None:
        return docs
    found = language.identify(spark, model, F.col("text"))
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents keep the one with the smallest id."""
    groups = jaccard.similar_groups(docs)
    others = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "similar-documents")
    return docs.join(small_or_shuffled(others, 48), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret in the texts; the documents stay."""
    clean = secrets.redact(docs, secrets.scan_unseen(docs))
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into fixed-length sequences; one row per piece."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
