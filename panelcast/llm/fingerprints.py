"""Document fingerprints from content words that follow common words.

Running text is full of common words such as "the" or "von", while menus and lists
have few. A spot signature is a common word and the chain of the next content words.
A document's fingerprint is the set of its signatures, so it follows the prose and
ignores punctuation, case and layout. Sets whose sizes differ too much can't be
alike, so they are never intersected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import small_or_shuffled, stored
from panelcast.llm.stopwords import COMMON_WORDS
from panelcast.sources.tables import read_table

#: Content words in a signature.
CHAIN = 3
#: One in so many chains that follow no common word counts as well.
OTHER_ANCHORS = 4
#: Documents that are put in order together.
ORDERED_TOGETHER = 1024


def with_signatures(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``, the sorted distinct signatures of ``text_col`` as an array of longs.

    Texts such as lists have few common words, so a share of the other words start
    signatures too, picked by hash. A text too short for any has the hash of its
    words as its only one, or that of the text itself if it has no words. A null text
    counts as empty.
    """
    common = sorted(COMMON_WORDS)
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in df.columns if c != name]
    plain = [F.col(f"`{c}`") for c in kept]
    words = df.select(*plain, F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "").alias("_words"))
    # Content words, each with the word before it.
    content = words.select(*plain, "_words", F.filter(
        F.transform("_words", lambda w, i: F.struct(w.alias("w"), F.get("_words", i - 1).alias("before"))),
        lambda x: ~x["w"].isin(common)).alias("_content"))
    chain = lambda i: [F.get("_content", i + j)["w"] for j in range(CHAIN)]
    chains = F.transform("_content", lambda x, i: F.when(i + CHAIN <= F.size("_content"), F.struct(
        x["before"].isin(common).alias("spot"), F.xxhash64(x["before"], *chain(i)).alias("hash"))))
    picked = F.filter(F.array_compact(chains), lambda c: c["spot"] | (c["hash"] % OTHER_ANCHORS == 0))
    signed = content.select(*plain, "_words", F.array_sort(F.array_distinct(F.transform(picked, lambda c: c["hash"])))
                            .alias("_signatures"))
    alone = F.when(F.size("_words") > 0, F.xxhash64(F.array_join("_words", " "))).otherwise(F.xxhash64(text))
    return signed.select(*plain, F.when(F.size("_signatures") > 0, F.col("_signatures"))
                         .otherwise(F.array(alone)).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, which are never empty."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: the SHA-256 of its members."""
    return F.sha2(F.array_join(signatures, " "), 256)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_col`` and ``next_text``, the text of the next larger id; the first follows the last.

    Ids are whole numbers and not null. They are cut into ranges of about
    ``ORDERED_TOGETHER`` documents that are ordered apart from each other; the
    first document of each range is also sent to the range before.
    """
    ids = docs.select(F.col(id_col).alias("id"))
    low, high, n = ids.agg(F.min("id"), F.max("id"), F.count("id")).first()
    if not n:
        return docs.select(id_col, text_col, F.lit(None).cast("string").alias("next_text"))
    width = max(ORDERED_TOGETHER, -(-(high - low + 1) * ORDERED_TOGETHER // n))
    span = F.floor((F.col("id") - F.lit(low)) / F.lit(width))
    # One row per range, few enough to be put in order by one task.
    order = Window.orderBy("span")
    heads = (ids.groupBy(span.alias("span")).agg(F.min("id").alias("head"))
             .select("head", F.coalesce(F.lag("span").over(order), F.max("span").over(
                 order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("span_before")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    placed = (rows.join(small_or_shuffled(stored(heads, "range-heads"), 64), F.col("id") == F.col("head"), "left")
              .select("id", "text", F.explode(F.array_compact(F.array(
                  F.struct(span.alias("span"), F.lit(False).alias("guest")),
                  F.when(F.col("head").isNotNull(), F.struct(F.col("span_before").alias("span"),
                                                             F.lit(True).alias("guest")))))).alias("place"))
              .select("id", "text", "place.*"))
    after = F.lead("text").over(Window.partitionBy("span").orderBy("guest", "id"))
    return (placed.withColumn("next_text", after).where(~F.col("guest"))
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "next_text"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends like the next document begins.

    ``near_edited`` and ``near_next`` compare the document with its edited copy and
    with the next document.
    """
    rows = with_next_text(read_table(spark, root, "documents"))
    text, after = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    n = F.length(text)
    cut = F.floor(n / 4).cast("int")
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), text.alias("text"), after.alias("next_text"),
                       F.concat(F.substring(text, F.lit(1), n - cut), F.substring(after, F.lit(1), cut)).alias("edited"))
    for column, name in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        rows = with_signatures(rows, column, name)
    own, changed, following = F.col("own"), F.col("changed"), F.col("following")
    result = F.struct(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(own).alias("fingerprint"),
        fingerprint(changed).alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
        likeness(own, following).alias("near_next"))
    # A generator keeps a caller's filter on the result above these expressions.
    # Pushed below them, it would repeat each one many times over.
    return rows.select(F.inline(F.array(result)))
