"""Packing tokenized documents into fixed-length training sequences, by concatenating and cutting.

All documents form one long stream of tokens, in the order of the partitions they
were tokenized in. A first pass tokenizes and records where each document starts
within its partition. The totals of the partitions, summed up, give each partition
its place in the stream. A second pass cuts the stream into windows. Only the last
sequence can be short, and no row ever needs its neighbours.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.bpe import Bounded, chunks, default_tokenizer, read_tokenizer
from panelcast.llm.common import small_or_shuffled, stored
from panelcast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
_ROWS_TOGETHER = 500

#: A full stop or comma between a word and white space. The tokenizer splits there anyway.
_STOP = re.compile(r"([.,])(?<=[a-zA-Zà-öø-ÿ][.,])(?=[ \n])")


def _words(text: str | None) -> list[str]:
    """Chunks of a text with most signs apart from their words, so that fewer of them differ."""
    return chunks(_STOP.sub(r" \1", text or ""))


def _all_letters(word: str) -> bool:
    """Whether a word has only letters, also once it is composed and in lower case.

    Some letters then become a letter and a mark, which joins the signs that follow.
    """
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class _ChunkIds(Bounded):
    """Ids of a chunk of text as little-endian unsigned 32-bit numbers, kept for repeated chunks."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__(self._encode)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        suffix = spec["model"].get("end_of_word_suffix")
        vocab = self.tokenizer.get_vocab()
        # Whether a token ends a word, by id.
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, chunk: str) -> bytes:
        word = chunk.rstrip(punctuation)
        if len(word) < len(chunk) and _all_letters(word):
            return self[word] + self[chunk[len(word):]]
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the new words of chunked texts in one call, which is much faster than one by one."""
        if len(self) >= self.entries:
            self.clear()
        words = {chunk.rstrip(punctuation) for chunk in set().union(*texts) - self.keys()} - self.keys()
        words = [word for word in words if _all_letters(word)]
        if not words:
            return
        found, = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        cuts = [0, *(np.flatnonzero(self.ends[ids]) + 1).tolist()]
        # Should the tokenizer know a letter as a sign, each word is encoded when it is needed.
        if len(cuts) == len(words) + 1:
            self.update((word, ids[a:b].tobytes()) for word, a, b in zip(words, cuts, cuts[1:]))


@lru_cache(maxsize=2)
def _chunk_ids(tokenizer_json: str) -> _ChunkIds:
    return _ChunkIds(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, followed by ``end_id``.

    Returns ``id_col``, ``part`` (the partition that read the row), ``part_start``
    (tokens before the row in that partition), ``doc_tokens`` and ``ids`` (binary,
    little-endian unsigned 32-bit). The tokenizer must drop white space, as
    vocabularies with word ends do. A null text counts as empty.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    key_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _chunk_ids(shipped.value)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            # Ids leave in small batches, which bounds what the worker and its executor hold of them.
            for at in range(0, len(batch), _ROWS_TOGETHER):
                rows = batch.iloc[at:at + _ROWS_TOGETHER]
                texts = [_words(text) for text in rows["text"]]
                known.learn(texts)
                ids = [b"".join(map(known.__getitem__, text)) + end for text in texts]
                sizes = np.array([len(x) // 4 for x in ids], "int64")
                ends = start + np.cumsum(sizes)
                yield pd.DataFrame({"id": rows["id"], "part": part, "part_start": ends - sizes,
                                    "doc_tokens": sizes, "ids": ids})
                start = int(ends[-1])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(
        encode, f"id {key_type}, part int, part_start long, doc_tokens long, ids binary"
    ).withColumnRenamed("id", id_col)


def pack(tokenized: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """Cut the stream of all tokenized documents into sequences; one row per piece of a document.

    ``tokenized`` has the columns that ``tokenize`` returns and must be stored,
    because it is read twice. Returns ``id_col``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (binary), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).
    Repeated rows are packed as often as they occur; no rows give no pieces.
    """
    # One row per partition: few enough for one task at any size of the corpus.
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(totals.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0))
                                  .alias("part_offset")), "partition-offsets")
    n = sequence_tokens
    cut = F.expr(f"""
        transform(sequence(at div {n}, (at + doc_tokens - 1) div {n}), s -> named_struct(
            'sequence_id', s,
            'start', greatest(s * {n} - at, 0L),
            'end', least((s + 1) * {n} - at, doc_tokens)))""")
    piece = F.expr("""
        transform(cuts, c -> named_struct(
            'start', c.start,
            'length', c.end - c.start,
            'ids', substring(ids, cast(4 * c.start + 1 as int), cast(4 * (c.end - c.start) as int)),
            'sequence_id', c.sequence_id))""")
    return (tokenized.join(small_or_shuffled(places, 64), "part")
            .withColumn("at", F.col("part_offset") + F.col("part_start"))
            .withColumn("cuts", cut)
            .select(id_col, "doc_tokens", "at", F.explode(piece).alias("piece"))
            .select(id_col, "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id",
                    (F.col("at") + F.col("piece.start") - n * F.col("piece.sequence_id")).alias("offset")))


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents and return each piece with the CRC-32 of its ids instead of the ids."""
    tokens = stored(tokenize(docs, read_tokenizer(tokenizer_path or default_tokenizer())), "token-ids")
    return pack(tokens).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                               "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; one row per piece."""
    return packed_pieces(read_table(spark, root, "documents"))
