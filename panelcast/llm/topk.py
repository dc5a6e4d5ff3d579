"""Exact top-k search by inner product, reading sorted lists without random access.

The candidates are dealt out in blocks. Each block keeps one sorted list per
component. A query reads the lists from the end that raises its score. After each
round of reads every candidate has a lower bound (unread components count as the
worst of their list) and an upper bound (as the last value read). Reading stops when
no candidate outside the remaining few can still reach the best lower bounds, and
only for those few the exact score is worked out. Queries go through the lists
together, so the bounds of a round are a few matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.sources.tables import read_table

K = 5
QUERY_STEP = 50
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
#: Shares of each list that are read before the bounds are compared.
ROUNDS = (0.25, 0.5)
_QUERIES_AT_ONCE = 128


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int = K) -> list[tuple[int, int, int]]:
    """The ``k`` best (query id, id, score) of a block for each query, ties to smaller ids.

    A query never meets its own id. Components are whole numbers.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    n = len(ids)
    exact = vectors.astype("float64")
    lists = np.sort(exact, axis=0)
    result: list[tuple[int, int, int]] = []
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        part = queries[at:at + _QUERIES_AT_ONCE]
        q = part.astype("float64")
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        left = np.ones((len(q), n), bool)
        left[query_ids[at:at + len(q), None] == ids] = False
        open_queries = np.arange(len(q))
        for share in ROUNDS:
            depth = int(n * share)
            if depth <= k or not len(open_queries):
                break
            high, low = lists[n - depth], lists[depth - 1]
            from_top, from_bottom = exact >= high, exact <= low
            u, d = up[open_queries], down[open_queries]
            best = u @ np.where(from_top, exact, high).T + d @ np.where(from_bottom, exact, low).T
            worst = u @ np.where(from_top, exact, lists[0]).T + d @ np.where(from_bottom, exact, lists[-1]).T
            worst[~left[open_queries]] = -np.inf
            reached = np.partition(worst, n - k, axis=1)[:, n - k]
            left[open_queries] &= best >= reached[:, None]
            open_queries = open_queries[left[open_queries].sum(1) > n // 16]
        # Lists that have been read to the end give exact scores.
        full = dict(zip(open_queries.tolist(), q[open_queries] @ exact.T)) if len(open_queries) else {}
        for i in range(len(q)):
            rest = np.flatnonzero(left[i])
            scores = full[i][rest] if i in full else exact[rest] @ q[i]
            if len(rest) > k:
                cut = np.partition(scores, len(rest) - k)[len(rest) - k]
                rest, scores = rest[scores >= cut], scores[scores >= cut]
            for j in np.argsort(-scores, kind="stable")[:k]:
                result.append((int(query_ids[at + i]), int(ids[rest[j]]), int(vectors[rest[j]] @ part[i])))
    return result


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Ids and vectors with each component x as floor(256 x).

    Rows without an id or vector and vectors with a null or non-finite component
    are left out. Of rows with the same id the smallest vector counts.
    """
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * 256)).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """For each query the ``k`` candidates with the highest inner product, fewer if there are fewer.

    Both sides have ``id`` and ``v`` as ``whole_vectors`` returns them; vectors of
    different lengths never meet. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id.
    """
    n_candidates, n_queries = candidates.count(), queries.count()
    blocks = -(-n_candidates // CANDIDATE_BLOCK) or 1
    query_blocks = -(-n_queries // QUERY_BLOCK) or 1
    deal = lambda df, own, n, other, m: df.select(
        "id", "v", F.size("v").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))
    keys = ["dim", "block", "query_block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            as_matrix = lambda df: np.array(df["v"].tolist(), "int64").reshape(len(df), -1)
            rows = block_top_k(left["id"].to_numpy(), as_matrix(left), right["id"].to_numpy(), as_matrix(right), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = (deal(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
             .cogroup(deal(candidates, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all the others."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    return top_k(vectors.where(F.col("id") % QUERY_STEP == 0), vectors)
