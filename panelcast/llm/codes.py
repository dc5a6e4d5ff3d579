"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The codebooks are trained by Lloyd's method in whole numbers, so the result doesn't
depend on how rows are spread or summed. A training step assigns every part to an
entry and moves each entry to the mean of its parts.

Both sides of that assignment are trees of boxes: one over a batch of parts, one over
the entries. The nearest and farthest distance between two boxes rule out most
combinations of a group of parts with a group of entries. Where a single entry is
left for a whole group, its cached sum goes to that entry at once. Only what stays
open at the leaves is compared part by part, in integers.

Batches are worked on where they lie and hand back one sum for each entry, so a
step shuffles sums alone. Codebooks have a fixed size and are the only data that
passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import stored
from panelcast.sources.tables import read_table

#: Components are stored as floor(SCALE * x).
SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: The most parts in a leaf, and in a tree.
LEAF = 128
TREE = 4096
#: Whole numbers up to this size have squared distances that 64 bits hold.
LARGEST = 1 << 26


class BoxTree:
    """Points in halves of halves, each half cut at the middle of its widest side.

    ``order`` lists the points so that every node is one stretch of it. Level ``l``
    has 2**l nodes with their boxes and sums.
    """

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        n = len(points)
        self.points, self.order = points, np.arange(n)
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.sums: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        while True:
            level = len(self.low)
            starts = (n * np.arange((1 << level) + 1)) >> level
            placed = points[self.order]
            self.starts.append(starts)
            self.low.append(np.minimum.reduceat(placed, starts[:-1]))
            self.high.append(np.maximum.reduceat(placed, starts[:-1]))
            self.sums.append(np.add.reduceat(placed, starts[:-1]))
            if n >> level <= leaf:
                return
            node = np.repeat(np.arange(1 << level), np.diff(starts))
            side = (self.high[-1] - self.low[-1]).argmax(1)[node]
            self.order = self.order[np.lexsort((placed[np.arange(n), side], node))]

    @property
    def depth(self) -> int:
        return len(self.low) - 1


def assign(parts: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every part (ties: the first), and the sum and number of parts of each entry."""
    n_entries, width = entries.points.shape
    codes = np.empty(len(parts.points), "int64")
    sums, counts = np.zeros((n_entries, width), "int64"), np.zeros(n_entries, "int64")
    left, right = np.zeros(1, "int64"), np.zeros(1, "int64")  # pairs of nodes that are still open, by part node
    at, to = 0, 0
    while True:
        low, high = parts.low[at][left], parts.high[at][left]
        other_low, other_high = entries.low[to][right], entries.high[to][right]
        gap = np.maximum(0, np.maximum(other_low - high, low - other_high))
        reach = np.maximum(other_high - low, high - other_low)
        nearest, farthest = (gap * gap).sum(1), (reach * reach).sum(1)
        first = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
        bound = np.repeat(np.minimum.reduceat(farthest, first), np.diff(np.r_[first, len(left)]))
        # An entry as near as the bound may still win a tie.
        left, right = left[nearest <= bound], right[nearest <= bound]
        alone = np.r_[True, left[1:] != left[:-1]] & np.r_[left[1:] != left[:-1], True]
        alone &= np.diff(entries.starts[to])[right] == 1
        for node, group in zip(left[alone], right[alone]):
            entry = entries.order[entries.starts[to][group]]
            stretch = slice(parts.starts[at][node], parts.starts[at][node + 1])
            codes[parts.order[stretch]] = entry
            sums[entry] += parts.sums[at][node]
            counts[entry] += stretch.stop - stretch.start
        left, right = left[~alone], right[~alone]
        if not len(left) or (at == parts.depth and to == entries.depth):
            break
        if to < entries.depth:
            left, right, to = np.repeat(left, 2), np.repeat(right * 2, 2), to + 1
            right[1::2] += 1
        if at < parts.depth:
            left, right, at = np.r_[left * 2, left * 2 + 1], np.r_[right, right], at + 1
            order = np.argsort(left, kind="stable")
            left, right = left[order], right[order]
    squares = (entries.points * entries.points).sum(1)
    single = np.zeros(len(parts.points), bool)
    for group in np.split(np.arange(len(left)), np.flatnonzero(np.diff(left)) + 1) if len(left) else []:
        node, starts = left[group[0]], entries.starts[to]
        possible = np.sort(np.concatenate([entries.order[starts[g]:starts[g + 1]] for g in right[group]]))
        members = parts.order[parts.starts[at][node]:parts.starts[at][node + 1]]
        # The part's own square is the same for every entry and decides nothing.
        distance = squares[possible] - 2 * (parts.points[members] @ entries.points[possible].T)
        codes[members] = possible[distance.argmin(1)]
        single[members] = True
    np.add.at(sums, codes[single], parts.points[single])
    return codes, sums, counts + np.bincount(codes[single], minlength=n_entries)


def whole_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """``id``, ``v`` and ``label``, with each component x as floor(SCALE * x).

    Rows without an id or vector and vectors with a null or non-finite component
    are left out.
    """
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).alias("id"), F.transform(v, lambda x: F.floor(x * SCALE)).alias("v"),
                    F.col(label_col).alias("label")))


def first_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as (part, entry, component).

    Of rows with one id the smallest vector counts. With fewer ids there are fewer
    entries.
    """
    ids = [r.id for r in rows.select("id").distinct().orderBy("id").limit(entries).collect()]
    chosen = rows.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("v").alias("v")).orderBy("id").collect()
    whole = np.array([r.v for r in chosen], "int64").reshape(len(chosen), -1)
    return np.stack(np.split(whole, parts, axis=1))


def _pieces(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows in pieces of at most ``TREE``, with a matrix for each part of their vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, TREE):
            piece = batch.slice(at, TREE)
            whole = piece.column("v").flatten().to_numpy(zero_copy_only=False).reshape(piece.num_rows, -1)
            yield piece, np.split(whole, parts, axis=1)


def next_codebooks(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One training step: every entry becomes the mean, rounded down, of its parts. Unused entries stay."""
    n_parts, n_entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [BoxTree(book, 1) for book in codebooks]
        sums, counts = np.zeros(codebooks.shape, "int64"), np.zeros((n_parts, n_entries), "int64")
        for _, parts in _pieces(batches, n_parts):
            for i, points in enumerate(parts):
                _, s, c = assign(BoxTree(points, LEAF), trees[i])
                sums[i] += s
                counts[i] += c
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry],
                                          "total": list(sums[part, entry])},
                                         pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()),
                                                    ("total", pa.list_(pa.int64()))]))

    found = (rows.select("v").mapInArrow(totals, "part long, entry long, n long, total array<long>")
             .groupBy("part", "entry")
             .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")))
    after = codebooks.copy()
    for r in found.collect():  # at most one row for each entry
        after[r.part, r.entry] = np.array(r.total, "int64") // r.n
    return after


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the squared distance to the entries."""
    schema = rows.select("id", "label").schema.add("code", "string").add("error", "long")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [BoxTree(book, 1) for book in codebooks]
        for piece, parts in _pieces(batches, len(codebooks)):
            named, error = np.empty((piece.num_rows, len(parts)), "uint8"), np.zeros(piece.num_rows, "int64")
            for i, points in enumerate(parts):
                found, _, _ = assign(BoxTree(points, LEAF), trees[i])
                named[:, i] = found
                error += ((points - codebooks[i][found]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("label"), pa.array([row.tobytes().hex() for row in named]),
                 pa.array(error)], names=schema.names)

    return rows.mapInArrow(codes, schema)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors and encode each of them.

    ``vectors`` is as ``whole_components`` returns it. All vectors must have the same
    length, a multiple of ``parts``, and components of at most ``LARGEST``; anything
    else is an error. Repeated rows each count and each get a code. Without vectors
    there are no entries and no codes. Returns the codes and the codebooks, as
    (part, entry, component).
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number must fit two hex digits")
    rows = stored(vectors, "whole-vectors")
    size = F.size("v")
    shortest, longest, largest = rows.agg(
        F.min(size), F.max(size), F.max(F.array_max(F.transform("v", lambda x: F.abs(x))))).first()
    if shortest is None:
        none = rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), "int64")
    if shortest != longest or not longest or longest % parts:
        raise ValueError(f"vectors have {shortest} to {longest} components; all need the same multiple of {parts}")
    if largest > LARGEST:
        raise ValueError(f"a component is {largest} after scaling; at most {LARGEST} is supported")
    codebooks = first_codebooks(rows, parts, entries)
    for _ in range(rounds):
        codebooks = next_codebooks(rows, codebooks)
    return encode(rows, codebooks), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code and squared error of every embedding, with the error summed over its label."""
    codes, codebooks = compress(whole_components(read_table(spark, root, "embeddings")))
    codes = stored(codes, "vector-codes")
    # Sums are few next to rows; Spark measures them and joins without moving a frequent label's rows.
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
