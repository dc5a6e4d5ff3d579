"""Vector codes against Lloyd's method that compares every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from panelcast.llm import codes


def nearest(points, entries):
    distance = ((points[:, None] - entries[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def by_brute_force(ids, vectors, parts, entries, rounds):
    """Codebooks, codes and errors, with every distance worked out."""
    first = [vectors[np.flatnonzero(ids == i)] for i in sorted(set(ids.tolist()))[:entries]]
    books = np.stack(np.split(np.array([min(v.tolist()) for v in first]), parts, axis=1))
    split = np.split(vectors, parts, axis=1)
    for _ in range(rounds):
        for book, points in zip(books, split):
            found, _ = nearest(points, book)
            for e in set(found.tolist()):
                book[e] = points[found == e].sum(0) // (found == e).sum()
    both = [nearest(points, book) for book, points in zip(books, split)]
    return books, ["".join(f"{c:02x}" for c in row) for row in np.stack([b[0] for b in both], 1)], sum(b[1] for b in both)


@pytest.mark.parametrize("n, entries, spread, width", [(1, 1, 5, 2), (300, 3, 2, 1), (500, 40, 3, 2), (3000, 256, 300, 8),
                                                       (2000, 7, 9000, 3)])
def test_trees_find_the_first_nearest_entry(n, entries, spread, width):
    rng = np.random.default_rng(n)
    points = rng.integers(-spread, spread + 1, (n, width)) + 4 * spread * rng.integers(0, 3, (n, 1))
    book = points[rng.integers(0, n, entries)]
    found, sums, counts = codes.assign(codes.BoxTree(points, codes.LEAF), codes.BoxTree(book, 1))
    want, _ = nearest(points, book)
    assert (found == want).all()
    assert (counts == np.bincount(want, minlength=entries)).all()
    assert all((sums[e] == points[want == e].sum(0)).all() for e in range(entries))


def test_groups_far_apart_are_assigned_by_their_sums():
    points = np.repeat(np.arange(4)[:, None] * 1000, 500, axis=0) + np.arange(2000)[:, None] % 7
    tree = codes.BoxTree(points, codes.LEAF)
    tree.points = np.zeros_like(points)  # only the sums in the tree still know the parts
    _, sums, counts = codes.assign(tree, codes.BoxTree(np.array([[0], [1000], [2000], [3000]]), 1))
    assert counts.tolist() == [500] * 4 and sums.ravel().tolist() == points.reshape(4, 500).sum(1).tolist()


@pytest.mark.parametrize("partitions", [1, 5])
def test_training_equals_brute_force(spark, partitions):
    rng = np.random.default_rng(5)
    values = rng.normal(0, 0.01, (400, 8)).round(4)
    ids = np.r_[np.arange(395), [3, 3, 7, 7, 7]] - 9
    values[396] = values[3]
    rows = [(int(i), [float(x) for x in v], int(i) % 3 or None) for i, v in zip(ids, values)]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] + [0.0] * 7, 1), (903, [float("inf")] * 8, 1)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(partitions)
    coded, books = codes.compress(codes.whole_components(data), entries=20)
    want_books, names, errors = by_brute_force(ids, np.floor(values * 1024).astype("int64"), 4, 20, codes.ROUNDS)
    assert (books == want_books).all()
    assert sorted((r.id, r.code, r.error) for r in coded.collect()) == sorted(zip(ids.tolist(), names, errors.tolist()))


def test_embedding_query(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int, error string"
    rows = [(1, [0.0] * 4, None, ""), (2, [1.0, 0.0, 0.0, -0.0001], None, ""), (3, [0.5] * 4, 7, ""), (4, None, 7, "")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert {i: (r.code, r.error, r.label_error) for i, r in found.items()} == {
        1: ("00000000", 0, 0), 2: ("01000001", 0, 0), 3: ("02020202", 0, 0)}
    numbers = "0,1024,512,0,0,512,0,0,512,0,-1,512"
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(numbers.encode()).hexdigest()}


def test_vectors_that_have_no_codes(spark):
    schema = "vec_id long, embedding array<float>, label int"
    empty, books = codes.compress(codes.whole_components(spark.createDataFrame([], schema)))
    assert empty.count() == 0 and books.size == 0
    for vectors in ([[1.0] * 4, [1.0] * 8], [[1.0] * 6], [[]], [[1e9] * 4]):
        data = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], schema)
        with pytest.raises(ValueError):
            codes.compress(codes.whole_components(data))
