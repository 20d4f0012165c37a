"""Whitening against a dense computation in NumPy, and the eigenvalue steps on hard matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gradewell.llm.whitening import leading_components, whiten, whitened_embeddings


def matrices():
    random = np.random.default_rng(1)
    for size in (1, 2, 3, 64, 200):
        half = random.standard_normal((size, size))
        yield half @ half.T
    few = random.standard_normal((5, 40))
    yield from (few.T @ few, np.eye(20), np.ones((12, 12)), np.diag([3.0, 3, 3, 2, 2, 1, 1, 1, 1, 0]), np.zeros((9, 9)))
    yield np.kron(np.eye(4), np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]))  # equal eigenvalues in separate blocks
    yield np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)  # pairs that nearly agree
    yield np.array([[0.0, 1], [1, 0]])


@pytest.mark.parametrize("matrix", list(matrices()), ids=lambda m: f"{len(m)}x{len(m)}")
def test_components_are_eigenvectors(matrix):
    k = min(8, len(matrix))
    values, vectors = leading_components(matrix, k)
    wanted = np.linalg.eigvalsh(matrix)[::-1][:k]
    room = 1e-13 * max(np.abs(wanted).max(), 1e-300)
    assert np.abs(values - wanted).max() <= room
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() <= room
    assert np.abs(vectors @ vectors.T - np.eye(k)).max() <= 1e-13


def check(rows, vectors: dict[int, list[float]], k: int) -> None:
    """Compare result rows with whitening all the vectors at once; components may have either sign."""
    ids = sorted(vectors)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in vectors[i]] for i in ids], dtype=np.int64)
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    got = np.full((n, k), np.nan)
    for r in rows:
        i = ids.index(r.vec_id)
        got[i, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (n, sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums)))
        assert r.explained == pytest.approx(values[r.component - 1] / (centred**2).sum() * n, rel=1e-9)
        assert r.identity_error < 1e-9
    wanted = centred @ axes / np.sqrt(values)
    assert len(rows) == n * k
    assert np.abs(got - wanted * np.sign((got * wanted).sum(0))).max() < 1e-6


def test_embeddings_of_a_folder(spark, small_folder):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small_folder}/embeddings.parquet").collect()}
    check(whitened_embeddings(spark, small_folder).collect(), vectors, 8)


def test_odd_rows(spark):
    random = np.random.default_rng(2)
    sound = {i: random.standard_normal(5).tolist() for i in range(30)}
    odd = [(100, None), (101, []), (102, [1.0, None, 0.0, 0.0, 0.0]), (103, [math.nan] * 5), (104, [math.inf, 0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([*sound.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "'x' AS component", "1 AS n").repartition(4)
    out = whiten(table, components=5)
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    check(out.collect(), sound, 5)
    assert whiten(table.where("vec_id = 3")).count() == 0  # one vector has no direction
    assert whiten(table.where("vec_id >= 100")).count() == 0
    # Two made-up copies and another vector lie on one line; a null id stays.
    line = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [0.0, 4.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 6)) for r in whiten(line).collect()) == [(0, 1, 1.414214), (1, 1, 0.707107), (1, 1, 0.707107)]


def test_lengths_are_fitted_apart(spark):
    random = np.random.default_rng(3)
    table = {i: random.standard_normal(3 + i % 2).tolist() for i in range(40)}
    rows = whiten(spark.createDataFrame(list(table.items()), "vec_id long, embedding array<double>"), components=3).collect()
    for odd in (0, 1):
        check([r for r in rows if r.vec_id % 2 == odd], {i: v for i, v in table.items() if i % 2 == odd}, 3)
