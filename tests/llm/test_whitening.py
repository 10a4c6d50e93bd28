"""Whitening against the eigenvectors of the covariance matrix in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from civicpay.llm import whitening

SCHEMA = "vec_id long, vector array<long>, component string, n string"


def spectrum(size: int, values: np.ndarray) -> np.ndarray:
    turned = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = (turned * values) @ turned.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    ("values", "wanted"),
    [(1 / np.arange(1.0, 301), 10), (np.linspace(2, 1, 200), 12), (np.repeat([3.0, 1.0], 30), 32), (np.repeat([5.0, 0.0], [4, 36]), 20), (np.ones(3), 32)],
    ids=["falling", "close", "multiple", "low rank", "few dimensions"],
)
def test_leading_eigenpairs_reach_double_precision(values, wanted):
    matrix = spectrum(len(values), values)
    found, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, len(matrix), wanted, lambda: 8 * whitening.EPSILON * np.trace(matrix))
    k = min(wanted, len(values))
    assert np.allclose(found, values[:k], rtol=0, atol=1e-13 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]


def test_whitened_vectors_equal_those_of_the_dense_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [90, 50, 30, 20, 10, 5]).astype(np.int64) + 1_000_000
    vectors[7] = vectors[8]
    odd = [(900, None, "", ""), (901, [1, None, 3, 4, 5, 6], "", ""), (902, [], "", ""), (903, [1, 2], "", "")]
    rows = [(i if i else None, v.tolist(), "own", "own") for i, v in enumerate(vectors)]
    got = whitening.whiten(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3), 4).toPandas()
    n, sums = len(vectors), vectors.sum(axis=0)
    centred = vectors - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:4]
    expected = centred @ directions[:, order] / np.sqrt(values[order])
    table = got.assign(vec_id=got.vec_id.fillna(0)).pivot(index="vec_id", columns="component", values="whitened")
    signs = np.sign((table.to_numpy() * expected).sum(axis=0))
    assert np.allclose(table.to_numpy() * signs, expected, atol=1e-9) and len(got) == 4 * n
    exact = {i: int(((n * v - sums) ** 2).sum()) for i, v in enumerate(vectors.astype(object))}
    assert all(exact[int(i)] == d for i, d in zip(got.vec_id.fillna(0), got.deviation, strict=True))
    assert np.allclose(got.groupby("component").explained.first(), values[order] / values.sum())
    assert got.identity_error.max() < 1e-10 and (got.n == n).all()


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(1)).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(10)], "vec_id long, vector array<long>")
    assert whitening.whiten(line).count() == 10  # one component has variance


def test_a_deviation_beyond_a_long_is_null(spark):
    far = spark.createDataFrame([(i, [i * 2**31, 0]) for i in range(4)], "vec_id long, vector array<long>")
    assert all(r.deviation is None for r in whitening.whiten(far).collect())
