"""Whitened embeddings and their eigenpairs against numpy's own decomposition."""

import numpy as np
import pytest

from rillet.llm.eigen import eigenvalues_above, leading_eigenpairs
from rillet.llm.whitening import whiten


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(np.array(values, float)) @ q.T


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 0, 0], [1e6, 1, 1e-3, 1e-9], range(1, 121), [3] * 50, [2]])
def test_leading_eigenpairs(values):
    matrix = symmetric(list(values))
    found, vectors = leading_eigenpairs(matrix, 40)
    want = [v for v in sorted(values, reverse=True) if v > 1e-12 * max(values)][:40]
    np.testing.assert_allclose(found, want, rtol=1e-9, atol=1e-12 * max(values))
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values) * len(matrix))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-8)


def test_a_matrix_of_zeros_has_no_components():
    assert leading_eigenpairs(np.zeros((3, 3)), 4)[0].tolist() == []


def test_inertia_counts_eigenvalues():
    matrix = symmetric([-3, -1, 0.5, 2, 2, 9], 4)
    assert [eigenvalues_above(matrix, s) for s in (-4, -2, 0, 1, 3, 10)] == [6, 5, 4, 3, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_rows_equal_a_plain_decomposition(spark):
    r = np.random.default_rng(3)
    rows = [(i, (r.standard_normal(5) * [3, 2, 1, 0.5, 0.1]).tolist(), "x") for i in range(200)]
    rows += [(200 + i, rows[0][1], "copy") for i in range(100)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(900 + i, v, "odd") for i, v in enumerate(odd)], "id long, vector array<double>, component string")
    got = whiten(df).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    assert len(got) == 4 * len(rows) and set(got["n"]) == {len(fit)} == {200}
    for component, own in got.sort_values("id").groupby("component"):
        want = (x - mean) @ axes[:, -component] / values[-component] ** 0.5
        np.testing.assert_allclose(own["whitened"] * np.sign(own["whitened"].iloc[0] * want[0]), want, atol=1e-10)
        np.testing.assert_allclose(own["explained"], values[-component] / values.sum(), rtol=1e-10)
        assert [int(d) for d in own["deviation"]] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got["identity_error"].max() < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_rows(spark, vectors):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, vector array<double>")
    assert whiten(df).count() == 0
