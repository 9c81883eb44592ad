"""Whitening against numpy's own eigenvectors, and odd embeddings."""

import numpy as np
import pytest

from ridestar.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, grid string, length string"


def frame(spark, vectors, start=0):
    return spark.createDataFrame([(start + i, v, None, "x") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize(
    "values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1, 1], [1, 1 + 1e-9, 1 - 1e-9, 0.5], [7], [2, 1], [4, 0, 0], [1e6, 1, 1e-3, 1e-3]]
)
def test_components_are_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    covariance = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.leading_components(covariance, len(values))
    wanted = [v for v in sorted(values, reverse=True) if v > 1e-9]
    assert np.allclose(found, wanted, rtol=1e-9, atol=1e-9 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
    assert np.allclose(covariance @ vectors, vectors * found, atol=1e-12 * max(values))


def test_diagonal_and_large_matrices():
    assert np.allclose(whitening.leading_components(np.diag([1.0, 9.0, 4.0]), 2)[0], [9, 4])
    data = np.random.default_rng(2).standard_normal((500, 120)) * np.linspace(1, 5, 120)
    covariance = data.T @ data / 500
    found, vectors = whitening.leading_components(covariance, 16)
    values, exact = np.linalg.eigh(covariance)
    assert np.allclose(found, values[::-1][:16], rtol=1e-12)
    assert np.allclose(np.abs((exact[:, ::-1][:, :16] * vectors).sum(axis=0)), 1, atol=1e-12)


def test_whole_table_against_numpy(spark):
    random = np.random.default_rng(3)
    data = random.standard_normal((400, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]
    vectors = [list(map(float, v)) for v in data]
    vectors += [vectors[0]] * 200 + [None, [], [1.0], [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    found = whitening.whiten(frame(spark, vectors).repartition(7), 4).toPandas().sort_values(["vec_id", "component"])
    grid = np.floor(64 * data).astype(int) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, exact = np.linalg.eigh(centred.T @ centred / n)
    values, exact = values[::-1][:4], exact[:, ::-1][:, :4]
    assert sorted(set(found.vec_id)) == list(range(600)) and set(found.n) == {n}
    got = found.whitened.to_numpy().reshape(-1, 4)[:400]
    wanted = (grid - sums / n) @ exact / np.sqrt(values)
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-10)
    assert found.deviation.iloc[0] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[0], sums))
    assert np.allclose(found.explained.iloc[:4], values / np.trace(centred.T @ centred / n))
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(frame(spark, vectors)).count() == 0


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitening(1 << 40, np.array([0]), np.array([0]), np.eye(1), np.ones(1), 1.0)
    assert model.deviation(np.array([[1 << 20], [0]])) == [None, 0]
