"""Spectrum slicing against a dense solver, and whitening against numpy on small made-up rows."""

import numpy as np
import pytest

from ledgerlens.llm.spectrum import eigenvalues_above, leading_eigenpairs
from ledgerlens.llm.whitening import fit_whitening, identity_error, whitened_vectors

COLUMNS = "vec_id long, embedding array<double>, whitened string"


def symmetric(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("matrix", [
    np.zeros((0, 0)), np.array([[2.0]]), np.zeros((5, 5)), np.eye(12), -np.eye(9) + 0.1,
    np.diag([1e9, 1, 1e-9, 0, 0]), symmetric([5.0] * 3 + [5 - 1e-13] * 3 + [1.0] * 20),
    symmetric(np.linspace(-3, 40, 50)), symmetric(0.5 ** np.arange(64))])
def test_leading_eigenpairs_match_a_dense_solver(matrix):
    values, vectors = leading_eigenpairs(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    size = np.abs(matrix).max(initial=1e-300) * len(matrix)
    assert len(values) == min(8, len(matrix)) == len(vectors)
    assert np.abs(values - expected).max(initial=0) <= 1e-14 * size
    assert np.abs(matrix @ vectors.T - vectors.T * values).max(initial=0) <= 1e-14 * size
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max(initial=0) < 1e-14


def test_pivots_count_eigenvalues():
    matrix = symmetric(np.arange(20.0))
    assert [eigenvalues_above(matrix, shift) for shift in (-1, 4.5, 18.5, 30)] == [20, 15, 1, 0]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 12)) * np.arange(12, 0, -1) / 9
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [float("inf")] * 12, "x"), (903, [None] * 12, "x"),
           (904, [1.0] * 11 + [float("nan")], "x"), (905, [1.0, 2.0], "x"), (906, [1e300] * 12, "x"),
           (None, [0.5] * 12, "x")]
    table = spark.createDataFrame([*rows, rows[0], *odd], COLUMNS).repartition(5)
    fit = fit_whitening(table, 4)
    grid = np.floor(1024 * np.vstack([vectors, vectors[0], [0.5] * 12])).astype(int) + 100_000
    covariance = np.cov(grid.T, bias=True)
    assert fit.count == 302 and fit.sums.tolist() == grid.sum(axis=0).tolist()
    assert fit.eigenvalues == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:4], rel=1e-12)
    assert fit.trace == pytest.approx(covariance.trace(), rel=1e-12)
    assert identity_error(table, fit) < 1e-9
    found = whitened_vectors(table, fit).collect()
    assert sorted(row.vec_id for row in found if row.vec_id is not None) == [0, *range(300)]
    scores = np.array([row.whitened for row in found])
    assert np.abs(np.cov(scores.T, bias=True) - np.eye(4)).max() < 1e-9
    for row in found:
        x = grid[-1 if row.vec_id is None else row.vec_id]
        assert row.deviation == sum((302 * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sums))


def test_vectors_that_do_not_vary(spark):
    flat = spark.createDataFrame([(i, [1.0, float(i), 2.0], "x") for i in range(5)], COLUMNS)
    assert len(fit_whitening(flat).eigenvalues) == 1
    for table in (flat.where("vec_id = 1"), flat.where("false")):
        fit = fit_whitening(table)
        assert len(fit.eigenvalues) == 0 == identity_error(table, fit)
        assert whitened_vectors(table, fit).count() == 0
