"""Whitened vectors against the whole spectrum from numpy."""

import numpy as np
import pytest

from feedsmith.llm.whitening import eigenvalues_above, fit_whitening, leading_eigenpairs, whiten


def with_spectrum(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    [5.0, 4, 3, 2, 1], [1.0] * 6, [7, 7, 7, 2, 2, 1e-3], [1e9, 1, 1 - 1e-9, 1e-3], [3.0], [2, 1, 0, 0], np.linspace(1, 1.001, 40), 0.5 ** np.arange(30),
])
def test_leading_eigenpairs_match_the_whole_spectrum(values):
    values = np.sort(np.array(values, float))[::-1]
    matrix = with_spectrum(values)
    found, vectors = leading_eigenpairs(matrix, 16)
    wanted = values[values > 1e-11 * values[0]][:16]
    assert len(found) == len(wanted) and np.allclose(found, wanted, rtol=0, atol=1e-12 * values[0])
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-12 * values[0]
    assert [eigenvalues_above(matrix, x) for x in (values[0] * 1.1, -1.0)] == [0, len(values)]


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    x = np.floor(64 * rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))).astype(int) + 1_000_000
    odd = [(900, None, "w"), (901, [None] + [1] * 19, "w"), (902, [1, 2], "w"), (903, x[0].tolist(), "w"), (904, x[0].tolist(), "w")]
    table = spark.createDataFrame([(i, r.tolist(), "w") for i, r in enumerate(x)] + odd, "vec_id long, x array<long>, whitened string")
    fit = fit_whitening(table, "x", 16)
    assert fit.n == 300 and fit.sums.tolist() == x.sum(axis=0).tolist() and fit.error < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fit.values, values[::-1][:16], rtol=1e-10) and np.isclose(fit.trace, values.sum())
    got = {r.vec_id: r.whitened for r in whiten(table, "x", fit).collect()}
    assert len(got) == 305 and got[900] is got[901] is got[902] is None and got[903] == got[904] == got[0]
    wanted = (x - x.mean(axis=0)) @ (vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
    assert np.allclose(np.abs([got[i] for i in range(300)]), np.abs(wanted), atol=1e-8)


def test_tables_without_vectors_or_variance(spark):
    schema = "v array<double>"
    for rows in ([], [(None,)], [([float("nan")],), ([float("inf")],), ([],)]):
        table = spark.createDataFrame(rows, schema)
        assert fit_whitening(table, "v") is None
        assert [r.whitened for r in whiten(table, "v", None).collect()] == [None] * len(rows)
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, schema)
    fit = fit_whitening(same, "v")
    assert fit.n == 1 and len(fit.values) == 0 and [r.whitened for r in whiten(same, "v", fit).collect()] == [[]] * 3
