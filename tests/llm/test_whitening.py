"""Whitened vectors against a plain eigendecomposition, with odd rows."""

import numpy as np
import pytest

from ridegrid.llm import whitening
from ridegrid.session import ship_package

VECTORS = "vec_id bigint, embedding array<float>, n int, line string"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def frame(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], 5, "x") for k, v in vectors], VECTORS)


def test_equals_plain_eigenvectors(spark):
    drawn = np.random.default_rng(3)
    good = [(k, v) for k, v in enumerate((drawn.normal(size=(400, 6)) * [9, 4, 2, 1, 0.5, 0.1]).astype(np.float32))]
    good += [good[0], good[0], (None, good[5][1])]
    bad = [(900, None), (901, [1, None, 1, 1, 1, 1]), (902, [np.nan] * 6), (903, [np.inf, 0, 0, 0, 0, 0]), (904, []), (905, [1, 2])]
    rows = whitening.whitened_vectors(frame(spark, good + bad), most=4).collect()
    steps = np.floor(np.array([v for _, v in good], float) * 1024).astype(np.int64) + 100000
    n, sums = len(steps), steps.sum(0)
    centred = steps - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(rows) == 4 * n and {r.n for r in rows} == {n}
    assert {r.vec_id for r in rows}.isdisjoint({v for v, _ in bad})
    found = np.array([r.whitened for r in sorted((r for r in rows if r.vec_id not in (None, 0)), key=lambda r: (r.vec_id, r.component))]).reshape(-1, 4)
    expected_rows = expected[1:400]
    assert np.allclose(found * np.sign((found * expected_rows).sum(0)), expected_rows, atol=1e-9)
    assert {(r.vec_id, r.deviation) for r in rows} == {(k, int(((n * x - sums) ** 2).sum())) for (k, _), x in zip(good, steps)}
    assert np.allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum(), rtol=1e-12)
    assert max(r.identity_error for r in rows) < 1e-10


def test_few_and_equal_vectors(spark):
    assert whitening.whitened_vectors(frame(spark, [])).collect() == []
    assert whitening.whitened_vectors(frame(spark, [(1, [1, 2]), (2, [1, 2])])).collect() == []
    flat = whitening.whitened_vectors(frame(spark, [(1, [1, 2, 7]), (2, [3, 6, 7]), (3, [2, 4, 7])])).collect()
    assert {r.component for r in flat} == {1} and np.isclose(flat[0].explained, 1)
    # Entries beyond all bounds count as the bound and leave the deviation null.
    assert {r.deviation for r in whitening.whitened_vectors(frame(spark, [(k, [3e38 * (k % 2), k]) for k in range(9)])).collect()} == {None}


def test_factor_keeps_small_eigenvalues():
    drawn = np.random.default_rng(1)
    basis, _ = np.linalg.qr(drawn.normal(size=(9, 9)))
    values = 10.0 ** -np.arange(9)
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(basis * values @ basis.T))
    assert np.allclose(np.sort((columns ** 2).sum(0))[::-1], values, rtol=1e-6)
