"""Means, covariances and the Frechet distance against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from pixelmill.operators.moments import frechet, moments


def test_moments_equal_numpy(spark):
    values = np.random.default_rng(1).normal(3, 2, (500, 5))
    rows = [(v.tolist(),) for v in values] + [(None,)]
    n, mean, cov = moments(spark.createDataFrame(rows, "features array<double>").repartition(7))
    assert n == 500
    assert np.allclose(mean, values.mean(axis=0)) and np.allclose(cov, np.cov(values.T))
    assert moments(spark.createDataFrame([], "features array<double>"))[0] == 0


def test_frechet_distance():
    rng = np.random.default_rng(2)
    a, b = rng.normal(0, 1, (400, 4)), rng.normal(1, 2, (400, 4)) @ rng.normal(0, 1, (4, 4))
    ma, ca, mb, cb = a.mean(0), np.cov(a.T), b.mean(0), np.cov(b.T)
    # The trace of the root of a product is the sum of the roots of its eigenvalues.
    roots = np.sqrt(np.linalg.eigvals(ca @ cb).real).sum()
    expected = ((ma - mb) ** 2).sum() + np.trace(ca) + np.trace(cb) - 2 * roots
    assert frechet(ma, ca, mb, cb) == pytest.approx(expected)
    assert frechet(mb, cb, ma, ca) == pytest.approx(expected)
    assert frechet(ma, ca, ma, ca) == pytest.approx(0, abs=1e-9)
    # Normal distributions with one value: (difference of means)^2 + (difference of deviations)^2.
    assert frechet(np.array([1.0]), np.array([[4.0]]), np.array([4.0]), np.array([[25.0]])) == \
        pytest.approx(9 + 9)
