"""Whitening against plain integer and floating-point arithmetic."""

import math

import numpy as np
import pytest

from roadlens.llm.whitening import cross_products, fit_whitening, whiten_vectors


@pytest.mark.parametrize("spread", [1, 30, 10**6, 1 << 40])
def test_bit_planes_give_exact_products(spread):
    rows = np.random.default_rng(1).integers(-spread, spread, (130, 5))
    exact = rows.astype(object)
    assert (cross_products(rows) == exact.T @ exact).all()


def test_whitened_vectors_match_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 0.3).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, "clash", "kept") for i, v in enumerate([*vectors, *odd, *vectors[:50]])]
    df = spark.createDataFrame(rows, "id long, v array<double>, whitened string, vector string").repartition(4)
    fitted = fit_whitening(df, "v", components=4)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors])
    assert len(np.unique(x, axis=0)) == 300 == fitted.count
    assert (fitted.sums == x.sum(axis=0)).all()
    covariance = np.cov(x.T, bias=True)
    assert np.allclose(covariance @ fitted.directions, fitted.directions * fitted.variances)
    assert np.allclose(fitted.explained, np.sort(np.linalg.eigvalsh(covariance))[:1:-1] / np.trace(covariance))
    found = whiten_vectors(df, "v", fitted)
    assert found.columns == ["id", "v", "vector", "deviation", "whitened"]
    found = {r.id: r for r in found.collect()}
    assert sorted(found) == [*range(300), *range(304, 354)]
    whitened = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4)) and fitted.identity_error < 1e-9
    assert np.allclose(whitened, (x - x.mean(axis=0)) @ fitted.directions / np.sqrt(fitted.variances))
    assert [found[i].deviation for i in range(300)] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_directions_without_variance_are_left_out(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [1.0]), (4, [1e300, 2.0])], "id long, v array<double>")
    assert fit_whitening(df.filter("id < 3"), "v").directions.shape == (2, 1)
    short = fit_whitening(df.filter("id in (1, 3)"), "v")
    assert short.sums.tolist() == [2_000_128, 2_000_128]
    rows = whiten_vectors(df, "v", fit_whitening(df, "v")).orderBy("id").collect()
    assert len(rows) == 4 and rows[3].deviation is None
    one = df.filter("id = 1")
    assert whiten_vectors(one, "v", fit_whitening(one, "v")).first().whitened == []
    assert fit_whitening(df.limit(0), "v") is None
