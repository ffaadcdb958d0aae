"""Exact cross-products against plain integer sums, and whitened vectors against their definition."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from railpulse.llm import whitening


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 5).flatmap(lambda size: st.lists(
    st.lists(st.one_of(st.integers(0, 300), st.integers(0, 1 << 60)), min_size=size, max_size=size), min_size=1, max_size=150)))
def test_counted_bits_give_exact_products(rows):
    sums, products = whitening.cross_products(np.array(rows, dtype=np.int64))
    exact = np.array(rows, dtype=object)
    assert sums.tolist() == exact.sum(axis=0).tolist() and products.tolist() == exact.T.dot(exact).tolist()


def test_whitened_vectors_have_the_identity_as_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 3 + 5
    good = [(n, row.tolist(), 1) for n, row in enumerate(mixed)] + [(7, mixed[7].tolist(), 1), (None, mixed[8].tolist(), 1)]
    odd = [(900, None, 1), (901, [None] + [1.0] * 5, 1), (902, [math.nan] * 6, 1), (903, [math.inf] + [0.0] * 5, 1), (904, [], 1), (905, [1.0], 1)]
    vectors = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, whitened int").repartition(4)
    fitted = whitening.fit_whitening(vectors, components=4)
    found = {r.vec_id: r for r in whitening.whiten(vectors, fitted).collect()}
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in row] for _, row, _ in good], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    assert fitted.rows == n == 302 and fitted.sums.tolist() == sums.tolist()
    assert found.keys() == {key for key, *_ in good}
    assert all(found[key].deviation == ((n * row - sums) ** 2).sum() for (key, *_), row in zip(good, x))
    centred = (x - x.astype(float).mean(axis=0)).astype(float)
    covariance = centred.T @ centred / n
    whitened = np.array([found[key].whitened for key, *_ in good])
    assert np.abs(whitened.T @ whitened / n - np.eye(4)).max() < 1e-9 and fitted.identity_error < 1e-9
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert np.allclose(fitted.explained, values[:4] / values.sum(), rtol=1e-9)
    for k in range(4):
        assert np.allclose(covariance @ fitted.vectors[:, k], values[k] * fitted.vectors[:, k], atol=1e-6 * values[0])


def test_vectors_that_do_not_vary_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [1e30, 2.0]), (4, [-1e30, 2.0])], schema)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [(0, [])] * 2
    found = whitening.whiten(line, whitening.fit_whitening(line)).collect()
    assert all(len(r.whitened) == 1 and r.deviation is None or abs(r.whitened[0]) < 1e-9 for r in found)
    assert whitening.fit_whitening(same.where("false")) is None and whitening.whiten(same, None).count() == 0
