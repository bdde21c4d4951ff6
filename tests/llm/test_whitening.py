"""Whitening against whole-table numpy, and the eigenvector correction against hard spectra."""

import math

import numpy as np
import pytest

from polyrisk.llm.whitening import eigen_system, whiten

COLUMNS = "vec_id long, embedding array<float>, n int, whitened string"


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.ones(30), np.repeat([3.0, 1.0, 1e-9], 10), 10.0 ** -np.arange(16), 1 + 1e-9 * np.arange(24),
    np.append(np.zeros(9), 1), np.zeros(5), np.array([2.0])])
def test_eigenvectors_have_double_precision(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen_system(matrix)
    scale = max(values.max(), 1e-300)
    assert np.abs(matrix @ vectors - vectors * found).max() < 5e-15 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 5e-15
    assert np.abs(found - np.sort(values)[::-1]).max() < 2e-14 * scale


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], COLUMNS).repartition(3)


def test_same_as_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(200, 12)) @ rng.normal(size=(12, 12)) / 9).astype(np.float32)
    good[50:60] = good[0]
    bad = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    rows = whiten(table(spark, [*good.tolist(), *bad])).collect()
    assert len(rows) == 200 * 8

    x = np.floor(good.astype(float) * 1024).astype(np.int64) + 100_000
    spread = np.cov(x.T, ddof=0)
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = (x - x.mean(0)) @ vectors / np.sqrt(values)
    got = np.zeros((200, 8))
    for row in rows:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 200 and row.identity_error < 1e-9
        assert row.deviation == sum((200 * v - s) ** 2 for v, s in zip(x[row.vec_id].tolist(), x.sum(0).tolist()))
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(spread), rel=1e-10)
    assert np.abs(got * np.sign((got * white).sum(0)) - white).max() < 1e-9


def test_tables_with_little_variance(spark):
    assert whiten(table(spark, [None, [math.nan]])).collect() == []
    same = whiten(table(spark, [[0.5, 0.25]] * 3)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.identity_error is None for r in same)
    flat = whiten(table(spark, [[0.0, 1.0], [1.0, 1.0]])).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(r.whitened)) for r in flat) == [
        (0, 1, 1.0), (0, 2, None), (1, 1, 1.0), (1, 2, None)]
    large = whiten(table(spark, [[3e6] * 3, [-3e6] * 3] * 2)).collect()  # deviations above 64 bits
    assert len(large) == 12 and all(r.deviation is None for r in large)
