"""Whitened embeddings against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 20), [5.0] * 12 + [1.0] * 8, [1e6, 1.0, 1e-3, 0, 0, 0], [3.0], [2, 2 - 1e-9, 1, 1 + 1e-12] * 5])
def test_components_of_known_spectra(values):
    matrix, expected = _symmetric(values), np.sort(np.array(values, float))[::-1]
    expected = expected[expected > 0][:7]
    found, vectors = whitening.principal_components(matrix, 7)
    assert len(found) == len(expected) and np.allclose(found, expected, rtol=1e-9, atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_inertia_counts_eigenvalues():
    matrix = _symmetric(range(-10, 11))
    assert [whitening.eigenvalues_above(matrix, s) for s in (-11, -0.5, 0.5, 9.5, 11)] == [21, 11, 10, 1, 0]
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((300, 6)).astype(np.float32) * [5, 3, 2, 1, 0.5, 0.2]
    data[7] = data[8]
    rows = [(i, row.tolist(), "x") for i, row in enumerate(data)]
    odd = [(900, None, None), (901, [None] * 6, "x"), (902, [float("nan")] * 6, "x"), (903, [1.0, 2.0], "x"), (904, [], "x"),
           (905, [float("inf")] + [0.0] * 5, "x"), (None, data[3].tolist(), "x"), (3, data[3].tolist(), "x")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), components=4).toPandas()
    used = np.concatenate([data.astype(np.float32).astype(float), data[[3, 3]].astype(np.float32).astype(float)])
    x = np.floor(64 * used).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    assert len(found) == 4 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    plain = found[found.vec_id.notna() & (found.vec_id != 3)].sort_values(["vec_id", "component"])
    keep = np.delete(np.arange(300), 3)
    assert np.allclose(np.abs(plain.whitened.to_numpy().reshape(-1, 4)), expected[keep], atol=1e-9)
    assert plain.deviation.to_numpy()[::4].tolist() == ((n * x - sums) ** 2).sum(axis=1)[keep].tolist()
    assert np.allclose(found.groupby("component").explained.first(), values[:-5:-1] / values.sum())


def test_without_variance_there_are_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
