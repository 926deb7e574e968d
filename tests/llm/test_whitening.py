"""Whitening against numpy's eigenvectors, over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")


def test_components_equal_eigenvectors(spark):
    random = np.random.default_rng(1)
    vectors = (random.normal(0, 0.2, (90, 12)) @ random.normal(0, 1, (12, 12))).astype(np.float32)
    odd = [(200, None, ""), (201, [0.5] * 11 + [None], ""), (202, [float("nan")] * 12, ""), (203, [float("inf")] * 12, ""),
           (204, [], ""), (205, [1.0, 2.0], "")]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    twice = rows[3]
    found = whitening.whiten_embeddings(frame(spark, [*rows, twice, *odd])).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[3]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :8] / np.sqrt(values[:8])
    assert len(found) == 8 * 91 and set(found.vec_id) == set(range(90))
    assert (found.n == n).all() and found.identity_error.max() < 1e-10
    for component, group in found.groupby("component"):
        group = group.drop_duplicates("vec_id").sort_values("vec_id")
        expected = white[:90, component - 1]
        sign = np.sign(expected @ group.whitened)
        assert np.allclose(group.whitened, sign * expected, atol=1e-8)
        assert np.allclose(group.explained, values[component - 1] / values.sum(), rtol=1e-9)
        assert (group.deviation == np.square(n * x[:90] - sums).sum(1)).all()


@pytest.mark.parametrize("vectors, varied", [
    ([[1.0, 2.0, 3.0]], 0),                                       # one vector
    ([[1.0, 1.0], [1.0, 1.0]], 0),                                # no variance
    ([[1.0, 1.0, 0.0], [2.0, 2.0, 0.0], [4.0, 4.0, 0.0]], 1),     # a line
    (np.eye(6).tolist(), 5)])                                     # five equal variances
def test_degenerate_vectors(spark, vectors, varied):
    found = whitening.whiten_embeddings(frame(spark, [(i, v, None) for i, v in enumerate(vectors)])).toPandas()
    assert len(found) == len(vectors) * len(vectors[0])
    assert set(found[found.whitened.notna()].component) == set(range(1, varied + 1))
    assert found.identity_error.max() < 1e-10


def test_no_vectors_give_no_rows(spark):
    found = whitening.whiten_embeddings(frame(spark, []))
    assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]


def test_early_end_keeps_precision(monkeypatch):
    monkeypatch.setattr(whitening, "FULL_STEPS", 8)
    random = np.random.default_rng(2)
    rows = random.normal(0, 1, (300, 60)) * np.geomspace(1, 1e-3, 60)

    def multiply(q):
        u = rows @ q
        return np.append(u @ rows, u @ u)

    values, axes = whitening.right_singular_vectors(multiply, 60, 4)
    _, expected, right = np.linalg.svd(rows, full_matrices=False)
    assert np.allclose(values, expected[:4], rtol=1e-12)
    assert np.allclose(np.abs((axes * right[:4]).sum(1)), 1, atol=1e-12)
