"""Whitened embeddings against a plain eigendecomposition, on vectors made up for these tests."""

import numpy as np
import pytest

from lendscope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x")
                                  for i, v in enumerate(vectors)], SCHEMA)


def whitened(vectors, components=8):
    return whitening.whiten(vectors, whitening.fit(vectors, components)).orderBy("vec_id", "component").collect()


def plain(vectors, components):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return ((n * x - sums) ** 2).sum(axis=1), centred @ axes[:, :components] / np.sqrt(values[:components]), values


def test_equals_eigendecomposition_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(60, 6)) * [3, 2.5, 2, 1, .5, .02] + 7).tolist()
    bad = [None, [], [1.0] * 5, [None, *good[0][1:]], [float("nan"), *good[0][1:]], [float("inf"), *good[0][1:]]]
    rows = whitened(table(spark, good + bad + good[:3]), 4)
    kept = [*range(60), 66, 67, 68]
    deviation, want, values = plain(good + good[:3], 4)
    assert [(r.vec_id, r.component) for r in rows] == [(i, k) for i in kept for k in range(1, 5)]
    got = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [r.deviation for r in rows[::4]] == deviation.tolist()
    assert np.allclose([r.explained for r in rows[:4]], values[:4] / values.sum(), rtol=1e-10)
    assert max(r.identity_error for r in rows) < 1e-10 and {r.n for r in rows} == {63}


def test_strongly_differing_variances(spark):
    vectors = (np.random.default_rng(6).normal(size=(200, 3)) * [900, 1, 0.004]).tolist()
    rows = whitened(table(spark, vectors))
    _, want, _ = plain(vectors, 3)
    got = np.array([r.whitened for r in rows]).reshape(-1, 3)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)


@pytest.mark.parametrize("vectors, components", [
    ([[1, 2, 3], [2, 2, 5], [4, 2, 9]], 1),   # one entry never varies, the others move together
    ([[1, 2], [3, 5]], 1),                    # fewer vectors than entries
    ([[1, 2], [1, 2]], 0), ([[1, 2]], 0), ([None, []], 0), ([], 0),
])
def test_directions_without_variance_have_no_component(spark, vectors, components):
    rows = whitened(table(spark, vectors))
    assert len(rows) == len(vectors) * components
    if components:
        assert np.isclose(np.var([r.whitened for r in rows]), 1) and np.isclose(rows[0].explained, 1)
