"""Eigenpairs and whitened embeddings against dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.llm.jacobi_davidson import leading_eigenpairs
from tripmart.llm.whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


@pytest.mark.parametrize("rows, size", [(400, 90), (3, 50), (60, 2), (1, 5)])
def test_eigenpairs_equal_the_dense_ones(rows, size):
    x = np.random.default_rng(size).standard_normal((rows, size))
    covariance = np.cov(x.T, bias=True) if rows > 1 else np.zeros((size, size))
    values, vectors = leading_eigenpairs(lambda block: covariance @ block, size, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:4], abs=1e-13)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert np.abs(covariance @ vectors - vectors * values).max() < 1e-13


def test_whitened_vectors_equal_dense_algebra(spark):
    made = np.random.default_rng(3).standard_normal((300, 12)) * np.linspace(3, 0.5, 12)
    usable = [(k, made[k % 250].tolist()) for k in range(300)] + [(5, made[9].tolist()), (None, (-made[9]).tolist())]
    bad = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11)]
    rows = spark.createDataFrame([(*row, "clash", 0) for row in usable + bad], SCHEMA).repartition(5)
    found = whitened_embeddings(rows).collect()

    x = np.floor(256 * np.array([v for _, v in usable], dtype=np.float32).astype(float))
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    z = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * len(usable) and {r["n"] for r in found} == {n}
    assert max(r["identity_error"] for r in found) < 1e-12
    for component in range(1, 5):
        own = sorted((r for r in found if r["component"] == component), key=lambda r: (r["vec_id"] or -1, r["deviation"]))
        order = sorted(range(len(usable)), key=lambda k: (usable[k][0] or -1, ((n * x[k] - sums) ** 2).sum()))
        assert [r["deviation"] for r in own] == [int(((n * x[k] - sums) ** 2).sum()) for k in order]
        got, expected = np.array([r["whitened"] for r in own]), z[order, component - 1]
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert own[0]["explained"] == pytest.approx(values[::-1][component - 1] / values.sum(), rel=1e-12)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten_gives_no_rows(spark, vectors):
    rows = spark.createDataFrame([(k, v, "", 0) for k, v in enumerate(vectors)], SCHEMA)
    assert whitened_embeddings(rows).collect() == []


def test_few_directions_give_few_components(spark):
    rows = spark.createDataFrame([(k, [float(k), 0.0, 1.0], "", 0) for k in range(5)], SCHEMA)
    assert [(r["component"], round(r["explained"], 12)) for r in whitened_embeddings(rows).collect()] == [(1, 1.0)] * 5
