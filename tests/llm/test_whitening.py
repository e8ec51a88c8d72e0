"""Whitening against plain double-precision linear algebra on all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from chairside.llm.whitening import refined_eigenvectors, whiten


@pytest.mark.parametrize(
    "values",
    [np.linspace(5, 1, 24), np.repeat([3.0, 1.0, 0.2], 8), np.r_[2 + 1e-9 * np.arange(12), np.linspace(1, 0.1, 12)], np.r_[4.0, np.zeros(23)]],
    ids=["apart", "equal", "nearly equal", "mostly zero"],
)
def test_eigenvectors_are_exact_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(24, 24)))[0]
    matrix = (turn * values) @ turn.T * 1e5
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1] * 1e5, rtol=0, atol=1e-9)
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-9


def table(spark, vectors, kind="long"):
    rows = [(k, None if v is None else list(v)) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"vec_id long, vector array<{kind}>").selectExpr("*", "1 component", "2 row", "3 n").repartition(3)


def test_whole_numbers_far_from_zero(spark):
    x = np.random.default_rng(5).normal(size=(400, 6)) * [900, 500, 300, 200, 100, 50]
    x = x.round().astype(int) + 10**9
    x[7] = x[8]
    rows = whiten(table(spark, [*x.tolist(), None, [], [1, None, 3, 4, 5, 6], [1, 2]]), 4).toPandas()
    assert len(rows) == 400 * 4 and (rows.n == 400).all() and rows.identity_error.max() < 1e-10
    far = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert rows.groupby("vec_id").deviation.first().tolist() == far.tolist()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(rows.groupby("component").explained.first(), values[::-1][:4] / values.sum())


def test_doubles_with_odd_entries_and_fewer_directions_than_asked_for(spark):
    x = np.random.default_rng(6).normal(size=(50, 1)) * [[1.0, 2.0, 0.0]]
    rows = whiten(table(spark, [*x.tolist(), [np.nan, 1.0, 1.0], [np.inf, 1.0, 1.0]], "double")).toPandas()
    assert len(rows) == 50 and (rows.component == 1).all() and np.isclose(rows.whitened.var(ddof=0), 1)


@pytest.mark.parametrize("vectors", [[], [None], [[4, 5]], [[4, 5]] * 3], ids=["empty", "null", "one", "equal"])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []
