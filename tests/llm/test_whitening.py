"""Whitened vectors against an eigendecomposition of the whole covariance matrix."""

from __future__ import annotations

import numpy as np

from tillroll.llm.whitening import leading_axes, whiten

SCHEMA = "vec_id long, embedding array<float>, point string"


def made_up_vectors(size: int, n: int = 300) -> np.ndarray:
    rng = np.random.default_rng(3)
    return (rng.standard_normal((n, size)) * np.linspace(0.4, 1.5, size)).astype(np.float32)


def expected(vectors: np.ndarray, count: int):
    points = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    away = len(points) * points - points.sum(axis=0)
    centred = away / len(points)
    values, axes = np.linalg.eigh(centred.T @ centred / len(points))
    values, axes = values[::-1], axes[:, ::-1]
    return (away**2).sum(axis=1), centred @ axes[:, :count] / np.sqrt(values[:count]), values[:count] / values.sum()


def check(got, vectors, count):
    deviation, white, explained = expected(vectors, count)
    found = np.array([row.whitened for row in got])
    sign = np.sign((white * found).sum(axis=0))
    np.testing.assert_allclose(found * sign, white, atol=1e-8)
    np.testing.assert_allclose(got[0].explained, explained, rtol=1e-9)
    assert [row.deviation for row in got] == deviation.tolist()
    assert {row.n for row in got} == {len(vectors)}
    assert {row.identity_error < 1e-9 for row in got} == {True}


def test_equals_whole_covariance(spark):
    vectors = made_up_vectors(40)
    vectors[7] = vectors[8]  # repeated vectors count as often as they occur
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    bad = [None, [], [None] * 40, [float("nan")] * 40, [1.0] * 39 + [float("-inf")], [1.0] * 39, [3e38] * 40]
    rows += [(1000 + i, v, None) for i, v in enumerate(bad)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=12).orderBy("vec_id").collect()
    assert [row.vec_id for row in got] == list(range(300))
    check(got, vectors, 12)


def test_fewer_directions_than_components(spark):
    vectors = np.repeat(made_up_vectors(3, 50), 2, axis=1)
    got = whiten(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA), components=5).orderBy("vec_id").collect()
    assert {len(row.whitened) for row in got} == {3}
    check(got, vectors, 3)


def test_no_variance_and_no_rows(spark):
    same = whiten(spark.createDataFrame([(1, [0.5, 2.0], ""), (2, [0.5, 2.0], ""), (None, [0.5, 2.0], "")], SCHEMA)).collect()
    assert [(row.n, row.deviation, row.whitened, row.explained, row.identity_error) for row in same] == [(3, 0, [], [], 0.0)] * 3
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_axes_under_two_large_variances():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    variances = np.append([5000.0, 300.0], np.linspace(61, 52, 88))
    matrix = turn * variances @ turn.T
    values, axes = leading_axes(lambda block: matrix @ block, 90, 20)
    np.testing.assert_allclose(values, variances[:20], rtol=1e-12)
    np.testing.assert_allclose(np.abs((axes * turn[:, :20]).sum(axis=0)), 1, atol=1e-12)
