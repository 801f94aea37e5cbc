"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from tallyframe.llm.whitening import bidiagonal, principal_directions, whiten

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("kind", ["random", "graded", "equal", "pairs", "low rank", "one column"])
def test_directions_equal_a_dense_solver(kind):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(40, 40))
    if kind == "graded":
        a = a * 10.0 ** -np.arange(0, 10, 0.25)
    if kind == "equal":
        a = np.linalg.qr(a)[0]
    if kind == "pairs":
        u, v = np.linalg.qr(a)[0], np.linalg.qr(rng.normal(size=(40, 40)))[0]
        a = u @ np.diag(np.repeat(np.arange(20, 0, -1), 2)) @ v
    if kind == "low rank":
        a = a[:, :7] @ rng.normal(size=(7, 40))
    if kind == "one column":
        a = a[:, :1]
    r = np.linalg.qr(a, mode="r")
    squares, directions = principal_directions(r)
    want = np.linalg.svd(r, compute_uv=False) ** 2
    assert np.allclose(squares, want, rtol=1e-11, atol=1e-14 * want[0])
    assert np.allclose(directions.T @ directions, np.eye(r.shape[1]), atol=1e-10)
    assert np.allclose(np.linalg.norm(a @ directions, axis=0) ** 2, want, rtol=1e-9, atol=1e-12 * want[0])


def test_bidiagonal_keeps_singular_values():
    a = np.random.default_rng(4).normal(size=(9, 9))
    diagonal, upper, right = bidiagonal(a)
    b = np.diag(diagonal) + np.diag(upper, 1)
    assert np.allclose(b.T @ b, right.T @ a.T @ a @ right)


def test_equals_the_covariance_method(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) / 10).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(40)).toPandas()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 700)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :32]
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape == (700, 32)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    one = got[got.component == 1].set_index("vec_id").sort_index()
    assert one.deviation.tolist() == ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert (one.n == 700).all() and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:32] / values.sum())


def test_odd_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0])], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, []), (2, [])], SCHEMA)).count() == 0
    rows = whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 1.0]), (None, [1.0, 2.0]), (2, [1.0, 1.0])], SCHEMA)).collect()
    assert sorted(r.vec_id or 0 for r in rows) == [0, 1, 2, 2] and {r.n for r in rows} == {4}
