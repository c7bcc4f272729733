"""Whitening against a dense eigenvalue solver on the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("values", [[9, 5, 4, 1, 0.5], [3, 3, 3, 1, 0], [1e-3] * 5, [7, 7 - 1e-9, 2, 0, 0], [4, 0, 0, 0, 0]])
def test_leading_eigenpairs(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    matrix = q @ np.diag(values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    assert found == pytest.approx([v for v in values[:4] if v], rel=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_inertia_counts():
    matrix = np.random.default_rng(2).normal(size=(30, 30))
    matrix = matrix @ matrix.T
    values = np.linalg.eigvalsh(matrix)
    form = tridiagonal(matrix)
    for shift in np.append((values[1:] + values[:-1]) / 2, [-1, values[-1] + 1]):
        assert count_above(*form, shift) == (values > shift).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(500, 12)) * np.linspace(1, 0.1, 12) + 5).astype(np.float32)
    data[100:200] = data[100]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1.0, 2.0])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(i, v, "x") for i, v in odd]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()

    x = np.floor(data.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(found) == 4 * 500
    mine = np.zeros((500, 4))
    for r in found:
        mine[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == ((n * x[r["vec_id"]] - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / centred.var(axis=0).sum())
        assert r["identity_error"] < 1e-10
    assert np.allclose(mine * np.sign(mine[0]), white * np.sign(white[0]), atol=1e-9)


def test_tables_without_directions(spark):
    for rows in ([], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], [(1, None, "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [1e9, 0.0], "x"), (2, [-1e9, 5.0], "x"), (3, [0.0, 1.0], "x")]
    assert {r["deviation"] for r in whiten(spark.createDataFrame(rows, SCHEMA)).where("vec_id = 1").collect()} == {None}
