"""Whitening against plain numpy on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening


def test_whitening_matches_numpy(spark):
    """Correlated vectors with copies, one very common vector, and rows that take no part."""
    draw = np.random.default_rng(3)
    mix = draw.normal(size=(6, 6))
    rows = [(i, (draw.normal(size=6) @ mix).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)] + [(7, rows[7][1]), (None, rows[8][1])]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5 + [None]), (2003, [float("nan")] * 6), (2004, [float("-inf")] * 6), (2005, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "a", "b") for r in rows + odd], "vec_id long, embedding array<double>, component string, x string")
    found = whitening.whiten(table.repartition(5)).toPandas()

    x = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = (fit - total / n).T @ (fit - total / n) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert len(found) == 4 * len(rows) and (found["n"] == n).all() and found["vec_id"].isna().sum() == 4
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    signs = {}
    for r in found.dropna().itertuples():
        k = r.component - 1
        wanted = (x[int(r.vec_id)] - total / n) @ axes[:, k] / np.sqrt(values[k])
        assert signs.setdefault(k, np.sign(wanted * r.whitened)) * wanted == pytest.approx(r.whitened, abs=1e-9)
        assert r.explained == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)
        assert r.deviation == ((n * x[int(r.vec_id)] - total) ** 2).sum()


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [1.0 * i, 2.0 * i, 0.0]) for i in range(9)], schema)).toPandas()
    assert set(line["component"]) == {1} and line["explained"].iloc[0] == pytest.approx(1)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [5, 5, 5, 1, 0], [3, 3 - 1e-9, 3 - 2e-9, 1, 1], [1, 0, 0, 0, 0], [1e-3] * 5, [1e12, 1, 1e-3, 0, 0]])
def test_components_of_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.leading_components(matrix, 4)
    positive = [v for v in values[:4] if v > 1e-13 * max(values)]
    assert np.allclose(found, positive, rtol=1e-9, atol=max(values) * 1e-14)
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ axes.T - axes.T * found).max() < 1e-13 * max(values) + 1e-15


def test_large_numbers_stay_exact():
    x = np.array([[1 << 20, 3]], np.int64)
    assert whitening._squared_distances(x, 1 << 10, [5, 7]).tolist() == [((1 << 30) - 5) ** 2 + (3 * 1024 - 7) ** 2]
    assert whitening._squared_distances(x, 1 << 40, [0, 0]).tolist() == [(1 << 63) - 1]
