"""Vector searches against all products in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import nearest, pivot_search


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: clusters, exact copies, null, short, zero and non-finite ones, one repeated id."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + 0.3 * draw.normal(size=8)).tolist()) for i in range(300)]
    rows[40] = (40, rows[20][1])
    rows += [(300, None), (301, []), (302, [0.0] * 8), (303, [1.0] * 7 + [None]), (304, [float("nan")] * 8),
             (305, [float("inf")] + [0.0] * 7), (306, [1.0, 2.0]), (320, [2.0, 1.0]), rows[20], (20, rows[21][1])]
    return rows


def taking_part(rows, change, zero):
    return [(i, change(np.array(v, float))) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v))]


@pytest.mark.parametrize("search, every, k, change, zero", [
    (nearest.nearest_vectors, 20, 20, lambda v: v, False),
    (pivot_search.top_products, 50, 5, lambda v: np.floor(v * 256), True)])
def test_search_matches_all_products(spark, vectors, search, every, k, change, zero):
    unique = [r for n, r in enumerate(vectors) if r[0] not in {i for i, _ in vectors[:n]}]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in unique], "vec_id long, embedding array<double>, rank string, score string")
    found = {}
    for r in search(table.repartition(3)).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    good = taking_part(unique, change, zero)
    for query, vector in good:
        if query % every == 0:
            scores = sorted((-(other * vector).sum(), i) for i, other in good if i != query and len(other) == len(vector))[:k]
            mine = sorted(found.pop(query, []))
            assert [i for _, i, _ in mine] == [i for _, i in scores] and [r for r, _, _ in mine] == list(range(1, len(scores) + 1))
            assert np.allclose([s for _, _, s in mine], [-s for s, _ in scores])
    assert not found


def test_repeated_ids_and_empty_tables(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    for search in (nearest.nearest_vectors, pivot_search.top_products):
        assert all(r.query_id != r.vec_id for r in search(table).collect())
        assert search(table.limit(0)).count() == 0


def test_large_whole_numbers_stay_exact():
    assert pivot_search._products(np.array([[2.0 ** 40, 1.0]]), np.array([2.0 ** 20, 3.0])).tolist() == [2 ** 60 + 3]
