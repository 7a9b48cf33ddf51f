"""Exact top scores by a table of distances to pivots.

For any pivot p, |d(q,p) - d(c,p)| is at most d(q,c), so many pivots give a good lower
bound of the distance from query to candidate and with it an upper bound of their
inner product.  Candidates are scored in the order of their bounds until the next
bound is below the scores found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables, vector_blocks

# Pivots of a block, queries whose bounds are held at once, and candidates scored before the first look at the bounds.
_PIVOTS, _QUERIES, _FIRST = 32, 128, 64


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * (vectors @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; those beyond 64 bits become the nearest 64-bit integer."""
    if len(vectors) and np.abs(vectors).max() * np.abs(query).max() * len(query) >= 1 << 53:
        exact = [sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors]
        return np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in exact], dtype=np.int64)
    return (vectors @ query).astype(np.int64)


def _best_by_bound(high: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and products that may be among the ``k`` highest, given upper bounds of all products."""
    order = np.argsort(-high)
    order = order[:np.searchsorted(-high[order], np.inf)]  # a bound of minus infinity: not a candidate
    score, done, least = np.zeros(0, np.int64), 0, -np.inf
    while done < len(order) and high[order[done]] >= least:
        step = order[done:done + max(_FIRST, done)]
        score = np.concatenate([score, _products(vectors[step], query)])
        done = len(score)
        if done >= k:
            least = np.partition(score, done - k)[done - k]
    keep = np.flatnonzero(score >= least)
    return order[keep], score[keep]


def search_by_pivots(k: int) -> vector_blocks.Search:
    """Search one block for each query's ``k`` largest inner products of whole-numbered vectors."""

    def search(q_ids, q, c_ids, c):
        pivots = c[:_PIVOTS]  # rows are dealt to blocks in turn, so these are spread over the table
        q_far, c_far = _distances(q, pivots), _distances(c, pivots)
        q_square, c_square = (q ** 2).sum(axis=1), (c ** 2).sum(axis=1)
        # Room for rounding in the distances.
        slack = 1e-6 * (np.sqrt(q_square.max()) + np.sqrt(c_square.max()) + 1)
        found = []
        for i in range(0, len(q), _QUERIES):
            apart = np.zeros((len(q[i:i + _QUERIES]), len(c)))
            for p in range(len(pivots)):
                np.maximum(apart, np.abs(q_far[i:i + _QUERIES, p, None] - c_far[:, p]), out=apart)
            squares = q_square[i:i + _QUERIES, None] + c_square
            bound = (squares * (1 + 1e-12) - np.maximum(apart - slack, 0) ** 2) / 2 + 1
            bound[q_ids[i:i + _QUERIES, None] == c_ids] = -np.inf
            for j, high in enumerate(bound):
                chosen, score = _best_by_bound(high, c, q[i + j], k)
                found.append((np.full(len(chosen), i + j), chosen, score))
        return tuple(np.concatenate(x) for x in zip(*found))

    return search


def top_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products for each row whose ``vec_id`` is divisible by ``every``.

    Every component x counts as ``floor(scale * x)``.  Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; equal scores go to the smaller vec_id.  A row is never its
    own result, nor is one that repeats its vec_id.  Vectors that are null, empty or hold
    null or non-finite components take no part; only vectors of equal length are compared.
    Fewer candidates than ``k`` give fewer rows; an empty table gives an empty result.
    """
    whole = vector_blocks.usable(vectors, zero=True).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))
    return vector_blocks.search_blocks(whole, F.col("vec_id") % every == 0, k, search_by_pivots(k), "long")


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The five highest integer products of every fiftieth embedding with all others."""
    return top_products(tables.read(spark, root, "embeddings"))
