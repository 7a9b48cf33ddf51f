"""Nearest vectors by inner product: 8-bit tiles with error bounds, then exact scores of what they leave.

Each vector is rounded to 8-bit multiples of its own step.  The product of two
rounded blocks gives all scores within a known error, and only pairs that may still
be among a query's best are scored again in double precision.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables, vector_blocks

# Candidates multiplied at a time.
_TILE = 4096


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (as floats, for fast products), their step, and the sum of their sizes, per row."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    values = np.rint(vectors / step).astype(np.int8).astype(np.float32)
    return values, step[:, 0], np.abs(values).sum(axis=1, dtype=np.float64)


def _tile(queries: tuple, candidates: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Approximate products and the most by which each may be off."""
    (q, q_step, q_sum), (c, c_step, c_sum) = queries, candidates
    product = np.zeros((len(q), len(c)))
    for at in range(0, q.shape[1], 1024):  # sums of 1024 products of 8-bit values are exact in 32-bit floats
        product += q[:, at:at + 1024] @ c[:, at:at + 1024].T
    steps = q_step[:, None] * c_step
    off = steps * ((q_sum[:, None] + c_sum) * 0.5 + q.shape[1] * 0.25)
    return product * steps, off * (1 + 1e-9)


def nearest_in_block(k: int) -> vector_blocks.Search:
    """Search one block for each query's ``k`` largest inner products, in double precision."""

    def search(q_ids, q, c_ids, c):
        rounded_queries = _rounded(q)
        sure = np.full((len(q), k), -np.inf)  # the k best lower bounds so far
        kept = []
        for at in range(0, len(c), _TILE):
            near, off = _tile(rounded_queries, _rounded(c[at:at + _TILE]))
            near[q_ids[:, None] == c_ids[at:at + _TILE]] = -np.inf
            low = np.concatenate([sure, near - off], axis=1)
            sure = np.partition(low, low.shape[1] - k, axis=1)[:, -k:]
            query, found = np.nonzero((near + off >= sure.min(axis=1, keepdims=True)) & (near > -np.inf))
            kept.append((query, found + at, (near + off)[query, found]))
        query, found, high = (np.concatenate(x) for x in zip(*kept))
        left = high >= sure.min(axis=1)[query]
        query, found = query[left], found[left]
        score = np.concatenate([np.zeros(0), *[(q[query[i:i + 65536]] * c[found[i:i + 65536]]).sum(axis=1)
                                               for i in range(0, len(query), 65536)]])
        return query, found, score

    return search


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows to each row whose ``vec_id`` is divisible by ``every``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is the inner product in double precision; equal ones go to the smaller
    vec_id.  A row is never its own neighbour, nor is one that repeats its vec_id.
    Vectors that are null, empty, zero or hold null or non-finite components take no
    part; only vectors of equal length are compared.  Fewer candidates than ``k`` give
    fewer rows; an empty table gives an empty result.
    """
    return vector_blocks.search_blocks(vector_blocks.usable(vectors, zero=False), F.col("vec_id") % every == 0, k,
                                       nearest_in_block(k), "double")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return nearest_vectors(tables.read(spark, root, "embeddings"))
