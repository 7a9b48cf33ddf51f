"""Searching vectors block by block: a query set against all rows, each pair of blocks in one task.

Vectors travel as blocks of bounded size, one row each, so a join pairs thousands of
vectors at a time and only the best of each pair of blocks leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "ids binary, vectors binary, size int"

# Takes query ids and vectors, candidate ids and vectors; gives positions of queries and
# candidates and their scores, with every query's best ``k`` among them.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null or empty vectors and those with a null or
    non-finite component, and without zero vectors unless ``zero``."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    return rows.where(kept if zero else kept & F.exists("embedding", lambda x: x != 0))


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Rows as blocks of up to ``most`` vectors of one ``size``."""

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}
        for frame in frames:
            for size, group in frame.groupby(frame["embedding"].map(len)):
                held = waiting.setdefault(size, [])
                held.extend(zip(group["vec_id"], group["embedding"]))
                while len(held) >= most:
                    yield block(size, held[:most])
                    del held[:most]
        for size, held in waiting.items():
            if held:
                yield block(size, held)

    def block(size: int, held: list) -> pd.DataFrame:
        ids, vectors = zip(*held)
        return pd.DataFrame({"ids": [np.array(ids, np.int64).tobytes()], "vectors": [np.stack(vectors).astype(np.float64).tobytes()],
                             "size": [size]})

    return rows.mapInPandas(gather, _BLOCK)


def search_blocks(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str,
                  query_block: int = 2048, candidate_block: int = 16384) -> DataFrame:
    """Each query's ``k`` highest scores over all rows but its own, ties to the smaller vec_id.

    Rows are dealt to blocks in turn, and every candidate block is read once for each
    query block.  Vectors of different lengths are not compared.
    """
    rows = vectors.withColumn("_query", is_query)
    count = vectors.count()
    spread = max(1, -(-count // candidate_block))
    groups = max(1, -(-rows.where("_query").count() // query_block))
    cut = lambda df, n, most: _blocks(df.select("vec_id", "embedding").repartition(n), most)
    queries = cut(rows.where("_query"), groups, 2 * query_block).withColumn("group", F.monotonically_increasing_id())
    queries = queries.select("group", "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    candidates = cut(rows, spread, 2 * candidate_block)

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                q_ids, c_ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                q = np.frombuffer(row.query_vectors, np.float64).reshape(len(q_ids), -1)
                c = np.frombuffer(row.vectors, np.float64).reshape(len(c_ids), -1)
                at, found, score = search(q_ids, q, c_ids, c)
                yield highest(pd.DataFrame({"query_id": q_ids[at], "vec_id": c_ids[found], "score": score}))

    def highest(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found[found.groupby("query_id").cumcount() < k]

    # Every row is a pair of whole blocks; there are as many as block pairs, never as vector pairs.
    pairs = candidates.join(queries, "size").repartition(spread * groups)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(best, f"query_id long, vec_id long, score {score_type}")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
