"""Sorting, top-k, newest-per-key and series-position operators.

Ties are never left to chance: every ordering ends in columns that make it
total, so results do not change with partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``order`` (sort expressions), sorted.

    Planned as a take-ordered: each task keeps its own top k and only those
    are merged, so the whole input is never sorted or gathered.
    """
    return df.orderBy(*order).limit(k)


def top_groups_by_count(df: DataFrame, key: str, k: int = 10, count_col: str = "num_trips") -> DataFrame:
    """The ``k`` groups of ``key`` with most rows (NULL is a group); ties by key ascending, NULL last."""
    counts = df.groupBy(key).agg(F.count("*").alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def best_row(df: DataFrame, order: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """Arg-max: the single first row by ``order``, optionally projected."""
    out = df.orderBy(*order).limit(1)
    return out.select(*cols) if cols else out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The whole newest row per key, newest meaning greatest ``order`` (a total order per key).

    ``max_by`` over a struct of the row aggregates map-side, so a key with a
    large share of the rows is reduced before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.max_by(row, F.struct(*[_c(o) for o in order])).alias("_r")).select("_r.*")


def last_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The last ``n`` rows per key, ``order`` giving newest first.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so at most ``n`` rows per key and task are moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def lag_features(df: DataFrame, keys: Sequence[str], time: str, col: str, n: int = 7,
                 prefix: str = "lag_") -> DataFrame:
    """Add ``lag_1 .. lag_n``: the value ``i`` rows earlier in the same series, by position."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumns({f"{prefix}{i}": F.lag(col, i).over(w) for i in range(1, n + 1)})


def sort_rows(df: DataFrame, keys: Sequence[str], descending: Sequence[bool] | None = None,
              nulls_last: bool = True) -> DataFrame:
    """Full sort by several keys with per-key direction and explicit NULL placement."""
    descending = descending or [False] * len(keys)
    order = []
    for k, d in zip(keys, descending):
        c = F.col(k)
        if d:
            order.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            order.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return df.orderBy(*order)


def first_n(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Cap a batch at ``n`` rows, by ``order`` when given."""
    return (df.orderBy(*order) if order else df).limit(n)


def key_history(df: DataFrame, key: str, value: object, cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One key's rows, projected and oldest first."""
    return df.where(F.col(key) == F.lit(value)).select(*cols).orderBy(*order)
