"""Dealing large tables over enough tasks.

Spark derives the number of tasks from file sizes and from the number of cores, so with a
well-compressed table the rows that one task groups, sorts or joins grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that a task groups, sorts and joins in about a quarter of a gigabyte.
ROWS_A_TASK = 250_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` so that a task gets about ``ROWS_A_TASK`` rows at most, before they are grouped or joined.

    Smaller tables, for which a task for each core does, stay as they are.  The number of
    tasks is a power of two, so that tables of similar size are joined without another shuffle.
    """
    needed = -(-df.count() // ROWS_A_TASK)
    if needed <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(1 << (needed - 1).bit_length(), *keys)
