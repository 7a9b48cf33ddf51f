"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until the links stand still: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number of
    rounds grows with the logarithm of a component's size, and the links never
    outnumber those given.  Links with a null end are ignored.
    """
    links = materialize(links.where("a is not null and b is not null and a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = _mark(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = larger.where("a != b")
        down = _with_least(larger, own=False)
        links = materialize(down.select("a", F.col("least").alias("b"))
                            .unionByName(down.select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .where("a != b").distinct())
        mark, before = _mark(links), mark
        if mark == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _with_least(links: DataFrame, own: bool = True) -> DataFrame:
    """Each link beside the smallest neighbour of its ``a`` (or ``a`` itself, where that is smaller)."""
    least = F.least(F.min("b"), F.col("a")) if own else F.min("b")
    smallest = links.groupBy("a").agg(least.alias("least")).withColumnRenamed("a", "_a")
    return links.join(smallest, F.col("a") == F.col("_a")).drop("_a")


def _mark(links: DataFrame) -> tuple:
    """Two sums that change when the links do."""
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(hashed, 20)), F.sum(hashed.bitwiseAND((1 << 20) - 1))).first())
