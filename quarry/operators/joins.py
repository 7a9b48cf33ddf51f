"""Dimension lookups and enrichment joins.

Join strategy is left to the optimizer: a side is broadcast only when its
measured size is under Spark's broadcast threshold, otherwise the join is
sort-merge; adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def mapping_frame(spark: SparkSession, mapping: Mapping, key: str, value: str, key_type: str = "int",
                  value_type: str = "string") -> DataFrame:
    """A two-column lookup table from a small parameter mapping."""
    return spark.createDataFrame(list(mapping.items()), f"{key} {key_type}, {value} {value_type}")


def lookup_with_default(df: DataFrame, key: str, lookup: DataFrame, value: str, default, out: str | None = None,
                        lookup_key: str | None = None) -> DataFrame:
    """Add ``out`` = the looked-up ``value`` for ``key``; keys missing from the lookup (and NULL) get ``default``."""
    lookup_key = lookup_key or key
    out = out or value
    lk = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(lk, df[key] == lk["_lk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")
