"""Managed tables and dataset layers (bronze, silver, gold) as Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_layer(tables: Mapping[str, DataFrame], root: str, layer: str) -> dict[str, str]:
    """Persist named tables as ``<root>/<layer>/<name>``; returns their paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, reset: bool = False) -> None:
    """Create a Parquet catalog table if absent; ``reset`` drops and recreates it empty."""
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")


def insert_rows(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append rows by column name, then return the full table."""
    target = spark.table(name)
    rows.select(*target.columns).write.mode("append").insertInto(name)
    return spark.table(name)
