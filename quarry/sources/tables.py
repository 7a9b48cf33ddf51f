"""Parquet table access.

Every raw table is one Parquet dataset ``<root>/<name>.parquet``.  Tables with a
known schema are read with it, so types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.schemas import TABLES

# Columns that carry input order: the source file and the row's position in it.
ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, with_order: bool = False) -> DataFrame:
    """Read raw table ``name`` below ``root`` with its declared schema.

    With ``with_order`` the result gains ``_src_file`` and ``_src_row`` (file
    path and row index within the file, from Parquet file metadata), which
    together give a stable, distributed notion of input order.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if with_order:
        df = with_input_order(df)
    return df


def with_input_order(df: DataFrame) -> DataFrame:
    """Add file path and row index columns taken from the scan's file metadata."""
    return df.select("*", F.col("_metadata.file_path").alias(ORDER_FILE),
                     F.col("_metadata.row_index").alias(ORDER_ROW))


def input_order_cols() -> list[str]:
    return [ORDER_FILE, ORDER_ROW]
