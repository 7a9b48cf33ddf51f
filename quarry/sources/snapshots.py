"""Partitioned Parquet tables whose loads rewrite only the partitions they touch, all at once for readers.

Every load writes its partitions to a folder of its own, then a small list of which
folder now holds which partition.  Readers follow the newest list, so during a load they
see the old table and afterwards the new one; files of other partitions stay as they are.
Nothing is deleted: folders that no list in use names can be removed at any later time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LIST = "value string, load string, fields string"


def _newest_list(spark: SparkSession, path: str) -> tuple[int, list]:
    """Number and rows of the newest list, one for each partition; -1 for a table that doesn't exist."""
    try:
        lists = spark.read.parquet(f"{path}/lists")
    except AnalysisException:
        return -1, []
    newest = lists.agg(F.max("version")).first()[0]
    return newest, lists.where(F.col("version") == newest).collect()


def read_snapshot(spark: SparkSession, path: str, column: str) -> DataFrame | None:
    """The table at ``path``, partitioned by the text column ``column``, or None if it doesn't exist or is empty."""
    _, held = _newest_list(spark, path)
    if not held:
        return None
    fields = T.StructType.fromJson(json.loads(held[0]["fields"]))
    folders = [f"{path}/data/load={r['load']}/{column}={r['value']}" for r in held]
    return spark.read.schema(fields).option("basePath", f"{path}/data").parquet(*folders).select(fields.fieldNames())


def replace_partitions(df: DataFrame, path: str, column: str, touched: Collection[str], key: str) -> None:
    """Replace the partitions ``touched`` of the table at ``path`` by the rows of ``df``, creating the table if absent.

    ``df`` may only hold rows of touched partitions; those without rows vanish.  Tasks write
    ranges of ``column`` and ``key``, so a large partition is shared between them.  Partition
    values must be usable as folder names.  Of two loads that start from the same list,
    the later one fails and changes nothing.
    """
    spark = df.sparkSession
    version, held = _newest_list(spark, path)
    load = f"v{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = Observation()
    rows = df.repartitionByRange(tasks, column, key).observe(written, F.collect_set(column).alias("values"))
    rows.write.partitionBy(column).parquet(f"{path}/data/load={load}")
    kept = [(r["value"], r["load"], df.schema.json()) for r in held if r["value"] not in touched]
    new = [(value, load, df.schema.json()) for value in written.get["values"]]
    spark.createDataFrame(kept + new, _LIST).coalesce(1).write.parquet(f"{path}/lists/version={version + 1}")
