"""Idempotent per-batch sink folders and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def batch_path(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/{BATCH}={batch_id}"


def init_log(spark: SparkSession, sink_dir: str, schema: T.StructType) -> None:
    """Make sure the log folder exists by writing an empty batch -1 (safe to repeat)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(batch_path(sink_dir, -1))


def write_batch(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(sink_dir, batch_id))


def read_log(spark: SparkSession, sink_dir: str, before: int | None = None) -> DataFrame:
    """All logged rows (with ``batch_id``), optionally only batches before ``before``."""
    df = spark.read.parquet(sink_dir)
    return df.where(F.col(BATCH) < before) if before is not None else df


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of Parquet files landing in ``landing_dir``, oldest first, with file path and row index.

    A batch takes all files that have landed, unless ``max_files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("_src_file"),
                                              F.col("_metadata.row_index").alias("_src_row"))


def start(stream: DataFrame, per_batch, checkpoint_dir: str, trigger: dict | None = None):
    """Start a foreachBatch query; ``trigger`` e.g. ``{"processingTime": "30 minutes"}`` or ``{"availableNow": True}``."""
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
