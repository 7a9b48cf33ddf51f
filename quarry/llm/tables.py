"""Reading corpus tables, cutting their texts for numpy, and numbering rows without a hot window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def numbered(df: DataFrame, keys: list[str], block: Column, order: list[Column], name: str,
             per_key: DataFrame | None = None) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each combination of ``keys``.

    ``block`` splits a key's rows into parts that are numbered side by side and
    then shifted by the row counts of the parts before them, so a key that holds
    most of the table never meets in one task.  ``df`` is evaluated twice and must
    give the same rows and blocks both times.  ``per_key`` has one row for each
    combination of keys; its other columns are added too.
    """
    df = df.withColumn("_block", block)
    counts = df.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    if per_key is not None:
        shifts = joined(shifts, per_key, keys)
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    return (joined(df.withColumn("_at", F.row_number().over(within) - 1), shifts, [*keys, "_block"])
            .withColumn(name, (F.col("_at") + F.col("_shift")).cast("long"))
            .drop("_at", "_shift", "_block"))


def joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys of which any may be null."""
    right = right.withColumnsRenamed({k: f"_right{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_right{k}"))
    return left.join(right, same).drop(*[f"_right{k}" for k in keys])


def text_slices(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches cut into slices of about ``most_bytes`` of whole texts, with A-Z lower-cased and null texts empty."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("")  # shares the letters unless a text is null
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        done = 0
        while done < batch.num_rows:
            stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + most_bytes, side="right")))
            # Only the slice is copied: a batch of long texts is large already.
            yield batch.slice(done, stop - done), pc.ascii_lower(texts.slice(done, stop - done))
            done = stop


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more than texts)."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, which never cross the bounds between texts."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    held = bounds[:-1][np.diff(bounds) > 0]
    opens[held] = inside[held]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    closes[last] = inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1
