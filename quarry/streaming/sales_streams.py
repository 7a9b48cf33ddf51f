"""Streaming de-duplication of till exports: first arrival per sale id wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clean import dedupe_keep_first
from quarry.sources.schemas import POS_SALES
from quarry.sources.tables import ORDER_FILE, ORDER_ROW
from quarry.streaming.batch_log import file_stream, init_log, read_log, start, write_batch

SALE_COLUMNS = POS_SALES.fieldNames()


def sales_dedupe_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Append the first line of every new sale id; later lines of a known id are discarded.

    Within a batch the first line is the earliest by (file name, row); across
    batches the sink itself is the record of seen ids, so no lateness limit
    applies and a replayed batch rewrites its own folder only.
    """
    init_log(spark, sink_dir, POS_SALES)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        first = dedupe_keep_first(batch, ["sale_id"], [ORDER_FILE, ORDER_ROW]).select(*SALE_COLUMNS).persist()
        # Only stored ids inside this batch's id range can clash; the range filter reaches the
        # Parquet scan, whose statistics skip files of other id ranges.
        lo, hi = first.agg(F.min("sale_id"), F.max("sale_id")).first()
        seen = read_log(spark, sink_dir, before=batch_id).select("sale_id")
        if lo is not None:
            seen = seen.where(F.col("sale_id").between(lo, hi))
        write_batch(first.join(seen, "sale_id", "left_anti").sortWithinPartitions("sale_id"), sink_dir, batch_id)
        first.unpersist()

    stream = file_stream(spark, landing_dir, POS_SALES, max_files_per_trigger)
    return start(stream, per_batch, checkpoint_dir, trigger)


def read_deduped_sales(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_log(spark, sink_dir).select(*SALE_COLUMNS)


def first_line_per_sale(pos_ordered: DataFrame) -> DataFrame:
    """Batch form: the first line per sale id in input order (file name, then row)."""
    return dedupe_keep_first(pos_ordered, ["sale_id"], [ORDER_FILE, ORDER_ROW]).select(*SALE_COLUMNS)
