"""Rendezvous hashing: each record goes to the shard that scores highest for its key.

A shard's score depends on the key and that shard alone, so one more shard takes
records only into itself, about its share of the weights, and moves no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables
from quarry.session import materialize


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard, from 0, that holds ``key``; shards get records in proportion to their weights.

    Equal keys share a shard, null ones too.  A weight of 0 keeps a shard empty.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # Upper 53 bits of the hash as a number strictly between 0 and 1.
            drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
            scores.append(F.struct((-weight / F.ln(drawn)).alias("score"), F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return -best["shard"]


def shard_documents(docs: DataFrame, weights: list[float], grown_weights: list[float] | None = None) -> DataFrame:
    """Place documents by ``doc_id``: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` a gapless place in the shard.
    ``grown_shard`` is the shard under ``grown_weights`` (by default one more shard of
    the last weight).  A null text counts as empty.  Repeated ids and null ids are
    placed like any key, each row with its own slot.  Other columns are ignored; an
    empty table gives an empty result.
    """
    grown_weights = grown_weights or [*weights, weights[-1]]
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        "doc_id", (F.length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown_weights).alias("grown_shard"),
        F.spark_partition_id().alias("_part"))
    # Stored once: the part that read a row then stays the same when slots are counted and given.
    return tables.numbered(materialize(placed), ["shard"], F.col("_part"),
                           [F.col("doc_id"), F.col("text_crc32")], "slot").drop("_part")


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents over eight equal shards, and where each would be with a ninth."""
    placed = shard_documents(tables.read(spark, root, "documents"), [1.0] * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
