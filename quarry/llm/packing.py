"""Packing token pieces into as few sequences of fixed capacity as possible.

The patterns by which lengths share a sequence come from the configuration linear
program over the length histogram: multiplicative weights price the lengths, a
knapsack over these prices finds the best pattern, and lengths that patterns cover
get cheaper.  The fractional numbers of patterns are rounded down; what is left is
packed by the same knapsack over the remaining counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables, tokens
from quarry.session import materialize

_PIECES = "doc_id long, piece int, start long, length long"
_PLACE = "sequence_id long, offset long"
# Pricing rounds and step of the multiplicative weights.
_ROUNDS, _STEP = 600, 0.3


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                  checksums: bool = False) -> DataFrame:
    """Token ids of ``doc_id``, ``text`` with an end id, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the odd length.  Returns
    ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers), or with ``checksums`` only their
    CRC-32, ``ids_crc32``, so that no ids leave the Python workers.  A null text is empty
    and has only its end id.  Repeated rows give repeated pieces; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokens.encoded(batches, tokenizer):
            ids, offsets = tokens.with_end(ids, offsets, end_id)
            lengths = np.diff(offsets)
            pieces = -(-lengths // capacity)
            document = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            odd = (lengths - (pieces - 1) * capacity)[document]
            start = np.where(piece > 0, odd + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, odd)
            bounds = np.concatenate([offsets[:-1][document] + start, offsets[-1:]]).astype(np.int32) * 4
            if checksums:
                raw, at = memoryview(ids.tobytes()), bounds.tolist()
                last = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())
            else:
                last = pa.BinaryArray.from_buffers(pa.binary(), len(document), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), last], ["doc_id", "piece", "start", "length", name])

    name, kind = ("ids_crc32", "long") if checksums else ("ids", "binary")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, f"{_PIECES}, {name} {kind}")


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each length to put in one sequence for the highest total price (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        if k := fitting[room]:
            worth = best[room - lengths[:k]] + prices[:k]
            top = int(worth.argmax())
            if worth[top] > best[room]:
                best[room], last[room] = worth[top], top
    counts = np.zeros(len(lengths), dtype=np.int64)
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= lengths[last[room]]
    return counts


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns (times used, count of each length) that hold exactly the pieces of a histogram.

    Work and memory depend on the capacity, not on the number of pieces.
    """
    full = histogram.get(capacity, 0)
    plan = [(full, {capacity: 1})] if full else []
    lengths = np.array(sorted(n for n, c in histogram.items() if 0 < n < capacity and c > 0), dtype=np.int64)
    left = np.array([histogram[int(n)] for n in lengths], dtype=np.int64)
    if not len(lengths):
        return plan

    def use(times: int, counts: np.ndarray) -> None:
        plan.append((times, {int(lengths[i]): int(counts[i]) for i in np.flatnonzero(counts)}))
        left[:] -= times * counts

    prices, covered = lengths / capacity, np.zeros(len(lengths))
    used: dict[bytes, float] = {}
    for _ in range(min(_ROUNDS, 20 * len(lengths))):
        pattern = best_pattern(lengths, prices, capacity)
        held = pattern > 0
        times = float((left[held] / pattern[held]).min())
        used[pattern.tobytes()] = used.get(pattern.tobytes(), 0.0) + times
        share = times * pattern / left
        covered += share
        prices = prices * np.exp(-_STEP * share)
    for pattern, times in used.items():
        if whole := int(times / max(1.0, covered.max())):
            use(whole, np.frombuffer(pattern, dtype=np.int64))
    while (there := np.flatnonzero(left)).size:
        # Long pieces are hardest to place: a price slightly above their length puts them first.
        some, have = lengths[there], left[there]
        pattern = np.minimum(best_pattern(some, (some / capacity) ** 1.05, capacity), have)
        room = capacity - int((pattern * some).sum())
        for i in range(np.searchsorted(some, room, side="right") - 1, -1, -1):
            more = min(have[i] - pattern[i], room // some[i])
            pattern[i] += more
            room -= more * some[i]
        counts = np.zeros(len(lengths), dtype=np.int64)
        counts[there] = pattern
        use(int((have[pattern > 0] // pattern[pattern > 0]).min()), counts)
    return plan


def _slots(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length and pattern: length, number of its first piece, first sequence, count a sequence, first offset."""
    rows, given, sequence = [], {}, 0
    for times, pattern in plan:
        offset = 0
        for length, count in pattern.items():
            rows.append((length, given.get(length, 0), sequence, count, offset))
            given[length] = given.get(length, 0) + times * count
            offset += length * count
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it by its ``length``.

    All other columns stay.  Offsets are gapless from 0 and no sequence exceeds
    ``capacity``.  Rows of null, zero or larger length fit nowhere: both are null.
    """
    stored = materialize(pieces.withColumn("_part", F.spark_partition_id()))
    # At most ``capacity`` rows reach the driver.
    counted = stored.where(F.col("length").between(1, capacity)).groupBy("length").count().collect()
    slots = _slots(plan_patterns({r["length"]: r["count"] for r in counted}, capacity))
    starts = (slots[:, 0] << 48) + slots[:, 1]

    @F.pandas_udf(_PLACE)
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        fits = length.between(1, capacity).to_numpy()
        wanted = (length.where(fits, 0).to_numpy(np.int64) << 48) + number.to_numpy(np.int64)
        slot = slots[np.maximum(np.searchsorted(starts, wanted, side="right") - 1, 0)] if len(slots) else np.ones((len(fits), 5), np.int64)
        after = number.to_numpy(np.int64) - slot[:, 1]
        out = pd.DataFrame({"sequence_id": slot[:, 2] + after // slot[:, 3],
                            "offset": slot[:, 4] + after % slot[:, 3] * slot[:, 0]}, dtype="Int64")
        out[~fits] = pd.NA
        return out

    rows = tables.numbered(stored, ["length"], F.col("_part"), [F.monotonically_increasing_id()], "_number")
    return rows.withColumn("_place", place("length", "_number")).select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")], "_place.sequence_id", "_place.offset")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands when they are packed into sequences of 1024 tokens."""
    return pack_pieces(cut_documents(tables.read(spark, root, "documents"), tokens.default_tokenizer(), checksums=True))
