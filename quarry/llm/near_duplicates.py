"""Near-duplicate documents by SimHash fingerprints, joined with themselves along a binary trie.

Two fingerprints that differ in at most ``most`` bits are equal in one of ``most + 1``
blocks of bits, so fingerprints meet in one task for each block value.  There, a trie
over the bits is joined with itself: pairs of nodes are followed downwards together,
differing bits add up, and a pair is dropped once they exceed ``most``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables
from quarry.operators.components import connected_components
from quarry.session import materialize

_SEED = 42
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None, None]
# Fingerprints of one block value that a task joins at once; more are split by their next bits.
_TOGETHER = 1 << 15
# Node pairs followed at a time, and the product of node sizes from which their members are compared one by one.
_FRONTIER, _LEAVES = 1 << 17, 64


def simhash(text: str, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a text: bit k is 1 if it is set in over half of the shingles' hashes.

    Shingles are runs of words, A-Z in lower case, repeats included; a text of fewer
    words is one shingle, and a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(_SEED)), dtype=np.uint64)
    # Add up one bit of each byte in all eight bytes at once; 255 of them can't overflow.
    padded = np.zeros((-(-len(hashes) // 255), 255), dtype=np.uint64)
    padded.reshape(-1)[:len(hashes)] = hashes
    sums = ((padded >> _SHIFTS) & _LANES).sum(axis=2, dtype=np.uint64)
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int.from_bytes(np.packbits((counts * 2 > len(hashes)).T, axis=1, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer); a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py() or "", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def close_pairs(keys: np.ndarray, bounds: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``keys`` that differ in at most ``most`` bits and lie in one group.

    ``bounds`` are the groups' limits; each group's keys are sorted and distinct.
    """
    starts, ends = bounds[:-1].astype(np.int64), bounds[1:].astype(np.int64)
    keep = ends - starts > 1
    starts, ends = starts[keep], ends[keep]
    stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    found: list[np.ndarray] = []
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > _FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a, b = nodes[1] - nodes[0], nodes[3] - nodes[2]
        leaf = (a * b <= _LEAVES) | (bit < 0)
        if leaf.any():
            found.append(_members(keys, nodes[:, leaf], most))
            nodes = nodes[:, ~leaf]
        if nodes.shape[1]:
            stack.append((bit - 1, _children(keys, nodes, bit, most)))
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pairs[0], pairs[1]


def _members(keys: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    a_from, a_to, b_from, b_to, _ = nodes
    width = b_to - b_from
    count = (a_to - a_from) * width
    of = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    first, second = a_from[of] + at // width[of], b_from[of] + at % width[of]
    near = (first < second) & (np.bitwise_count(keys[first] ^ keys[second]) <= most)
    return np.stack([first[near], second[near]])


def _middle(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """The first position from ``low`` to ``high`` whose key has the bit set."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        at = (low + high) // 2
        one = (keys[np.minimum(at, len(keys) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & one, at, high)
        low = np.where(open_ & ~one, at + 1, low)
    return low


def _children(keys: np.ndarray, nodes: np.ndarray, bit: int, most: int) -> np.ndarray:
    a_from, a_to, b_from, b_to, apart = nodes
    a_mid, b_mid = _middle(keys, a_from, a_to, bit), _middle(keys, b_from, b_to, bit)
    itself = a_from == b_from
    children = np.concatenate([
        np.stack([a_from, a_mid, b_from, b_mid, apart]), np.stack([a_mid, a_to, b_mid, b_to, apart]),
        np.stack([a_from, a_mid, b_mid, b_to, apart + 1]),
        np.stack([a_mid, a_to, b_from, b_mid, apart + 1])[:, ~itself]], axis=1)
    return children[:, (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= most)]


def _least_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest that the pairs connect it to."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _rotated(fingerprint: Column, places: int) -> Column:
    if not places:
        return fingerprint
    return F.shiftleft(fingerprint, places).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - places))


def fingerprint_links(classes: DataFrame, most: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in at most ``most`` bits.

    ``classes`` has distinct ``fingerprint`` values and a ``node`` for each.  Fingerprints
    that a task finds connected are linked to the smallest of them, not pair by pair,
    so there are at most ``most + 1`` links a fingerprint, times the splits of a crowded
    block value.
    """
    width = 64 // (most + 1)
    turned = classes.select("node", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), _rotated(F.col("fingerprint"), k * width).alias("key")) for k in range(most + 1)])).alias("_k")
    ).select("node", "_k.*").withColumn("value", F.shiftrightunsigned("key", 64 - width))
    # A crowded value is split by its next bits: each part meets itself and the parts within reach.
    crowded = (turned.groupBy("block", "value").count().where(F.col("count") > _TOGETHER)
               .select("block", "value", F.least(F.ceil(F.log2(F.col("count") / _TOGETHER)) + 1, F.lit(10)).cast("int").alias("bits")))
    part = F.expr(f"shiftrightunsigned(shiftleft(key, {width}), 64 - bits)")
    other = F.filter(F.sequence(F.lit(0).cast("long"), F.expr("shiftleft(1L, bits) - 1")),
                     lambda p: F.bit_count(p.bitwiseXOR(F.col("_part"))) <= most)
    parted = (turned.join(crowded, ["block", "value"], "left").withColumn("_part", part)
              .withColumn("_other", F.explode(F.when(F.col("bits").isNull(), F.array(F.lit(0).cast("long"))).otherwise(other)))
              .select("node", "key", F.xxhash64("block", "value", F.coalesce(F.least("_part", "_other"), F.lit(0)),
                                                F.coalesce(F.greatest("_part", "_other"), F.lit(0))).alias("unit")))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            last = np.searchsorted(frame["unit"].to_numpy(), frame["unit"].iloc[-1]) if len(frame) else 0
            if last:
                yield links(frame[:last])
            rest = frame[last:]
        if rest is not None and len(rest):
            yield links(rest)

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        unit, key, node = (frame[c].to_numpy() for c in ("unit", "key", "node"))
        order = np.lexsort([key.view(np.uint64), unit])
        unit, key, node = unit[order], key[order].view(np.uint64), node[order]
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(unit)) + 1, [len(unit)]])
        label = _least_reached(len(unit), *close_pairs(key, bounds, most))
        joined = np.flatnonzero(label != np.arange(len(unit)))
        return pd.DataFrame({"a": node[joined], "b": node[label[joined]]})

    return parted.repartition("unit").sortWithinPartitions("unit").mapInPandas(join, "a long, b long")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, most: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest doc_id reachable over links.

    Documents link when their fingerprints differ in at most ``most`` bits.  Equal
    fingerprints are one node, so copies are never paired.  Empty, null and wordless
    texts share fingerprint 0 and link like others.  Each row counts, repeated doc_ids
    too; other columns are ignored; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(fingerprint_links(classes, most)).withColumnRenamed("node", "_node")
    named = classes.join(components, F.col("node") == F.col("_node"), "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_components(tables.read(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
