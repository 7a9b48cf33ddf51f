"""Gradient-boosted regression trees for tables of many rows.

Every feature is cut into at most ``BINS`` bins by its quantiles, and a row becomes a few
bytes: its bins and what the trees so far leave of its label.  Each level of a tree is one
Spark job, in which tasks add up rows and residuals by bin, so the driver only sees sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package

BINS = 32
# Sums are taken by several features at once as long as their bins make no more combinations than this.
_COMBINATIONS = BINS * BINS
_ROWS_A_BLOCK = 65_536
# A task passes over this many rows in about a tenth of a second.
_ROWS_A_TASK = 1_000_000
# Residuals are stored anew after this many trees; in between, tasks subtract the newest trees themselves.
_TREES_A_STORE = 5
_NO_SPLIT = 255


class Tree(NamedTuple):
    """A full binary tree: rows whose feature is above the node's limit go right.  Nodes stand level by level."""

    feature: list[int]
    limit: list[float]
    leaf: list[float]


def _places(columns: Sequence[np.ndarray], feature: Sequence[int], limit: Sequence[float]) -> np.ndarray:
    """Place of each row in the level below the given nodes, from the left."""
    place = np.zeros(len(columns[0]), np.uint8)
    first, width = 0, 1
    while first < len(feature):
        right = np.zeros(len(place), bool)
        for k in range(width):
            right |= (columns[feature[first + k]] > limit[first + k]) & (place == k)
        place = place * np.uint8(2) + right
        first, width = first + width, 2 * width
    return place


class BoostedTrees:
    """A fitted model: ``base`` plus the leaves a row falls into.  Missing values go where the largest go."""

    def __init__(self, features: Sequence[str], base: float, trees: Sequence[Tree]):
        self.features, self.base, self.trees = list(features), base, list(trees)

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with a column ``prediction``."""
        ship_package(df.sparkSession)
        base, trees = self.base, self.trees

        def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in batches:
                columns = [c.fillna(np.inf).to_numpy() for c in batch]
                yield pd.Series(sum((np.take(t.leaf, _places(columns, t.feature, t.limit)) for t in trees), np.full(len(batch[0]), base)))

        # Declared so, it is computed once a row, not again wherever a later step uses the prediction.
        predicted = F.pandas_udf(predict, "double").asNondeterministic()
        return df.withColumn("prediction", predicted(*[F.col(c).cast("double") for c in self.features]))

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        rows = [(n, self.features, self.base, *t) for n, t in enumerate(self.trees)]
        schema = "tree int, features array<string>, base double, feature array<int>, threshold array<double>, leaf array<double>"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(path: str) -> BoostedTrees:
        rows = SparkSession.active().read.parquet(path).orderBy("tree").collect()
        return BoostedTrees(rows[0]["features"], rows[0]["base"], [Tree(r["feature"], r["threshold"], r["leaf"]) for r in rows])


def _held(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of about ``_ROWS_A_BLOCK`` rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _ROWS_A_BLOCK:
            yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]
            held, rows = [], 0
    if rows:
        yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]


def _ranked(step: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each block's sorted columns, the middle value of every ``step`` rows."""
    for columns in _held(batches):
        yield pa.record_batch({"ranked": [np.sort(np.array(columns), axis=1)[:, step // 2::step].tobytes()]})


def _edges(df: DataFrame, rows: int) -> list[np.ndarray]:
    """Per column, increasing values between its bins; frequent values leave more bins to the others.  All rows are ranked."""
    step = min(_ROWS_A_BLOCK // 64, 1 + rows // 100_000)
    parts = [np.frombuffer(r["ranked"]).reshape(len(df.columns), -1) for r in df.mapInArrow(partial(_ranked, step), "ranked binary").collect()]
    edges = []
    for column in np.concatenate(parts, axis=1):
        values, weight = np.unique(column[np.isfinite(column)], return_counts=True)
        if len(values) > 8 * BINS:
            values, weight = np.unique(np.repeat(values, weight)[::-(-int(weight.sum()) // (8 * BINS))], return_counts=True)
        while len(values) > BINS:  # join the two neighbours that hold the fewest rows
            k = int(np.argmin(weight[1:] + weight[:-1]))
            weight[k + 1] += weight[k]
            values, weight = np.delete(values, k), np.delete(weight, k)
        edges.append((values[1:] + values[:-1]) / 2)
    return edges


def _groups(edges: Sequence[np.ndarray]) -> list[list[int]]:
    """Features whose bins are counted together."""
    groups, size = [], _COMBINATIONS + 1
    for f in sorted(range(len(edges)), key=lambda f: len(edges[f])):
        size *= len(edges[f]) + 1
        if size > _COMBINATIONS:
            groups.append([])
            size = len(edges[f]) + 1
        groups[-1].append(f)
    return groups


def _to_blocks(edges: list[np.ndarray], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows: bins by feature, and labels (the last column)."""
    for *columns, label in _held(batches):
        bins = np.array([np.searchsorted(e, c) for e, c in zip(edges, columns)], np.uint8)
        yield pa.record_batch({"bins": [bins.tobytes()], "label": [label.tobytes()]})


def _arrays(n_features: int, row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["bins"], np.uint8).reshape(n_features, -1), np.frombuffer(row["label"])


def _without(trees: Sequence[Tree], block: tuple) -> tuple:
    """The block with what ``trees`` predict taken from its residuals."""
    bins, residual = block
    for t in trees:
        residual = residual - np.take(t.leaf, _places(bins, t.feature, t.limit))
    return bins, residual


def _sums(sizes: list[int], groups: list[list[int]], newest: Sequence[Tree], nodes: Tree, blocks: Iterable[tuple]) -> Iterator[np.ndarray]:
    """Rows and residuals by node of the level below ``nodes``, feature and bin."""
    width = len(nodes.feature) + 1
    spans = [int(np.prod([sizes[f] for f in g])) for g in groups]
    by_group = [np.zeros((2, width * s)) for s in spans]
    for block in blocks:
        bins, residual = _without(newest, block)
        place = _places(bins, nodes.feature, nodes.limit).astype(np.uint16)
        # One pass adds up both: ``unit`` is a power of two over twice any sum of residuals, so whole units count rows.
        unit = 2.0 ** np.ceil(np.log2(2 * np.abs(residual).sum() + 1) + 1)
        weights = residual + unit
        for total, span, members in zip(by_group, spans, groups):
            at = place
            for f in members:
                at = at * np.uint16(sizes[f]) + bins[f]
            both = np.bincount(at, weights, width * span)
            rows = np.rint(both / unit)
            total[0] += rows
            total[1] += both - rows * unit
    sums = np.zeros((2, width, len(sizes), BINS))
    for total, members in zip(by_group, groups):
        cube = total.reshape(2, width, *[sizes[f] for f in members])
        for axis, f in enumerate(members):
            others = tuple(a + 2 for a in range(len(members)) if a != axis)
            sums[:, :, f, :sizes[f]] = cube.sum(axis=others)
    yield sums


def _best_split(sums: np.ndarray, order: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Feature and last bin on the left of the split that explains most, and rows and residuals on each side."""
    whole = sums[:, 0].sum(axis=-1)
    left = np.cumsum(sums[:, order], axis=-1)
    right = whole[:, None, None] - left
    real = (left[0] > 0) & (right[0] > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(real, left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0], 0.0)
    k, b = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[k, b] <= 0:
        return 0, _NO_SPLIT, np.array([whole, [0.0, 0.0]])
    return int(order[k]), int(b), np.array([left[:, k, b], right[:, k, b]])


def _grow(blocks: RDD, sizes: list[int], groups: list[list[int]], newest: list[Tree], depth: int, rate: float, rng: np.random.Generator) -> Tree:
    """The next tree over bins, one job a level."""
    nodes, sides = Tree([], [], []), []
    for _ in range(depth):
        sums = sum(blocks.mapPartitions(partial(_sums, sizes, groups, list(newest), nodes)).collect())
        splits = [_best_split(sums[:, n], rng.permutation(len(sizes))) for n in range(sums.shape[1])]
        nodes = Tree(nodes.feature + [s[0] for s in splits], nodes.limit + [s[1] for s in splits], [])
        sides = [side for s in splits for side in s[2]]
    return nodes._replace(leaf=[float(rate * total / rows) if rows else 0.0 for rows, total in sides])


def fit_boosted_trees(df: DataFrame, features: Sequence[str], label: str, n_trees: int, rate: float, depth: int, seed: int) -> BoostedTrees:
    """Fit trees of ``depth`` levels to squared error, each to what ``rate`` times those before it leave.

    ``df`` is read twice, so it should be stored.  ``seed`` decides between equally good splits.
    """
    if not 1 <= depth <= 6:
        raise ValueError("depth must be from 1 to 6")
    rows, base = df.agg(F.count(label), F.avg(F.col(label).cast("double"))).first()
    if not rows:
        raise ValueError("no rows to fit a model to")
    ship_package(df.sparkSession)
    numbers = df.where(F.col(label).isNotNull()).select(*[F.col(c).cast("double").alias(c) for c in features], (F.col(label).cast("double") - base).alias("_label"))
    edges = _edges(numbers.drop("_label"), rows)
    groups, sizes = _groups(edges), [len(e) + 1 for e in edges]
    packed = numbers.coalesce(-(-rows // _ROWS_A_TASK)).mapInArrow(partial(_to_blocks, edges), "bins binary, label binary")
    blocks = packed.rdd.map(partial(_arrays, len(edges))).persist(StorageLevel.MEMORY_AND_DISK)
    rng = np.random.default_rng(seed)
    trees, newest, before = [], [], None
    try:
        for _ in range(n_trees):
            tree = _grow(blocks, sizes, groups, newest, depth, rate, rng)
            if before is not None:
                before.unpersist()
                before = None
            trees.append(tree)
            newest.append(tree)
            if len(newest) == _TREES_A_STORE:
                before, blocks = blocks, blocks.map(partial(_without, newest)).persist(StorageLevel.MEMORY_AND_DISK)
                newest = []
    finally:
        blocks.unpersist()
        if before is not None:
            before.unpersist()
    value = lambda f, b: float(edges[f][int(b)]) if b != _NO_SPLIT else float("inf")
    return BoostedTrees(features, base, [t._replace(limit=[value(f, b) for f, b in zip(t.feature, t.limit)]) for t in trees])
