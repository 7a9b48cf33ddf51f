"""Whitening of embeddings: projections on their leading principal components, scaled to unit variance.

Tasks sum the moments of the vectors; the covariance, whose size depends on the
vectors' length alone, is solved on the driver by spectrum slicing.  How many pivots of
the shifted matrix's LDL^T factors are positive tells how many eigenvalues lie above the
shift, so bisection isolates each one and proves its number; Rayleigh quotient iteration
then finds it with its vector to full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables
from quarry.session import fresh_subdir

_MOMENTS = "rows long, at int, total decimal(38,0)"
_OUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if (length := np.linalg.norm(mirror)) > 0:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def _number_above(diagonal: np.ndarray, beside: np.ndarray, shift: float, tiny: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    pivot, above = 1.0, 0
    for value, squared in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = value - squared / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    The largest entry of each vector is positive.  Equal eigenvalues get orthogonal
    vectors.  Those that are zero up to rounding are left out.
    """
    size = len(matrix)
    values, vectors = [], np.zeros((0, size))
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    close, tiny = norm * size * 1e-15, norm * 1e-30 + 1e-300
    diagonal, beside = _tridiagonal(matrix)
    above = lambda shift: _number_above(diagonal, beside, shift, tiny)
    draw = np.random.default_rng(0)

    def apart(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):  # once more for what rounding left
            vector = vector - vectors.T @ (vectors @ vector)
        return vector / np.linalg.norm(vector)

    def iterate(shift: float) -> tuple[float, np.ndarray]:
        vector = apart(draw.normal(size=size))
        for step in range(12):
            # Exactly singular systems have no solution; a shift by rounding error has, and it is as good.
            solved = np.linalg.solve(matrix - (shift + tiny + abs(shift) * 1e-16) * np.eye(size), vector)
            vector = apart(solved / np.linalg.norm(solved))
            quotient = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - quotient * vector) <= close:
                break
            if step:
                shift = quotient
        return quotient, vector

    for number in range(1, min(most, size) + 1):
        low, high = close, norm * 1.01 + tiny
        if above(low) < number:
            break
        while True:
            for _ in range(6):
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            narrow = high - low <= close
            if narrow or above(low) - above(high) == 1:
                value, vector = iterate((low + high) / 2)
                if narrow or above(value + close) < number <= above(value - close):
                    break
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """Whole-numbered vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(fitted: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, 0
        for batch in batches:
            x = _matrix(batch.column("x"))
            rows += len(x)
            # Halves of the numbers, whose sums stay within 64 bits.
            total += (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows] * len(total)), pa.array(range(len(total)), pa.int32()),
                 pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], ["rows", "at", "total"])

    found = fitted.select("x").mapInArrow(add, _MOMENTS).groupBy("at").agg(F.sum("rows"), F.sum("total")).orderBy("at").collect()
    return (found[0][1] if found else 0), [int(r[2]) for r in found]


def _covariance(fitted: DataFrame, n: int, centred) -> np.ndarray:
    """Mean outer product of the rows that ``centred`` makes of each batch; as many cells as its width squared."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = centred(_matrix(batch.column("x")))
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    found = fitted.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").toArrow()
    cells = found.column(1).to_numpy() / n
    width = int(round(np.sqrt(len(cells))))
    matrix = cells.reshape(width, width)
    return (matrix + matrix.T) / 2


def _squared_distances(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """Exact sums of (n*x - total)^2; those beyond 64 bits become the largest 64-bit integer."""
    reach = n * int(max(abs(int(x.min(initial=0))), int(x.max(initial=0)))) + max(map(abs, total))
    if reach ** 2 * len(total) < 1 << 63:
        return ((n * x - np.array(total, np.int64)) ** 2).sum(axis=1)
    exact = ((x.astype(object) * n - np.array(total, object)) ** 2).sum(axis=1)
    return np.array([min(int(e), (1 << 63) - 1) for e in exact], np.int64)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened coordinates of every row's ``embedding`` on up to ``components`` principal components.

    Every entry c counts as ``x = floor(scale * c)``.  Mean and covariance are those of the
    different x vectors, each taken once, however often it repeats; a single very common
    vector has no more weight than others.  Returns for each row and component, numbered
    from 1 by falling variance: ``vec_id``, ``component``, ``n`` (different vectors),
    ``deviation`` (n squared times the squared distance to the mean, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the fitted vectors' whitened covariance is from the identity, at its worst entry).

    Rows whose vector is null, empty or holds null or non-finite entries are left out, as
    are those of another length than most different vectors have (of equally many, the
    longer).  Repeated rows and null or repeated ids give rows of their own.  There are
    fewer components where the vectors vary in fewer directions, and no rows where they
    don't vary or the table is empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where((F.size("embedding") > 0) & finite)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c * scale).cast("long")).alias("x")))
    folder = fresh_subdir(spark, "whitening")
    rows.select("x").distinct().write.parquet(folder)
    different = spark.read.schema("x array<long>").parquet(folder)
    usual = different.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], _OUT)
    fitted = different.where(F.size("x") == usual["width"])
    n, total = _moments(fitted)
    mean = np.array([t / n for t in total])
    covariance = _covariance(fitted, n, lambda x: x - mean)
    variances, axes = leading_components(covariance, components)
    if not len(variances):
        return spark.createDataFrame([], _OUT)
    explained = variances / np.trace(covariance)
    project = lambda x: (x - mean) @ (axes / np.sqrt(variances)[:, None]).T
    error = float(np.abs(_covariance(fitted, n, project) - np.eye(len(variances))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                count = len(variances)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "vec_id": batch.column("vec_id").to_pandas(integer_object_nulls=True).repeat(count),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), "n": n,
                    "deviation": _squared_distances(x, n, total).repeat(count), "whitened": project(x).ravel(),
                    "explained": np.tile(explained, len(x)), "identity_error": error}),
                    schema=_ARROW_OUT, preserve_index=False)

    return rows.where(F.size("x") == usual["width"]).mapInArrow(place, _OUT)


_ARROW_OUT = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])


def whiten_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(tables.read(spark, root, "embeddings"))
