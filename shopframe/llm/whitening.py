"""Whitening of embeddings: projection on the leading eigenvectors of their covariance.

Vectors count as whole numbers, so sums and deviations from the mean are exact.
The covariance is summed up from centred vectors in every task; only its matrix,
one row and column per dimension, reaches the driver. There it is made
tridiagonal by Householder reflections, its leading eigenvalues are found by
bisection on Sturm counts, and their vectors by inverse iteration. The few
components go back to all tasks, which project every vector on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.graph import saved

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
LARGEST = 2.0**40        # vectors with a larger entry take no part
CLUSTER = 1e-3           # eigenvalues closer than this share of the largest are one cluster
TURNS = 4                # of inverse iteration
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the entries floor(64 * c) + 1000000 as packed 64-bit integers, for all complete vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            ends = np.append(0, np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy()))
            values = column.flatten().to_numpy(zero_copy_only=False)
            fits = np.abs(values) <= LARGEST  # false for missing and non-finite entries
            wrong = np.append(0, np.cumsum(~fits))
            rows = np.flatnonzero((np.diff(ends) > 0) & (wrong[ends[1:]] == wrong[ends[:-1]]))
            numbers = np.floor(SCALE * np.where(fits, values, 0)).astype(np.int64) + SHIFT
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)),
                 pa.array([numbers[ends[i]:ends[i + 1]].tobytes() for i in rows], pa.binary())], names=["vec_id", "x"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        pack, "vec_id long, x binary")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, size)


def summed(fitted: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the small matrix that ``part`` makes of a batch's vectors.

    Tasks add up their own batches, and each row of the matrix is added up apart.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch.column(0), size)) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([x.tobytes() for x in total])],
                                             names=["row", "sums"])

    kind = part(np.zeros((1, size), np.int64)).dtype

    def merge(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x, kind) for x in table["sums"].to_pylist())
        return pa.table({"row": table["row"][:1], "sums": pa.array([sums.tobytes()])})

    rows = (fitted.select("x").mapInArrow(add_up, "row int, sums binary").groupBy("row")
            .applyInArrow(merge, "row int, sums binary").toPandas().sort_values("row"))
    return np.stack([np.frombuffer(x, kind) for x in rows["sums"]])


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the symmetric matrix after Householder reflections, and these."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.linalg.norm(v) or 1.0
        mirrors.append(v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= v * (v @ w)
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling.

    The number of eigenvalues below x is the number of negative pivots of the
    matrix minus x; the interval around each eigenvalue is halved by that count
    until no double lies inside.
    """
    reach = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # the k-th largest has so many eigenvalues up to itself
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        pivot, below = diagonal[0] - middle, np.zeros(count, int)
        for d, e in zip(diagonal[1:], beside):
            below += pivot < 0
            pivot = d - middle - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)


def eigenvectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit vectors as columns."""
    diagonal, beside, mirrors = tridiagonal(a)
    values = leading_eigenvalues(diagonal, beside, count)
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size, scale = len(a), np.abs(band).max() or 1.0
    start, found = np.random.default_rng(1), np.zeros((len(a), count))
    for i, value in enumerate(values):
        near = found[:, :i][:, values[:i] - value < CLUSTER * scale]
        # A little beside the eigenvalue, the system has a solution, nearly parallel to the vector.
        shifted = band - (value + (i + 1) * np.finfo(float).eps * scale) * np.eye(size)
        y = start.standard_normal(size)
        for _ in range(TURNS):
            y = np.linalg.solve(shifted, y / np.linalg.norm(y))
            for _ in range(2):  # the second time removes what rounding left
                y -= near @ (near.T @ y)
        found[:, i] = y / np.linalg.norm(y)
    for k in range(len(mirrors) - 1, -1, -1):
        found[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ found[k + 1:])
    return values, found


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector projected on the leading components of all distinct vectors, with unit variance.

    ``vectors`` has vec_id and embedding (array of numbers); other columns are
    ignored. An entry c counts as x = floor(64 * c) + 1000000. Mean and
    covariance are those of the n distinct vectors x, so copies weigh nothing;
    repeated rows are projected each. Returns a row for each vector and component:
    vec_id, component (from 1, by falling eigenvalue), n, deviation (sum over the
    dimensions of (n * x - sum)^2, exact), whitened, explained (share of the
    variance) and identity_error (largest entry by which the covariance of the
    result differs from the identity).

    Vectors that are null or empty, have a null or non-finite entry or one beyond
    2^40, or differ in length from most distinct vectors (of equally frequent
    lengths the shorter counts) take no part. Components without variance are
    left out, so equal vectors only, or an empty table, give an empty result. A
    deviation beyond 64 bits stops the job.
    """
    packed = whole_vectors(vectors)
    distinct = saved(packed.select("x").distinct())
    length = F.length("x")
    most = distinct.groupBy(length.alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    nothing = vectors.sparkSession.createDataFrame([], OUTPUT)
    if most is None:
        return nothing
    n, size = most["count"], most["bytes"] // 8
    fitted = distinct.where(length == most["bytes"])
    sums = summed(fitted, size, lambda x: x.sum(0, keepdims=True))[0]

    def spread(x: np.ndarray) -> np.ndarray:
        from_mean = (n * x - sums) / n
        return from_mean.T @ from_mean / n

    covariance = summed(fitted, size, spread)
    values, directions = eigenvectors(covariance, min(components, size))
    real = values > size * np.finfo(float).eps * max(values[0], 0)
    if not real.any():
        return nothing
    weights, explained = directions[:, real] / np.sqrt(values[real]), values[real] / np.trace(covariance)

    def correlation(x: np.ndarray) -> np.ndarray:
        z = (n * x - sums) / n @ weights
        return z.T @ z / n

    error = float(np.abs(summed(fitted, size, correlation) - np.eye(len(explained))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(explained)
        for batch in batches:
            off = n * matrix(batch.column(1), size) - sums
            if len(off) and (off.astype(float)**2).sum(1).max() >= 2.0**63:
                raise OverflowError("the deviation of a vector does not fit into 64 bits")
            rows = len(off) * count
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), count), pa.int64(), from_pandas=True),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(off))), pa.array(np.full(rows, n)),
                 pa.array(np.repeat((off * off).sum(1), count)), pa.array((off / n @ weights).ravel()),
                 pa.array(np.tile(explained, len(off))), pa.array(np.full(rows, error))],
                names=[x.split()[0] for x in OUTPUT.split(", ")])

    return packed.where(length == most["bytes"]).mapInArrow(project, OUTPUT)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 16 leading components."""
    return whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
