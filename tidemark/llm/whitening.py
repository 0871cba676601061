"""Whitening of embeddings: coordinates along principal components, each with unit variance.

1. Vectors are put on a grid of 1 / `GRID`, so that all sums are exact whole numbers.
   Each distinct vector counts once: copies don't pull the components towards them.
2. Tasks add up the products of centred coordinates. Their sum is one matrix, whose size
   depends on the number of dimensions alone.
3. A Cholesky factorisation with pivoting splits that matrix. One-sided Jacobi rotations then
   make the columns of the triangular factor orthogonal: their norms give the eigenvalues,
   and the normalised columns are the components.

Defined results: a vector that is null or holds a null, NaN or infinity has no row. Neither has
one whose length is 0 or not the commonest (of equally common lengths, the greatest). Components along
which nothing varies are left out, so equal vectors alone give rows without coordinates. Entries have
to stay below 2**40 grid steps. A deviation that doesn't fit 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import staging

GRID = 256
COMPONENTS = 4
#: Whole numbers up to here are exact as doubles.
EXACT = 1 << 53
#: Products of entries up to this size can be added up as 64-bit numbers; those of larger ones are added as doubles.
LARGE = 1 << 18


@dataclass
class Whitening:
    """What whitens a grid vector x: (x - sums / n) @ directions."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        middle, rest = _middle(self.n, self.sums)
        return (x - middle).astype(float) - rest


def _middle(n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The mean as its nearest whole numbers and what is left."""
    middle = [round(s / n) for s in sums]
    return np.array(middle, dtype=np.int64), np.array([(s - n * m) / n for s, m in zip(sums, middle)])


def on_grid(vector: Column) -> Column:
    """The entries as whole numbers of grid steps, NULL for a vector that can't be used."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(values, lambda v: F.floor(v * GRID).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, size: int, parts) -> np.ndarray:
    """The sum over all rows of the matrices that `parts` makes of batches of vectors `x` with `size` entries.

    Each task adds up its own batches; their entries are then added by position.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = parts(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            lists = pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * total.shape[1], pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), lists], names=["i", "row"])

    sample = parts(np.zeros((1, size), dtype=np.int64))
    kind = "double" if sample.dtype == float else "long"
    cells = rows.select("x").mapInArrow(run, f"i long, row array<{kind}>").select("i", F.posexplode("row").alias("j", "v"))
    # Whole numbers are added as decimals, so no sum of them can overflow.
    value = F.col("v") if kind == "double" else F.col("v").cast("decimal(38,0)")
    out = np.zeros(sample.shape, dtype=object if kind == "long" else float)
    for i, j, v in cells.groupBy("i", "j").agg(F.sum(value)).toLocalIterator():
        out[i, j] = int(v) if kind == "long" else v
    return out


def products(x: np.ndarray) -> np.ndarray:
    """x.T @ x for whole numbers, exact; through doubles, which are faster, where those are exact too."""
    most = int(np.abs(x).max())
    return (x.T @ x) if most * most * len(x) >= EXACT else (x.T.astype(float) @ x.astype(float)).astype(np.int64)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to the matrix, and a column for each of its independent dimensions."""
    left, factor = matrix.astype(float), []
    least = np.finfo(float).eps * len(left) * max(np.diag(left).max(), 0)
    for _ in range(len(left)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        factor.append(column)
        left = left - np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0
    return np.array(factor).T if factor else np.zeros((len(left), 0))


def rotated(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns made orthogonal by rotations of pairs, longest column first.

    A round turns disjoint pairs at once; after a sweep of rounds every pair has met.
    """
    columns = factor.copy()
    count = columns.shape[1]
    order = np.arange(count + count % 2)
    for _ in range(60):
        largest = 0.0
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            real = (a < count) & (b < count)
            a, b = a[real], b[real]
            p, q = columns[:, a], columns[:, b]
            pp, qq, pq = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            angle = np.abs(pq) / np.maximum(np.sqrt(pp * qq), np.finfo(float).tiny)
            largest = max(largest, angle.max(initial=0))
            turn = angle > 1e-16
            slope = (qq - pp) / (2 * np.where(turn, pq, 1))
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (p - tangent * q), cosine * (tangent * p + q)
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if largest < 1e-15 * max(count, 1):
            break
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")]


def fit(distinct: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of a table of distinct grid vectors `x` with `size` entries; it has to have a row."""
    n, largest = distinct.agg(F.count("*"), F.max(F.array_max(F.transform("x", F.abs)))).first()
    sums = summed(distinct, size, lambda x: x.sum(axis=0)[None, :])[0].tolist()
    middle, left = _middle(n, sums)
    if largest < LARGE:
        # Centred by whole numbers the products stay exact; what is left of the mean is taken off at the end.
        scatter = summed(distinct, size, lambda x: products(x - middle))
        rest = np.array([s - n * m for s, m in zip(sums, middle.tolist())], dtype=object)
        covariance = ((n * scatter - np.outer(rest, rest)) / (n * n)).astype(float)
    else:
        scatter = summed(distinct, size, lambda x: ((x - middle) - left).T @ ((x - middle) - left))
        covariance = scatter / n
    columns = rotated(pivoted_cholesky(covariance))
    eigenvalues = (columns**2).sum(0)
    unit = columns / np.sqrt(eigenvalues)
    unit *= np.sign(unit[np.abs(unit).argmax(0), np.arange(unit.shape[1])]) if unit.size else 1
    directions = (unit / np.sqrt(eigenvalues))[:, :components]
    return Whitening(n, sums, directions, (eigenvalues / max(np.trace(covariance), np.finfo(float).tiny))[:components])


def identity_error(distinct: DataFrame, size: int, found: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""

    def parts(x: np.ndarray) -> np.ndarray:
        white = found.centred(x) @ found.directions
        return np.vstack((white.sum(axis=0), white.T @ white))

    if not found.directions.shape[1]:
        return 0.0
    total = summed(distinct, size, parts) / found.n
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(len(total) - 1)).max())


def deviations(x: np.ndarray, found: Whitening) -> list[int | None]:
    """Sum of (n * x - sums) ** 2 for each row, exact; None where it doesn't fit 64 bits."""
    middle, _ = _middle(found.n, found.sums)
    rest = [s - found.n * m for s, m in zip(found.sums, middle.tolist())]
    y = x - middle
    most = found.n * int(np.abs(y).max(initial=0)) + max(map(abs, rest), default=0)
    if most * most * x.shape[1] < 1 << 63:
        return ((found.n * y - np.array(rest, dtype=np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((found.n * y.astype(object) - np.array(rest, dtype=object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact.tolist()]


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector: key, n, deviation, and arrays `whitened` and `explained` by component; and `identity_error`."""
    grid = vectors.select(F.col(f"`{key}`").alias("key"), on_grid(F.col(f"`{vector}`")).alias("x")).where("x is not null")
    kind = grid.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    common = grid.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    size = common["size"]
    grid = grid.where(F.size("x") == size)
    distinct = staging.written(grid.select("x").distinct(), "distinct-vectors")
    found = fit(distinct, size, components)
    error = identity_error(distinct, size, found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            white = found.centred(x) @ found.directions
            columns = {
                "key": batch.column(0), "n": [found.n] * len(x), "deviation": pa.array(deviations(x, found), pa.int64()),
                "whitened": pa.array(list(white), pa.list_(pa.float64())),
                "explained": pa.array([found.explained] * len(x), pa.list_(pa.float64())), "identity_error": [error] * len(x),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return grid.select("key", "x").mapInArrow(run, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings; one row per vector and component."""
    rows = whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return rows.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error",
    )
