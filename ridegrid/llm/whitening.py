"""Whitening of embeddings: principal components with unit variance.

The covariance is factored by pivoted Cholesky, and one-sided Jacobi rotations of the factor's
columns make them orthogonal.  Their squared norms are then the eigenvalues and their
directions the components, without ever rotating the covariance itself, which keeps small
eigenvalues as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries are counted in steps of 1/1024 from -100000 on; these bounds keep them exact.
STEPS, ZERO = 1024, 100_000
FARTHEST = 1 << 31


def pivoted_cholesky(matrix: np.ndarray, least: float = 1e-14) -> np.ndarray:
    """G with matrix = G @ G.T and as many columns as the matrix has rank.

    Pivots follow the largest remaining diagonal entry; those below `least` of the first are rounding.
    """
    left = np.array(matrix, float)
    factor, first = np.zeros((len(left), 0)), left.diagonal().max(initial=0.0)
    while factor.shape[1] < len(left):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least * first:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        factor = np.column_stack([factor, column])
    return factor


def orthogonal_columns(factor: np.ndarray, close: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """factor @ Q for the rotation Q that makes its columns orthogonal, by one-sided Jacobi.

    Each sweep meets every pair of columns once, in turns of pairs that share no column.
    """
    columns = np.array(factor.T)
    n = len(columns)
    seats = np.arange(n + n % 2)
    for _ in range(sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
            both = (a < n) & (b < n)
            a, b = a[both], b[both]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > close * size
            worst = max(worst, float((np.abs(xy[turn]) / size[turn]).max(initial=0.0)))
            half = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)[:, None]
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            columns[a], columns[b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= 4 * close:
            break
    return columns.T


@dataclass
class Components:
    """Unit directions, one a row, by falling variance, and what whitening needs beside them."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        """Each row of steps, less the mean, along every direction in units of its deviation."""
        return (steps - self.sums / self.n) @ self.directions.T / np.sqrt(self.variances)


def vectors(batch: pa.RecordBatch, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(rows, steps): the usable vectors of a batch and their entries as whole steps.

    A vector is usable if it is not null, has entries, and all are finite and not null; with
    `length`, also only if it has that many.
    """
    column = batch["embedding"]
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64())
    known = np.isfinite(entries.fill_null(np.nan).to_numpy(zero_copy_only=False))
    ends = np.cumsum(sizes)
    bad = np.concatenate([[0], np.cumsum(~known)])
    usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
    if length is None:
        return np.flatnonzero(usable), sizes
    rows = np.flatnonzero(usable & (sizes == length))
    values = entries.fill_null(0.0).to_numpy(zero_copy_only=False)[(ends - sizes)[rows][:, None] + np.arange(length)]
    return rows, np.clip(np.floor(values * STEPS), -FARTHEST, FARTHEST).astype(np.int64) + ZERO


def _added_up(rows: DataFrame, length: int, height: int, part: Callable[[np.ndarray], np.ndarray], whole: bool) -> np.ndarray:
    """Sum over all vectors of part(steps), a matrix of `height` rows; each task sends its own sum in rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            at, steps = vectors(batch, length)
            if len(at):
                total = total + part(steps)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(height), pa.int32()), "sums": list(total)})

    kind = "bigint" if whole else "double"
    sums = (rows.mapInArrow(add, f"line int, sums array<{kind}>").select("line", F.posexplode("sums").alias("place", "value"))
            .groupBy("line", "place").agg(F.sum("value").alias("value")).collect())
    total = np.zeros((height, max((r.place for r in sums), default=-1) + 1), np.int64 if whole else float)
    for r in sums:
        total[r.line, r.place] = r.value
    return total


def common_length(rows: DataFrame) -> int:
    """The length that most usable vectors have; 0 without any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, sizes = vectors(batch)
            found, times = np.unique(sizes[usable], return_counts=True)
            yield pa.RecordBatch.from_pydict({"length": pa.array(found, pa.int32()), "times": pa.array(times, pa.int64())})

    first = rows.mapInArrow(count, "length int, times bigint").groupBy("length").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), F.desc("length")).first()
    return first.length if first else 0


def fitted(rows: DataFrame, most: int = 8) -> Components | None:
    """The first `most` components of all usable vectors of rows(embedding).

    None without vectors.  Directions without variance are left out, so there may be fewer.  One
    matrix of the vectors' length squared reaches the driver.
    """
    length = common_length(rows)
    if not length:
        return None
    first = _added_up(rows, length, 1, lambda x: np.append(x.sum(0), len(x))[None, :], whole=True)[0]
    sums, n = first[:-1], int(first[-1])

    def scatter(steps: np.ndarray) -> np.ndarray:
        centred = steps - sums / n
        return centred.T @ centred

    covariance = _added_up(rows, length, length, scatter, whole=False) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns * columns).sum(0)
    order = np.argsort(-variances, kind="stable")[:most]
    return Components(n, sums, (columns[:, order] / np.sqrt(variances[order])).T, variances[order], float(np.trace(covariance)))


def deviations(steps: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """Sum over the entries of (n * entry - sum) squared, exact; null where it exceeds 64 bits."""
    about = ((n * (steps - sums / n)) ** 2).sum(1)
    apart = np.where((about < 9e18)[:, None], n * steps - sums, 0)
    return pa.array((apart * apart).sum(1), pa.int64(), mask=about >= 9e18)


def whitened_vectors(rows: DataFrame, most: int = 8) -> DataFrame:
    """One row for each usable vector of rows(vec_id, embedding) and component.

    Columns vec_id, component (from 1), n (vectors fitted), deviation, whitened, explained (share of
    the total variance) and identity_error: how far the covariance of the whitened values, measured
    over all vectors, is from the identity.  Vectors that are null, empty, or hold null or non-finite
    entries are left out, as are those of another length than most.  Entries count as whole steps of
    1/1024, rounded down; beyond two million they count as that.  Repeated rows count each time; other columns are ignored.  Equal
    vectors alone have no variance and give no rows, like an empty table.
    """
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fitted(rows, most)
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    length, k = len(model.sums), len(model.variances)

    def products(steps: np.ndarray) -> np.ndarray:
        values = model.whitened(steps)
        return values.T @ values

    error = float(np.abs(_added_up(rows, length, k, products, whole=False) / model.n - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, steps = vectors(batch, length)
            every = np.repeat(np.arange(len(at)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(at[every])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                 pa.array(np.full(len(every), model.n)), deviations(steps, model.sums, model.n).take(pa.array(every)),
                 pa.array(model.whitened(steps).ravel()), pa.array(np.tile(model.variances / model.total, len(at))), pa.array(np.full(len(every), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
