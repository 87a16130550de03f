"""Whiten embeddings: rotate and scale them so that their components are uncorrelated, each of
variance one.

The covariance of all vectors is summed in tasks, about their mean. Its eigenvectors are first found
in single precision, which is fast, and then refined by matrix multiplications in double precision
(the iteration of Ogita and Aishima): each step squares the error. Where eigenvalues lie closer
together than the error so far, the step cannot tell their vectors apart; such a group is solved
again in double precision within the space that it spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Single precision is right to about 1e-7, so three squarings pass double precision.
STEPS = 4
# Eigenvalues closer than this share of the matrix's size are solved as a group.
CLOSE = 1e-6
# Components whose variance is this small a share of the whole are rounding noise.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: eigenvalues fall, and ``directions`` holds one unit vector a column."""

    count: int
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def _finite(column: str) -> Column:
    # NaN counts as greater than infinity.
    low, high = F.array_min(column).cast("double"), F.array_max(column).cast("double")
    infinite = F.lit(float("inf"))
    return (low > -infinite) & (high < infinite) & ~F.exists(column, lambda x: x.isNull())


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows that can be whitened together.

    Their vector is not null, holds finite numbers only and has the length that most vectors have,
    the greater of equally frequent ones.
    """
    vectors = vectors.where(_finite(column))
    lengths = vectors.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
    most = lengths.agg(F.max(F.struct("n", "length")).alias("most")).first()["most"]
    return vectors.where(F.size(column) == (most["length"] if most else 0))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            values = pc.list_flatten(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False)
            yield batch, values.reshape(-1, width)


def _column_sums(vectors: DataFrame, width: int, centre: np.ndarray | None = None) -> np.ndarray:
    """The sum of all vectors, and of their outer products about ``centre`` if there is one.

    Each task sends one row for every row of the result, so no task and not the driver sees more
    than a sum for each task.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 if centre is None else width + 1, width))
        for _, rows in _matrices(batches, width):
            if centre is None:
                found[0] += rows.sum(axis=0)
            else:
                rows = rows - centre
                found[0] += rows.sum(axis=0)
                found[1:] += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(len(found))), "sums": pa.array(list(found))})

    def add(table: pa.Table) -> pa.Table:
        total = pc.list_flatten(table["sums"]).to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"row": table["row"][:1], "sums": pa.array([total])})

    schema = "row long, sums array<double>"
    rows = vectors.mapInArrow(sums, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])])


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors there are, their mean and their covariance (divided by their number).

    The vectors must be ``usable`` and of one length; there must be at least one.
    """
    vectors = vectors.select(F.col(column).cast("array<double>"))
    count, width = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    mean = _column_sums(vectors, width)[0] / count
    sums = _column_sums(vectors, width, mean) / count
    # The mean was rounded; what is left of it is taken off again.
    return count, mean + sums[0], sums[1:] - np.outer(sums[0], sums[0])


def _solve_groups(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    """Part the vectors of eigenvalues that lie within ``near`` of the next one."""
    order = np.argsort(-values)
    vectors = vectors[:, order]
    edges = np.flatnonzero(-np.diff(values[order]) > near) + 1
    for group in np.split(np.arange(len(values)), edges):
        if len(group) > 1:
            basis, _ = np.linalg.qr(vectors[:, group])
            middle = values[order[group]].mean()
            inner = basis.T @ (matrix @ basis - middle * basis)
            _, turn = np.linalg.eigh((inner + inner.T) / 2)
            vectors[:, group] = basis @ turn[:, ::-1]
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors, one a column, of a symmetric matrix."""
    scale = np.abs(matrix).max() or 1.0
    matrix = matrix / scale
    _, vectors = np.linalg.eigh(matrix.astype(np.float32))
    vectors = vectors.astype(np.float64)
    unit = np.eye(len(matrix))
    for _ in range(STEPS):
        apart = unit - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        values = np.diag(turned) / (1 - np.diag(apart))
        error = np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(apart)
        gaps = values[None, :] - values[:, None]
        near = max(2 * error, CLOSE * np.linalg.norm(matrix))
        close = np.abs(gaps) <= near
        step = np.where(close, apart / 2, (turned + values * apart) / np.where(close, 1, gaps))
        vectors = _solve_groups(matrix, vectors + vectors @ step, values, near)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values)
    return values[order] * scale, vectors[:, order]


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Learn the whitening of all ``usable`` vectors; None if they do not differ or there are none.

    Vectors count as often as they come. Directions in which they do not differ cannot be whitened
    and are left out.
    """
    vectors = usable(vectors, column)
    if vectors.isEmpty():
        return None
    count, mean, spread = covariance(vectors, column)
    values, directions = eigenvectors(spread)
    total = float(np.trace(spread))
    real = values > LEAST_SHARE * total
    if not real.any():
        return None
    return Whitening(count, mean, values[real], directions[:, real], total)


def whiten(vectors: DataFrame, learned: Whitening, components: int, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: the vector's first ``components`` whitened components, or all if fewer.

    Rows whose vector is null, not finite or of another length are dropped; other columns stay, but
    for one that is named ``whitened``, which is replaced.
    """
    mean = learned.mean
    scaled = learned.directions[:, :components] / np.sqrt(learned.variances[:components])
    kept = [c for c in vectors.columns if c != "whitened"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _matrices(batches, len(mean)):
            found = (rows - mean) @ scaled
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*kept, "whitened"])

    rows = vectors.where(_finite(column) & (F.size(column) == len(mean)))
    rows = rows.select(*kept, F.col(column).cast("array<double>").alias("_vector"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(project, f"{schema}, whitened array<double>")
