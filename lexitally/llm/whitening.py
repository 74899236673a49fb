"""Whitening vectors: turning them to uncorrelated components of equal variance.

Spark sums the scatter of the centred vectors.  A pivoted Cholesky factor of this
small matrix is then rotated, column against column, until its columns are at right
angles (one-sided Jacobi).  Their squared lengths are the scatter's eigenvalues and
their directions the principal components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.workspace import Workspace
from lexitally.sources.tables import read_table

STEPS = 256  # vectors are rounded down to 1/256
SUMMED_BY = 64  # tasks that add up the matrices of all others
LARGEST = 2.0 ** 63 - 2.0 ** 12  # what surely fits a 64-bit integer
USABLE = ("embedding IS NOT NULL AND size(embedding) > 0 AND "
          "NOT exists(embedding, c -> c IS NULL OR isnan(c) OR abs(c) = double('inf'))")
RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
          "explained double, identity_error double")


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``matrix = L @ L.T``, for a matrix without negative eigenvalues.  It
    has one column per independent direction, the strongest pivot first."""
    rest = matrix.diagonal().copy()
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    factor = np.zeros_like(matrix)
    for k in range(len(matrix)):
        pivot = rest.argmax()
        if rest[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        factor[:, k] = column / np.sqrt(rest[pivot])
        rest -= factor[:, k] ** 2
        rest[pivot] = 0
    return factor


def right_angled(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all columns are at right angles, longest first.
    Each step rotates half of the columns against the other half."""
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    half = columns.shape[1] // 2
    seats = np.arange(2 * half)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(2 * half - 1, 0)):
            i, j = seats[:half], seats[half:][::-1]
            a, b = columns[:, i], columns[:, j]
            one, two, both = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(both) / np.sqrt(np.maximum(one * two, np.finfo(float).tiny))
            worst = max(worst, skew.max())
            turn = skew > 1e-16
            ratio = (two - one)[turn] / (2 * both[turn])
            tangent = np.zeros(half)
            tangent[turn] = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
            cosine = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats[1:] = np.roll(seats[1:], 1)
        if worst < 1e-15:
            break
    return columns[:, np.argsort(-(columns ** 2).sum(0), kind="stable")][:, :factor.shape[1]]


def whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def scatter(fit: DataFrame, n: int, total: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The sum of ``y.T @ y`` over all vectors, ``y`` being a vector less the mean,
    multiplied by ``project``.  Each task sends one matrix."""
    width = project.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            if batch.num_rows:
                y = (n * whole_numbers(batch) - total) / n @ project
                yield y.T @ y

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in batch["part"].to_pylist():
                yield np.frombuffer(part).reshape(width, width)

    def adding(parts):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = sum(parts(batches), np.zeros((width, width)))
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["part"])
        return add

    sums = fit.mapInArrow(adding(multiply), "part binary").repartition(SUMMED_BY).mapInArrow(adding(unpack), "part binary")
    return sum(unpack(sums.toArrow().to_batches()), np.zeros((width, width)))


def whitened(vectors: DataFrame, space: Workspace, components: int = 4) -> DataFrame:
    """For each row of ``vectors`` (``vec_id, embedding``) and each of the first
    ``components`` principal components:

    * ``whitened``: the row's coordinate, scaled so that its variance is 1;
    * ``explained``: the component's share of all variance;
    * ``n``: the number of different vectors, from which everything is learned;
    * ``deviation``: the squared distance of the vector from the mean, in whole
      numbers, times ``n * n``; null where it doesn't fit 64 bits;
    * ``identity_error``: how far the coordinates are from being uncorrelated.

    Vectors count in steps of 1/256.  Rows whose vector is null, empty or holds null or
    non-finite numbers are left out; repeated rows get equal results and count once in
    learning.  Components without variance don't exist, so equal vectors, or a single
    one, give no rows.  All vectors must be equally long.
    """
    rows = vectors.where(USABLE).select("vec_id", F.expr(
        f"transform(embedding, c -> floor({STEPS}D * double(c)))").alias("x"))
    fit = space.keep(rows.select("x").distinct(), "fit")
    n, shortest, longest = fit.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors must be equally long, but have {shortest} to {longest} numbers")
    sums = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x")).orderBy("i").toArrow()
    total = sums.column(1).to_numpy().astype(np.int64)
    covariance = scatter(fit, n, total, np.eye(len(total))) / max(n, 1)
    axes = right_angled(pivoted_cholesky(covariance))[:, :components]
    values = (axes ** 2).sum(0)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], RESULT)
    project = axes / values  # a unit component over the root of its eigenvalue
    explained = values / covariance.trace()
    error = float(np.abs(scatter(fit, n, total, project) / n - np.eye(len(values))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = whole_numbers(batch), len(values)
            away = n * x - total
            fits = ((float(n) * x - total) ** 2).sum(1) < LARGEST
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(k * len(x), n)),
                 pa.array(np.repeat((away ** 2).sum(1), k), mask=np.repeat(~fits, k)),
                 pa.array((away / n @ project).ravel()),
                 pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(k * len(x), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, RESULT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of ``embeddings`` in their first four whitened components."""
    return whitened(read_table(spark, tables_dir, "embeddings"), Workspace(spark, "whitening"))
