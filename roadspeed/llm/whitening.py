"""Whiten vectors: rotate and scale them so that their components are uncorrelated.

The principal components of the covariance are found by spectral divide and conquer. The
polar factor of the covariance less a shift tells the part with greater variance from the
rest; both are split again until each holds one component. Polar factors come from a
dynamically weighted Halley iteration on QR decompositions (QDWH), without inverses.

The covariance is a small matrix, summed up by Spark over all different vectors, so only
it and the projection built from it pass through the driver.

Rows: null vectors and those with null entries are left out. A shorter vector counts as
filled up with zeros. Repeated rows are returned each, but equal vectors weigh once in the
covariance. Components without variance can't be scaled and are left out, so a table of
equal vectors gives no rows. Columns other than ``id`` and ``vector`` play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import new_folder

#: Variance, relative to the greatest, below which a component counts as constant.
LEAST_VARIANCE = 1e-12


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix: its singular values all become 1."""
    size = len(matrix)
    factor, low = matrix / np.linalg.norm(matrix), 1e-17  # a lower bound of its singular values
    for _ in range(12):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        new = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        change, factor = np.linalg.norm(new - factor), new
        if change < 1e-14 * size or 1 - low < 1e-15 and change < 1e-9:
            break
    return factor


def eigenvectors(matrix: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Eigenvectors of a symmetric matrix as columns, in no particular order."""
    size = len(matrix)
    scale = np.linalg.norm(matrix) if scale is None else scale
    random = np.random.default_rng(size)
    middle = np.trace(matrix) / size
    width = np.linalg.norm(matrix - middle * np.eye(size))
    if size == 1 or width <= 1e-15 * size * scale:  # all eigenvalues are equal
        return np.eye(size)
    best = None
    for turn in range(6):  # an eigenvalue at the shift itself belongs to neither side: move it
        shift = middle + turn * (-1) ** turn * 0.03 * width / np.sqrt(size)
        above = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        count = round(np.trace(above))
        if not 0 < count < size:
            continue
        basis = above @ random.standard_normal((size, count))
        for _ in range(2):
            basis = above @ np.linalg.qr(basis)[0]
        basis = np.linalg.qr(basis, mode="complete")[0]
        left, right = basis[:, :count], basis[:, count:]
        error = np.linalg.norm(right.T @ matrix @ left)
        if best is None or error < best[0]:
            best = error, left, right
        if error <= 1e-14 * size * scale:
            break
    if best is None:
        return np.eye(size)
    return np.hstack([side @ eigenvectors(_symmetric(side.T @ matrix @ side), scale) for side in best[1:]])


def _symmetric(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the greatest down, and their eigenvectors as columns."""
    vectors = eigenvectors(covariance)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(int)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def _summed(rows: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``of(vectors)``, an array of ``size`` numbers, over all batches of ``rows``."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column("vector"), width)).ravel() for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)], names=["at", "value"])

    found = rows.select("vector").mapInArrow(each, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    table = found.orderBy("at").toArrow()  # one row per entry of a small matrix
    return table.column("value").to_numpy()


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of all ``vectors`` on up to ``components`` principal components.

    ``vectors`` has ``id`` (BIGINT) and ``vector`` (an array of whole numbers below 2^53).
    Returns one row per vector and component: ``id``, ``component`` (from 1), ``n`` (different
    vectors), ``deviation`` (the vector's squared distance from their mean, times n squared;
    null beyond a BIGINT), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error``, how far the whitened vectors' covariance is from the identity.
    """
    spark = vectors.sparkSession
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select("id", F.col("vector").cast("array<long>").alias("vector")).where("forall(vector, x -> x is not null)")
    path = new_folder(spark, "vectors")
    rows.select("vector").distinct().write.option("compression", "zstd").parquet(path)
    fit = spark.read.parquet(path)
    n, width = fit.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return spark.createDataFrame([], schema)
    sums = _summed(fit, width, lambda x: x.sum(axis=0), width, "long")
    near = np.array([int(s) // n for s in sums])  # whole numbers near the mean, so that products stay small
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, near)])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - near) - rest / n

    covariance = _symmetric(_summed(fit, width, lambda x: centred(x).T @ centred(x), width ** 2, "double").reshape(width, width) / n)
    values, axes = principal_components(covariance)
    kept = min(components, int((values > LEAST_VARIANCE * max(values[0], 0)).sum()))
    if not kept:
        return spark.createDataFrame([], schema)
    projection, explained = axes[:, :kept] / np.sqrt(values[:kept]), values[:kept] / np.trace(covariance)

    def spread(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ projection
        return white.T @ white

    error = float(np.abs(_summed(fit, width, spread, kept ** 2, "double").reshape(kept, kept) / n - np.eye(kept)).max())

    def deviations(x: np.ndarray) -> pa.Array:
        away = x - near
        most = n * (int(np.abs(away).max(initial=0)) + 1)
        if width * most ** 2 < 2 ** 63:
            return pa.array(((n * away - rest) ** 2).sum(axis=1))
        exact = ((n * away.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"), width)
            row = pa.array(np.repeat(np.arange(len(x)), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), n)),
                 deviations(x).take(row), pa.array((centred(x) @ projection).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(row), error))], names=[f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(each, schema)
