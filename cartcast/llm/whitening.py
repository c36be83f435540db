"""Whitening of embeddings by their leading principal components.

The components are the leading eigenvectors of the vectors' covariance V, found by
Chebyshev-filtered subspace iteration. V is never formed: a pass over all vectors gives
the product V Q with a thin matrix Q, as sums of centred rows times their projections. A
polynomial of V, built up by its three-term recurrence, damps the unwanted part of the
spectrum. Then QR makes the block orthonormal and Rayleigh-Ritz turns it towards single
eigenvectors, until their residuals show that they are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.common import cell_batch, cell_sums, finite_vector, stored

SHIFT = 1_000_000
DEGREE = 12
BOUND_STEPS = 10
ROUNDS = 200
EXACT = 1e-14
ENOUGH = 1e-11
WHITENED = "vec_id long, component int, deviation long, whitened double"


@dataclass
class Fit:
    """What whitening needs: the number of vectors, their sums by dimension, the
    components (as columns) with their variances, and the variance of all dimensions."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float


def least_eigenvalue(times_v: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A lower bound of V's eigenvalues, from a few steps of the Lanczos recurrence."""
    basis, diagonal, beside = [], [], []
    q = rng.standard_normal(size)
    while len(basis) < min(BOUND_STEPS, size):
        basis.append(q / np.linalg.norm(q))
        w = times_v(basis[-1][:, None])[:, 0]
        diagonal.append(float(w @ basis[-1]))
        for b in basis:
            w = w - (b @ w) * b
        beside.append(float(np.linalg.norm(w)))
        if beside[-1] <= 1e-10 * max(diagonal):
            break
        q = w
    between = beside[: len(diagonal) - 1]
    ritz = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(between, 1) + np.diag(between, -1))
    return max(0.0, float(ritz[0]) - beside[-1])


def leading_components(times_v: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` leading eigenvectors of V, as columns, and their eigenvalues."""
    rng = np.random.default_rng(1)
    block = min(size, count + max(8, count // 2))
    low = least_eigenvalue(times_v, size, rng) if block < size else 0.0
    q = np.linalg.qr(rng.standard_normal((size, block)))[0]
    last = np.inf
    for _ in range(ROUNDS):
        w = times_v(q)
        product = q.T @ w
        values, turn = np.linalg.eigh((product + product.T) / 2)
        values, q, w = values[::-1], q @ turn[:, ::-1], w @ turn[:, ::-1]
        top = max(values[0], np.finfo(float).tiny)
        residual = float(np.linalg.norm(w - q * values, axis=0)[:count].max()) / top
        if residual <= EXACT or (residual <= ENOUGH and residual > last / 2):
            return q[:, :count], values[:count]
        last = residual
        # The filter is small between ``low`` and ``high``, where the unwanted eigenvalues lie.
        high = max(values[-1], 1e-30 * top)
        centre, half = (high + min(low, 0.99 * high)) / 2, (high - min(low, 0.99 * high)) / 2
        scale = first = half / (top - centre)
        before, q = q, (w - centre * q) * scale / half
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, q = q, 2 * (times_v(q) - centre * q) * following / half - scale * following * before
            scale = following
        q = np.linalg.qr(q)[0]
    raise RuntimeError(f"components were not found in {ROUNDS} rounds; the residual is {last}")


def as_integers(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("x").to_pylist()), "<i8").reshape(-1, size)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n in double precision: whole numbers first, so that nothing is lost."""
    return (x - sums // n).astype(np.float64) - (sums % n) / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Per row the exact sum of (n * x - sums) ** 2, or None beyond 64 bits."""
    apart = x - sums // n
    if (n * (float(np.abs(apart).max(initial=0)) + 1)) ** 2 * x.shape[1] < 2.0**62:
        return np.square(n * apart - sums % n).sum(axis=1).tolist()
    exact = (sum(d * d for d in row) for row in (n * apart.astype(object) - sums % n).tolist())
    return [d if d < 1 << 63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64) -> tuple[DataFrame, Fit | None]:
    """Per vector and component: vec_id, component, deviation and whitened; and the fit.

    ``vectors`` has vec_id and embedding. A component c of a vector counts as the integer
    x = floor(scale * c) + 1,000,000. ``whitened`` is the centred x-vector's projection on
    the eigenvector, over the root of its eigenvalue; ``deviation`` is the exact sum over
    dimensions of (n * x - sum of x) ** 2, null where 64 bits cannot hold it.

    Vectors that are null, empty or hold a null, NaN or infinite component, or one too large
    for an exact integer, take no part, nor do those of another length than most. Rows that
    repeat a vec_id or a vector all count. Directions without variance cannot be whitened
    and have no component, so equal vectors, and an empty table, give an empty result.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], WHITENED)
    vector, finite = finite_vector("embedding")
    usable = vectors.filter(finite & F.forall(vector, lambda c: F.abs(scale * c) < 2.0**50)).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("v"))
    length = usable.filter(F.size("v") > 0).groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return empty, None
    size = length["size"]

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(scale * batch.column("v").flatten().to_numpy()).astype("<i8").reshape(-1, size) + SHIFT
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([r.tobytes() for r in x], pa.binary())], names=["vec_id", "x"])

    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            x = as_integers(batch, size)
            total += np.append(x.sum(axis=0), len(x))
        yield cell_batch(total)

    # Every pass reads these rows; a lost part is read again from the files.
    rows = stored(usable.filter(F.size("v") == size).mapInArrow(load, "vec_id long, x binary"), "whitening").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = cell_sums(rows.mapInArrow(sum_up, "cell int, value long"), (size + 1,))
        n, sums = int(totals[-1]), totals[:-1]

        def times_v(q: np.ndarray) -> np.ndarray:
            def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = np.zeros(q.shape)
                for batch in batches:
                    y = centred(as_integers(batch, size), n, sums)
                    total += y.T @ (y @ q)
                yield cell_batch(total)

            return cell_sums(rows.select("x").mapInArrow(multiply, "cell int, value double"), q.shape, "double") / n

        def square(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield cell_batch(sum((np.square(centred(as_integers(b, size), n, sums)).sum(axis=0) for b in batches), np.zeros(size)))

        total_variance = float(cell_sums(rows.mapInArrow(square, "cell int, value double"), (size,), "double").sum()) / n
        if total_variance == 0:
            return empty, None
        found, variances = leading_components(times_v, size, min(components, size))
    finally:
        rows.unpersist()
    varied = variances > 1e-12 * variances[0]
    fit = Fit(n, sums, found[:, varied], variances[varied], total_variance)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        for batch in batches:
            x = as_integers(batch, size)
            whitened = centred(x, n, sums) @ fit.vectors / np.sqrt(fit.variances)
            deviation = pa.array(deviations(x, n, sums), pa.int64())
            each = pa.array(np.repeat(np.arange(len(x)), k))
            numbers = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(each), numbers, deviation.take(each), pa.array(whitened.reshape(-1))], names=["vec_id", "component", "deviation", "whitened"])

    return rows.mapInArrow(project, WHITENED), fit


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity.

    Every vector's components follow each other, as :func:`whiten` returns them.
    """

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rest = np.zeros((components + 1, components)), np.zeros(0)
        for batch in batches:
            values = np.concatenate([rest, batch.column("whitened").to_numpy()])
            whole = len(values) // components * components
            w, rest = values[:whole].reshape(-1, components), values[whole:]
            total[:-1] += w.T @ w
            total[-1] += len(w)
        yield cell_batch(total)

    sums = cell_sums(whitened.select("whitened").mapInArrow(multiply, "cell int, value double"), (components + 1, components), "double")
    return float(np.abs(sums[:-1] / sums[-1] - np.eye(components)).max())
