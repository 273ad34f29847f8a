"""Whitening of embedding vectors: directions of greatest variance, each scaled to variance one.

1. Distinct vectors are the fit list; copies would pull the directions towards them.
2. Two passes over it: exact sums for the mean, then the products of the centred
   entries.  Each task adds up its own rows, so only matrices are shuffled.
3. The covariance matrix, bounded by the vectors' length, is decomposed on the
   driver: Householder reflections make it tridiagonal, Sturm counts enclose its
   leading eigenvalues by bisection, and inverse iteration finds their vectors,
   kept orthogonal within clusters of close eigenvalues.
4. The components are sent to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickwise.llm.components import reliable

_OUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def quantised(vector: Column | str, steps: int = 64, offset: int = 0) -> Column:
    """The vector in whole steps, so that sums over any number of rows are exact; null if an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def whitened_components(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on the leading eigenvectors of their covariance, each scaled to variance one.

    ``vectors`` needs ``vec_id`` (bigint) and ``vector`` (array of bigint, see
    ``quantised``); other columns are ignored.  Returns one row per vector and
    component, numbered from 1 by falling variance:

    - ``n``: distinct vectors, over which mean and covariance (divisor n) are taken
    - ``deviation``: n squared times the squared distance from the mean, exact; null where it exceeds 64 bits
    - ``whitened``: the centred vector on this component, divided by its standard deviation
    - ``explained``: the component's share of the total variance
    - ``identity_error``: how far the covariance of all whitened entries is from the identity, at most

    Null vectors, empty ones, those with null entries and those of another
    length than most have no rows.  Directions without variance are no
    components, so a table of equal vectors has none.  Repeated ids and rows
    without an id are projected like all others.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
    vectors = vectors.where("size(vector) > 0 and not exists(vector, x -> x is null)")
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], _OUT)
    vectors = vectors.where(F.size("vector") == common["size"])
    fit = reliable(vectors.select("vector").distinct())
    n, sums = _sums(fit, common["size"])
    covariance = _products(fit, n, sums, np.eye(len(sums))) / n
    values, directions = leading_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(_products(fit, n, sums, scaled) / n - np.eye(len(values))).max(initial=0))
    return vectors.mapInArrow(_projected(n, sums, scaled, values / max(np.trace(covariance), 1e-300), error), _OUT)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean, whose whole part is taken off before anything is rounded."""
    return (x - sums // n) - (sums % n) / n


def _sums(fit: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """The number of rows and the sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.append(_matrix(batch.column(0)).sum(axis=0), batch.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(total)], names=["i", "total"])

    rows = fit.mapInArrow(add, "i int, total bigint").groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()
    totals = np.array([row.total for row in rows], dtype=np.int64)
    return int(totals[-1]), totals[:-1]


def _products(fit: DataFrame, n: int, sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sums of products of all pairs of columns, of the centred vectors times ``weights``."""
    width = weights.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                y = _centred(_matrix(batch.column(0)), n, sums) @ weights
                total += y.T @ y
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         names=["i", "j", "product"])

    rows = (fit.mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j")
            .agg(F.sum("product").alias("product")).toPandas())
    out = np.zeros((width, width))
    out[rows.i, rows.j] = out[rows.j, rows.i] = rows["product"]
    return out


def _projected(n: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float):
    count = len(explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch.column(1))
            far = n * x - sums
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            deviation = pa.array((far**2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            rows = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(rows, n)), deviation.take(each), pa.array((_centred(x, n, sums) @ scaled).reshape(-1)),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(rows, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return project


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out.
    """
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > len(diagonal) * np.finfo(float).eps * max(np.trace(matrix), 0)]
    vectors = eigenvectors(diagonal, beside, values)
    for first, mirror in reversed(mirrors):
        vectors[first:] -= 2 * np.outer(mirror, mirror @ vectors[first:])
    # The quotient's error is the square of the vector's.
    return np.einsum("ik,ij,jk->k", vectors, matrix, vectors), vectors


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """A similar tridiagonal matrix by Householder reflections: its diagonal, what stands beside it, and the mirrors."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        mirrors.append((k + 1, mirror))
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues of a tridiagonal matrix, each enclosed by bisection until nothing lies between its bounds."""
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - around).min())
    high = np.full(count, (diagonal + around).max())
    least = np.finfo(float).eps * max(np.abs(low).max(initial=0), np.abs(high).max(initial=0), 1e-300)
    wanted = len(diagonal) - np.arange(count)
    while (high - low > least).any():
        middle = (low + high) / 2
        # The signs of this sequence tell how many eigenvalues lie below the middle.
        below, pivot = np.zeros(count, dtype=int), np.ones(count)
        for d, e in zip(diagonal, np.append(0, beside)):
            pivot = d - middle - e * e / pivot
            pivot[np.abs(pivot) < least * 1e-3] = -least * 1e-3
            below += pivot < 0
        stuck = (middle <= low) | (middle >= high)
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)
        if stuck.all():
            break
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix by inverse iteration, as columns."""
    size, scale = len(diagonal), np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)
    found, draw = np.zeros((size, len(values))), np.random.default_rng(0)
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            cluster = k
        close, vector = found[:, cluster:k], draw.standard_normal(size)
        for _ in range(5):
            vector = solved(diagonal - value, beside, vector, np.finfo(float).eps * scale)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of a symmetric tridiagonal system, with row exchanges; pivots are ``least`` or greater."""
    n = len(diagonal)
    rows = []
    current = [diagonal[0], beside[0] if n > 1 else 0.0, 0.0, right[0]]
    for i in range(1, n):
        below = [beside[i - 1], diagonal[i], beside[i] if i < n - 1 else 0.0, right[i]]
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
        if abs(current[0]) < least:
            current[0] = least
        share = below[0] / current[0]
        rows.append(current)
        current = [below[1] - share * current[1], below[2] - share * current[2], 0.0, below[3] - share * current[3]]
    if abs(current[0]) < least:
        current[0] = least
    rows.append(current)
    out = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        pivot, one, two, value = rows[i]
        out[i] = (value - one * out[i + 1] - two * out[i + 2]) / pivot
    return out[:n]
