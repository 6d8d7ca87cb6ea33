"""Whitening of vectors whose entries are whole numbers, as quantised embeddings are."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import free_name, stored

COMPONENTS = 16
LONG = 2**63
# Whole numbers up to here are exact as doubles, and so is their sum.
EXACT = 2**53


class Whitening(NamedTuple):
    """What was learnt from ``n`` distinct vectors with the sums ``sums``."""

    n: int
    sums: list[int]
    # One column a component, the largest first.
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == matrix`` and as many columns as the matrix has rank.

    Rows keep the order of the matrix; taken in pivot order they are triangular.
    """
    rest, columns = np.array(matrix, np.float64), []
    least = len(rest) * np.finfo(np.float64).eps * max(np.diag(rest).max(initial=0.0), 0.0)
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
    return np.array(columns).T if columns else np.zeros((len(rest), 0))


def _pairings(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rounds in which every two of ``n`` columns meet once, each column in one pair a round."""
    ring = np.arange(n + n % 2)
    for _ in range(len(ring) - 1):
        left, right = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
        both = (left < n) & (right < n)
        yield left[both], right[both]
        ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])


def jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate the columns of a factor until they are at right angles; the longest comes first."""
    factor = factor.copy()
    for _ in range(60):
        worst = 0.0
        for i, j in _pairings(factor.shape[1]):
            a, b = factor[:, i], factor[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            off = np.abs(ab) / np.sqrt(aa * bb)
            worst = max(worst, float(off.max(initial=0.0)))
            turn = off > np.finfo(np.float64).eps
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            factor[:, i], factor[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if worst <= 4 * np.finfo(np.float64).eps:
            break
    return factor[:, np.argsort(-(factor * factor).sum(0), kind="stable")]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _product(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers."""
    if len(rows) * int(np.abs(rows).max(initial=0)) ** 2 < EXACT:
        return np.rint(rows.astype(np.float64).T @ rows.astype(np.float64)).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def _summed(rows: DataFrame, part, size: int) -> list[int]:
    """Add up ``size`` whole numbers that ``part`` makes of each batch of vectors."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            values = pa.array([int(x) for x in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["cell", "value"])

    found = rows.mapInArrow(cells, "cell long, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value"))
    result = [0] * size
    for row in found.collect():
        result[row.cell] = int(row.value)
    return result


def _scatter(rows: DataFrame, n: int, sums: list[int]) -> list[list[int]]:
    """Exactly ``n`` times the sum of products of the centred entries.

    Entries are centred by the whole part of the mean, so their products add
    up without rounding in any order; the rest of the mean, less than one, is
    taken out of the finished sums.
    """
    d = len(sums)
    middle = np.array([s // n for s in sums], np.int64)
    upper = np.triu_indices(d)

    def products(x: np.ndarray) -> np.ndarray:
        return _product(x - middle)[upper]

    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    return [n * v - rest[i] * rest[j] for v, i, j in zip(_summed(rows, products, len(upper[0])), *upper)]


def distinct_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Each vector once, as ``x``, written so that every pass reads the same rows."""
    return stored(vectors.select(F.col(column).cast("array<long>").alias("x")).distinct(), "distinct_vectors")


def fit(rows: DataFrame) -> Whitening | None:
    """Learn components from distinct vectors ``x``; None where there is no vector.

    The driver holds a matrix of the vectors' length squared and no vectors.
    """
    size = rows.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, shortest, d = size
    if not n:
        return None
    if shortest != d:
        raise ValueError(f"vectors have {shortest} to {d} entries; whitening needs one length")
    sums = _summed(rows, lambda x: x.astype(object).sum(0) if int(np.abs(x).max()) * len(x) >= LONG else x.sum(0).astype(object), d)
    cells = _scatter(rows, n, sums)
    # In Python, whole numbers of any size divide with a single rounding.
    covariance = np.zeros((d, d))
    covariance[np.triu_indices(d)] = [c / (n * n) for c in cells]
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    rotated = jacobi(pivoted_cholesky(covariance))
    norms = np.sqrt((rotated * rotated).sum(0))
    return Whitening(n, sums, rotated / norms, norms**2, float(np.trace(covariance)))


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times each entry less the sum of its dimension, exactly."""
    if model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums)) < LONG:
        return model.n * x - np.array(model.sums, np.int64)
    return model.n * x.astype(object) - np.array(model.sums, object)


def _whitened(deviations: np.ndarray, model: Whitening, k: int) -> np.ndarray:
    return (deviations / model.n).astype(np.float64) @ (model.components[:, :k] / np.sqrt(model.eigenvalues[:k]))


def identity_error(rows: DataFrame, model: Whitening, components: int = COMPONENTS) -> float:
    """How far the covariance of the whitened vectors ``x`` is from the identity, at its worst entry."""
    k = min(components, len(model.eigenvalues))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            if batch.num_rows:
                rows = _whitened(_deviations(_matrix(batch.column(0)), model), model, k)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["cell", "value"])

    found = rows.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    cells = np.zeros(k * k)
    for row in found:
        cells[row.cell] = row.value / model.n
    return float(np.abs(cells.reshape(k, k) - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, column: str, components: int = COMPONENTS) -> DataFrame:
    """Give each vector its coordinates along the principal components, scaled to variance one.

    ``column`` holds arrays of whole numbers.  Returns the other columns and, for
    each component from 1 by falling eigenvalue, ``component``, ``n`` (distinct
    vectors learnt from), ``deviation`` (sum of the squared differences between
    ``n`` times an entry and the sum of its dimension, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error``.  Columns of these names are replaced.

    Repeated vectors count once for what is learnt and each get their rows.
    Vectors that are null, empty or hold nulls have no rows.  Dimensions in
    which nothing varies give no component, so equal vectors and an empty
    table give no rows.  Vectors of different lengths raise an error, and so
    does a ``deviation`` beyond 64 bits.
    """
    new = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    usable = vectors.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull()) & (F.size(column) > 0))
    distinct = distinct_vectors(usable, column)
    model = fit(distinct)
    if model is None or not len(model.eigenvalues):
        model = Whitening(1, [0], np.zeros((1, 0)), np.zeros(0), 1.0)
        usable = usable.limit(0)
    k = min(components, len(model.eigenvalues))
    error = identity_error(distinct, model, components) if k else 0.0

    def coordinates(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], kind)
        deviations = _deviations(_matrix(column), model)
        longest = int(np.abs(deviations).max())
        wide = deviations.astype(object) if longest**2 * deviations.shape[1] >= LONG else deviations
        values = _whitened(deviations, model, k)
        ends = pa.array(np.arange(len(column) + 1, dtype=np.int32) * k)
        squares = pa.array((wide * wide).sum(1).tolist(), pa.int64())
        return pa.StructArray.from_arrays([squares, pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["deviation", "whitened"])

    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])
    keep = [c for c in vectors.columns if c != column and c.lower() not in new]
    found = free_name(vectors.columns, "found")
    rows = usable.select(*[F.col(f"`{c}`") for c in keep], F.arrow_udf(coordinates, "deviation long, whitened array<double>")(F.col(column).cast("array<long>")).alias(found))
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues[:k]]).cast("array<double>")
    each = rows.select("*", F.posexplode(f"{found}.whitened").alias("component", "whitened"))
    return each.select(
        *[F.col(f"`{c}`") for c in keep], (F.col("component") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col(f"{found}.deviation").alias("deviation"), "whitened",
        F.get(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )
