"""Whitening of embeddings: leading principal components, each scaled to variance one.

Spark adds up sums and centred products of all vectors. The covariance, whose size depends on
the vectors' length alone, is then reduced to tridiagonal form by Householder reflections.
Sturm counts place its largest eigenvalues by bisection, and inverse iteration finds their
eigenvectors, kept orthogonal within clusters of close eigenvalues.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import matrix, stored

#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
#: Components with a smaller share of the total variance count as constant.
CONSTANT = 1e-13


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and Q of the tridiagonal T with `symmetric` = Q T Q'."""
    a, q = symmetric.astype(float), np.eye(len(symmetric))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues are less than each bound: the negative pivots of T - bound (Sturm)."""
    tiny = np.finfo(float).tiny
    pivot = diagonal[0] - bounds
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = d - bounds - e * e / np.where(pivot == 0, tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues, falling, halving the interval of each until it is as
    small as doubles allow."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    from_least = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, off, middle) > from_least
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """x with T x = `right`, by elimination with row exchanges; pivots are at least `least`."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # what is left of each row, from its pivot on
    rows[:, 0], rows[:-1, 1] = diagonal, off
    x = right.astype(float)
    for i in range(n - 1):
        below = np.array([off[i], diagonal[i + 1], off[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(rows[i, 0]) < least:
            rows[i, 0] = least
        factor = below[0] / rows[i, 0]
        rows[i + 1] = below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0.0
        x[i + 1] -= factor * x[i]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in range(n - 1, -1, -1):
        known = rows[i, 1:min(3, n - i)] @ x[i + 1:i + 3]
        x[i] = (x[i] - known) / rows[i, 0]
    return x


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows."""
    count = min(count, len(covariance))
    if not count or not covariance.any():
        return np.zeros(count), np.eye(len(covariance))[:count]
    diagonal, off, q = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, off, count)
    scale, random = np.abs(values).max(), np.random.default_rng(0)
    found = np.zeros((count, len(covariance)))
    for i, value in enumerate(values):
        cluster = found[:i][values[:i] - value < CLUSTER * scale]
        vector = random.normal(size=len(covariance))
        for _ in range(6):
            vector = solve_tridiagonal(diagonal - value, off, vector, np.finfo(float).eps * scale)
            for _ in range(2):  # twice, since the first pass leaves rounding errors
                vector /= np.linalg.norm(vector)
                vector -= cluster.T @ (cluster @ vector)
            vector /= np.linalg.norm(vector)
        found[i] = vector
    return values, found @ q.T


def _added(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The matrix `terms` of each batch of vectors, added up by Spark over all batches."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(matrix(batch["x"])) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"line": list(range(len(total))), "entries": total.tolist()})

    parts = vectors.select("x").mapInArrow(of_task, f"line long, entries array<{kind}>")
    added = parts.select("line", F.posexplode("entries")).groupBy("line", "pos").agg(F.sum("col").alias("total"))
    entries = {(r.line, r.pos): r.total for r in added.collect()}  # their number depends on the vectors' length only
    lines, width = (max((place[i] for place in entries), default=-1) + 1 for i in (0, 1))
    return np.array([[entries[line, at] for at in range(width)] for line in range(lines)])


def _squares(deviations: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; null where it exceeds a long."""
    if (np.square(deviations.astype(float)).sum(axis=1) < 2.0 ** 62).all():
        return np.square(deviations).sum(axis=1).tolist()
    exact = (sum(d * d for d in row) for row in deviations.tolist())
    return [total if total < 2 ** 63 else None for total in exact]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each row of `vectors` (vec_id, x) once for each leading component of all rows' x.

    x holds whole numbers, as many in each row. Result: vec_id, component (from 1), n (the
    number of rows), deviation (sum over dimensions of (n x - sum)^2, exact; null beyond a
    long), whitened, explained (the component's share of the variance) and identity_error (the
    largest entry of the whitened values' covariance minus the identity). Repeated rows count
    and are returned as often as they occur, and null ids stay. There are never more components
    than dimensions. Components without variance have whitened 0 and are left out of
    identity_error; no rows give no rows.
    """
    def with_count(x: np.ndarray) -> np.ndarray:
        return np.append(x.sum(axis=0), len(x)).reshape(1, -1)

    totals = _added(vectors, with_count, "long")
    if not totals.size:
        totals = np.zeros((1, 1), dtype=np.int64)
    n, sums = int(totals[0, -1]), totals[0, :-1]
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _added(vectors, products, "double").reshape(len(sums), len(sums)) / max(n, 1)
    values, directions = leading_components(covariance, components)
    variance = float(np.trace(covariance))
    varies = values > CONSTANT * variance
    project = (directions * np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)[:, None]).T

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"], pa.array(_squares(n * x - sums), pa.int64()),
                    pa.array(((x - mean) @ project).tolist(), pa.list_(pa.float64()))], ["vec_id", "deviation", "values"])

    rows = stored(vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        projected, "vec_id long, deviation long, values array<double>"))
    pairs = list(combinations_with_replacement(np.flatnonzero(varies).tolist(), 2))
    spread = rows.agg(F.lit(0), *[F.covar_pop(F.get("values", F.lit(a)), F.get("values", F.lit(b))) for a, b in pairs]).first()[1:]
    error = max((abs(value - (a == b)) for value, (a, b) in zip(spread, pairs)), default=0.0)
    explained = F.array(*[F.lit(float(value)) for value in values / (variance or 1)]).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))
