"""Whitens embeddings: projects them on their principal components at unit variance.

Spark sums the covariance, centred first, over all distinct vectors.  The
driver gets this one matrix, whose size depends on the dimensions alone, and
finds its leading components: Householder reflections make it tridiagonal,
Sturm counts enclose each eigenvalue by bisection, and inverse iteration gives
the vectors.  Tasks then project all rows on the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.config import fresh_dir
from ridestar.sources.tables import delete_path

# Eigenvalues this close, as a share of the largest, count as one cluster.
CLUSTER = 1e-3
# Below this share of the largest eigenvalue there is no variance to scale.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """The mean is ``base`` plus ``rest`` / ``n``, in whole numbers."""

    n: int
    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray  # one per column
    variances: np.ndarray
    total: float  # variance of all dimensions
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.base) - self.rest / self.n

    def project(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.components / np.sqrt(self.variances)

    def deviation(self, grid: np.ndarray) -> list[int | None]:
        """Sum of (n * x - S)^2 of each row, exact; None beyond the range of a long."""
        near, rest = grid - self.base, self.rest
        if grid.shape[1] * (self.n * (int(np.abs(near).max()) + 1)) ** 2 >= 2**63:
            near, rest = near.astype(object), rest.astype(object)  # Python's integers have no bound
        found = ((near * self.n - rest) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in found]


def on_grid(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id``, ``length`` and ``grid``, the whole numbers floor(scale * entry) + offset.

    Leaves out rows whose ``embedding`` is null, empty, or has an entry that is null,
    not finite or of a size of 2^40 or more.
    """
    entry: Callable[[Column], Column] = lambda c: F.abs(c.cast("double")) < float(1 << 40)
    usable = F.forall("embedding", lambda c: F.coalesce(entry(c), F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    usable_rows = embeddings.filter(usable & (F.size("embedding") > 0))
    return usable_rows.select(F.col("vec_id").cast("long"), F.size("embedding").alias("length"), whole.alias("grid"))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of batches of ``grid``.

    Each task adds up its own.  The sums then meet by matrix row, so no task
    holds more than a few matrices.  Only their sum comes to the driver.
    """
    schema = f"line int, total array<{kind}>"

    def lines(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["line", "total"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            found = part(matrix(batch.column(0)))
            total = found if total is None else total + found
        if total is not None:
            yield lines(total)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            for line, total in zip(batch.column(0).to_pylist(), matrix(batch.column(1))):
                sums[line] = sums[line] + total if line in sums else total
        if sums:
            yield pa.record_batch([pa.array(sums.keys(), pa.int32()), pa.array(list(sums.values()))], ["line", "total"])

    found = rows.select("grid").mapInArrow(within, schema).repartition("line").mapInArrow(across, schema)
    return np.array([r["total"] for r in sorted(found.collect(), key=lambda r: r["line"])])


def fit(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors in ``grid``, with up to ``most`` components.

    Directions without variance have no component, so there may be fewer.
    None if there are no vectors.  ``vectors`` is read four times.
    """
    n = vectors.count()
    if not n:
        return None
    sums = add_up(vectors, lambda grid: grid.sum(axis=0, keepdims=True), "long")[0]
    base = sums // n
    start = Whitening(n, base, sums - n * base, np.eye(len(base)), np.ones(len(base)), 0.0)

    def products(of: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
        return lambda grid: (found := of(grid)).T @ found

    covariance = add_up(vectors, products(start.centred), "double") / n
    variances, components = leading_components(covariance, most)
    found = Whitening(n, base, start.rest, components, variances, float(np.trace(covariance)))
    if not len(variances):
        return found
    error = np.abs(add_up(vectors, products(found.project), "double") / n - np.eye(len(variances))).max()
    return Whitening(n, base, start.rest, components, variances, found.total, float(error))


def whiten(embeddings: DataFrame, most: int = 16) -> DataFrame:
    """Fits a whitening on ``embeddings`` (``vec_id``, ``embedding``) and applies it.

    Returns a row for each usable row (see ``on_grid``) and component, numbered from
    1 by falling variance: ``vec_id``, ``component``, ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times n^2; null beyond the
    range of a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, how far the covariance of the whitened
    vectors is from the identity.  Repeated vectors weigh once in the fit and
    are all projected.  If lengths differ, the most frequent one counts, the
    larger on a tie, and other rows are left out.  No rows, or rows that are all
    equal, give an empty result.
    """
    spark = embeddings.sparkSession
    rows = on_grid(embeddings)
    usual = rows.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if usual:
        rows = rows.filter(F.col("length") == usual["length"])
    path = fresh_dir(spark, "distinct-vectors")
    rows.select("grid").distinct().write.parquet(path)
    model = fit(spark.read.parquet(path), most)
    delete_path(spark, path)
    width = len(model.variances) if model else 0

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches) if width else ():
            grid, size = matrix(batch.column(1)), len(batch) * width
            row = np.repeat(np.arange(len(batch)), width)
            yield pa.record_batch(
                {
                    "vec_id": batch.column(0).take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(batch))),
                    "n": pa.array(np.full(size, model.n)),
                    "deviation": pa.array(model.deviation(grid), pa.int64()).take(pa.array(row)),
                    "whitened": pa.array(model.project(grid).ravel()),
                    "explained": pa.array(np.tile(model.variances / model.total, len(batch))),
                    "identity_error": pa.array(np.full(size, model.identity_error)),
                }
            )

    return rows.select("vec_id", "grid").mapInArrow(
        projected,
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )


# Leading eigenvectors of a symmetric matrix.


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, and the
    Householder vectors that lead to it."""
    a, mirrors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        v[0] += np.copysign(size, v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        inner = a[k + 1 :, k + 1 :]
        p = inner @ v
        w = 2 * (p - (v @ p) * v)
        inner -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = a[k, k + 1] = -np.copysign(size, v[0]) if size else 0.0
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues are smaller than each value of ``at``."""
    squares = np.concatenate([[0.0], off**2])
    tiny = np.finfo(float).tiny ** 0.5
    pivot, found = np.ones(len(at)), np.zeros(len(at), int)
    for d, square in zip(diagonal, squares):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, each halved in to the last bit."""
    reach = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    wanted = len(diagonal) - 1 - np.arange(min(most, len(diagonal)))
    low = np.full(len(wanted), (diagonal - reach).min() - 1e-300)
    high = np.full(len(wanted), (diagonal + reach).max() + 1e-300)
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solves (T - shift) x = right by elimination with row exchanges; a zero pivot counts as ``tiny``."""
    n = len(diagonal)
    d, u, v = list(diagonal - shift), [*off, 0.0], [0.0] * (n + 1)  # main, first and second diagonal above
    x = list(right)
    for i in range(n - 1):
        below, following = off[i], d[i + 1]
        if abs(below) > abs(d[i]):  # exchange rows i and i + 1
            factor = d[i] / below
            d[i], d[i + 1] = below, u[i] - factor * following
            u[i], v[i], u[i + 1] = following, u[i + 1], -factor * u[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / (d[i] or tiny)
            d[i + 1] = following - factor * u[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        known = (u[i] * x[i + 1] if i + 1 < n else 0.0) + (v[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (d[i] if abs(d[i]) > tiny else tiny)
    return np.array(x)


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues near each other would give nearly the same vector, so those of a
    cluster are kept orthogonal in every step of the iteration.  Eigenvalues
    without variance are left out.
    """
    scale = np.abs(covariance).max()
    if not scale:
        return np.empty(0), np.empty((len(covariance), 0))
    diagonal, off, mirrors = tridiagonal(covariance / scale)
    values = largest_eigenvalues(diagonal, off, most)
    values = values[values > NO_VARIANCE * values[0]]
    tiny = np.finfo(float).eps * values[0]
    random, vectors = np.random.default_rng(0), []
    for k, value in enumerate(values):
        first = k
        while first and values[first - 1] - values[first] < CLUSTER * values[0]:
            first -= 1
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x), tiny)
            x /= np.linalg.norm(x)
            for _ in range(2):
                for other in vectors[first:]:
                    x -= (other @ x) * other
            x /= np.linalg.norm(x)
        vectors.append(x)
    columns = np.array(vectors).T
    for k in range(len(mirrors) - 1, -1, -1):
        columns[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ columns[k + 1 :])
    return values * scale, columns
