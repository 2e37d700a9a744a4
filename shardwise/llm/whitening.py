"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The table is read twice to fit: once for the exact sums of all dimensions, once for the covariance
of the centred vectors. Each task adds up its own rows, and only its d x d matrix is shuffled. What
reaches the driver is the covariance, whose size depends on the number of dimensions alone. There
Householder reflections make it tridiagonal, Sturm counts find the leading eigenvalues by bisection,
and inverse iteration their vectors. Projecting a row needs nothing but that small model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.workspace import ensure_importable

#: Rows that a task turns into a matrix at once.
ROWS = 10_000
#: Eigenvalues nearer than this share of the largest are one cluster, whose vectors are made orthogonal.
CLUSTER = 1e-3


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the exact ``sums`` per dimension; ``axes`` has a unit eigenvector of their
    covariance in each row, by falling eigenvalue in ``variances``; ``total`` is the covariance's trace."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float


def matrices(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as a matrix, without vectors of another length."""
    for batch in batches:
        batch = batch.filter(pa.array(batch.column(column).value_lengths().to_numpy(zero_copy_only=False) == width))
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _width(rows: DataFrame, column: str) -> int:
    """The length that most vectors have; of equally frequent ones the greatest."""
    lengths = rows.groupBy(F.size(column).alias("d")).agg(F.count("*").alias("n"))
    found = lengths.filter("d > 0").agg(F.max_by("d", F.struct("n", "d"))).first()[0]
    return found or 0


def _sums(rows: DataFrame, column: str, width: int) -> tuple[int, np.ndarray]:
    def add(batches):
        n, sums = 0, np.zeros(width, np.int64)
        for _, x in matrices(batches, column, width):
            n, sums = n + len(x), sums + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([[n, *sums.tolist()]])], ["sums"])

    parts = rows.select(column).mapInArrow(add, "sums array<bigint>").select(F.posexplode("sums").alias("at", "value"))
    found = dict(parts.groupBy("at").agg(F.sum("value")).collect())
    return found.get(0, 0), np.array([found.get(i + 1, 0) for i in range(width)], np.int64)


def covariance(rows: DataFrame, column: str, n: int, means: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) of the vectors in ``column``, centred before they are multiplied."""
    width = len(means)

    def multiply(batches):
        total = np.zeros((width, width))
        for _, x in matrices(batches, column, width):
            centred = x - means
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(list(total))], ["at", "products"])

    def add(table: pa.Table) -> pa.Table:
        products = table.column("products").combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.table({"at": table.column("at")[:1], "products": pa.array([products.sum(axis=0)])})

    schema = "at int, products array<double>"
    lines = rows.select(column).mapInArrow(multiply, schema).groupBy("at").applyInArrow(add, schema).collect()
    return np.array([line.products for line in sorted(lines)]).reshape(width, width) / max(n, 1)


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the
    Householder reflections that lead to it."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size else mirror
        below = a[k + 1 :, k:]
        below -= 2 * np.outer(mirror, mirror @ below)
        beside = a[k:, k + 1 :]
        beside -= 2 * np.outer(beside @ mirror, mirror)
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def _smaller(diagonal: np.ndarray, squares: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each value: the negative terms of its Sturm sequence."""
    least = np.finfo(float).tiny * max(1.0, squares.max(initial=0))
    count, term = np.zeros(len(values), np.int64), np.ones(len(values))
    for d, square in zip(diagonal, np.r_[0.0, squares]):
        term = d - values - square / term
        term = np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues by bisection, falling."""
    reach = np.r_[0, np.abs(beside)] + np.r_[np.abs(beside), 0]
    scale = np.max(np.abs(diagonal) + reach)
    low, high = np.full(k, np.min(diagonal - reach) - scale * 1e-15), np.full(k, np.max(diagonal + reach) + scale * 1e-15)
    wanted = len(diagonal) - np.arange(k)  # so many eigenvalues are at most the one in question
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= scale * 1e-18)):
            return middle
        above = _smaller(diagonal, beside**2, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """Solves (T - value) x = right by elimination with row exchanges; a zero pivot becomes tiny."""
    n, least = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    rows, x = [], right.tolist()
    one, two, three = diagonal[0] - value, beside[0] if n > 1 else 0.0, 0.0
    for i in range(n - 1):
        a, b, c = beside[i], diagonal[i + 1] - value, beside[i + 1] if i + 2 < n else 0.0
        if abs(a) > abs(one):
            one, two, three, a, b, c = a, b, c, one, two, three
            x[i], x[i + 1] = x[i + 1], x[i]
        one = one or least
        factor = a / one
        rows.append((one, two, three))
        x[i + 1] -= factor * x[i]
        one, two, three = b - factor * two, c - factor * three, 0.0
    rows.append((one if abs(one) > least else least, 0.0, 0.0))
    x += [0.0, 0.0]
    for i in range(n - 1, -1, -1):
        one, two, three = rows[i]
        x[i] = (x[i] - two * x[i + 1] - three * x[i + 2]) / one
    return np.array(x[:n])


def leading_axes(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors in rows.

    Eigenvalues of no more than rounding error are left out.
    """
    if not len(matrix) or not np.trace(matrix) > 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_values(diagonal, beside, min(k, len(matrix)))
    values = values[values > np.trace(matrix) * len(matrix) * np.finfo(float).eps]
    axes = np.zeros((len(values), len(matrix)))
    start = np.random.default_rng(0)
    for i, value in enumerate(values):
        cluster = axes[:i][values[:i] - value <= CLUSTER * values[0]]
        x = start.standard_normal(len(matrix))
        for _ in range(5):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x))
            for _ in range(2):  # once more for what rounding leaves
                x = x / np.linalg.norm(x)
                x = x - cluster.T @ (cluster @ x)
        axes[i] = x / np.linalg.norm(x)
    for at in range(len(mirrors) - 1, -1, -1):
        below = axes[:, at + 1 :]
        below -= 2 * np.outer(below @ mirrors[at], mirrors[at])
    return values, axes


def fit(rows: DataFrame, column: str, components: int) -> Whitening:
    """The model of all vectors in ``column``, arrays of whole numbers without nulls.

    Null and empty vectors are left out, and so are those whose length differs from that of most.
    Repeated rows count each time. There are fewer ``components`` if the vectors vary in fewer
    directions, and none for an empty table or a single distinct vector.
    """
    ensure_importable(rows.sparkSession)
    width = _width(rows, column)
    n, sums = _sums(rows, column, width)
    matrix = covariance(rows, column, n, sums / max(n, 1))
    variances, axes = leading_axes(matrix, components)
    return Whitening(n, sums, axes, variances, float(np.trace(matrix)))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - sum)^2 in each row; null where it doesn't fit in 64 bits."""
    about = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
    if about.max(initial=0) < 2**62 and n * np.abs(x).max(initial=0) < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((x.astype(object) * n - sums.astype(object)) ** 2).sum(axis=1)
    return [d if d < 2**63 else None for d in exact]


def transform(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``rows`` without ``column`` but with ``whitened``, an array with a value per component, and
    ``deviation``, the exact squared distance from the mean times n^2 (null beyond 64 bits).

    Leaves out the rows that ``fit`` leaves out. Columns of these names are replaced.
    """
    ensure_importable(rows.sparkSession)
    rows = rows.drop("whitened", "deviation")
    kept = [f for f in rows.schema.fields if f.name != column]
    means, scaled = model.sums / max(model.n, 1), model.axes / np.sqrt(model.variances)[:, None]

    def project(batches):
        for part, x in matrices(batches, column, len(means)):
            values = pa.array(list((x - means) @ scaled.T), pa.list_(pa.float64()))
            columns = [part.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, values, pa.array(_deviations(x, model.n, model.sums), pa.int64())], [*(f.name for f in kept), "whitened", "deviation"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "whitened array<double>", "deviation bigint"])
    return rows.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, at most."""
    centre = np.array(whitened.select([F.coalesce(F.avg(F.col("whitened")[i]), F.lit(0.0)) for i in range(components)]).first() if components else [])
    return float(np.abs(covariance(whitened, "whitened", n, centre) - np.eye(components)).max(initial=0))
