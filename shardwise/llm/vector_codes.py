"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are fitted to all vectors by rounds of exact k-means on whole numbers. Before the first
round, the parts are sorted along a Hilbert curve, batch by batch, and written in flat blocks of
neighbours with their least and greatest coordinates and their sums. In each round a block compares
the codebook with its box first: entries that can't be the nearest one anywhere in the box are out.
If a single one is left, the block's sums are all that is needed of it; else its points are compared
with the short list. A round brings only sums per entry to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.llm.arrow import gather
from shardwise.llm.whitening import matrices
from shardwise.workspace import ensure_importable, run_dir

#: Points in a block.
BLOCK = 32
#: Coordinates have to be below this, so that squared distances fit in 64 bits.
LIMIT = 1 << 27


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]`` has the entries of part p, one in each row; ``cuts`` are the parts' bounds."""

    cuts: list[int]
    entries: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all entries' coordinates in order, written in decimal with commas between."""
        return sha256(",".join(str(x) for part in self.entries for x in part.ravel().tolist()).encode()).hexdigest()


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point on a Hilbert curve through their bounding box.

    The curve has as many bits per dimension as fit in 64 together; beyond 64 dimensions it runs
    through the first 64. (J. Skilling, Programming the Hilbert curve, 2004.)
    """
    points = points[:, :64]
    n, width = points.shape
    if not n or not width:
        return np.zeros(n, np.uint64)
    bits = min(16, 64 // width)
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low + 1, 1)
    x = ((points - low) * (1 << bits) // span).astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        for i in range(width):
            is_set = (x[i] & q) != 0
            swap = np.where(is_set, np.uint64(0), (x[0] ^ x[i]) & (q - one))
            x[0] ^= np.where(is_set, q - one, swap)
            x[i] ^= swap
    for i in range(1, width):
        x[i] ^= x[i - 1]
    turn = np.zeros(n, np.uint64)
    for bit in range(bits - 1, 0, -1):
        q = one << np.uint64(bit)
        turn ^= np.where((x[-1] & q) != 0, q - one, np.uint64(0))
    x ^= turn
    key = np.zeros(n, np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in range(width):
            key = (key << one) | ((x[i] >> np.uint64(bit)) & one)
    return key


def blocks(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points along the curve, and where each block starts in it."""
    return np.argsort(hilbert_keys(points), kind="stable"), np.arange(0, len(points), BLOCK)


def _exact_type(*values: np.ndarray) -> type:
    """Doubles, which multiply faster, if they can hold squared distances exactly."""
    largest = max(int(np.abs(v).max(initial=0)) for v in values)
    return float if 4 * values[0].shape[-1] * largest**2 < 2**53 else np.int64


def shortlists(entries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each box, which entries can be the nearest to a point in it.

    The entry nearest to the box's centre is the rival of all others: one that is farther away at
    the corner that suits it best is out. All values are whole numbers, so no rounding can mislead.
    """
    kind = _exact_type(entries, low, high)
    entries, low, high = entries.astype(kind), low.astype(kind), high.astype(kind)
    sizes = (entries**2).sum(axis=1)
    middle, width = low + high, high - low  # twice the centre and twice the reach
    cross = middle @ entries.T
    rival = np.argmin(sizes - cross, axis=1)
    possible = np.zeros(cross.shape, bool)
    for r in np.unique(rival):
        at = np.flatnonzero(rival == r)
        best = cross[at] - cross[at, r, None] + width[at] @ np.abs(entries - entries[r]).T
        possible[at] = sizes[r] - sizes + best >= 0
    return possible


def nearest(entries: np.ndarray, points: np.ndarray, starts: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, of equals the first, and its squared distance."""
    kind, found = _exact_type(entries, points), np.zeros(len(points), np.int64)
    quick, exact, sizes = entries.astype(kind), points.astype(kind), (entries**2).sum(axis=1).astype(kind)
    for start, end, short in zip(starts, np.r_[starts[1:], len(points)], possible):
        short = np.flatnonzero(short)
        if len(short) == 1:
            found[start:end] = short[0]
        else:
            found[start:end] = short[np.argmin(sizes[short] - 2 * (exact[start:end] @ quick[short].T), axis=1)]
    return found, ((points - entries[found]) ** 2).sum(axis=1)


def assign(entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` for points in any order."""
    order, starts = blocks(points)
    laid = points[order]
    low, high = np.minimum.reduceat(laid, starts), np.maximum.reduceat(laid, starts)
    found, error = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
    found[order], error[order] = nearest(entries, laid, starts, shortlists(entries, low, high))
    return found, error


def _write_blocks(rows: DataFrame, column: str, cuts: list[int], folder: str) -> None:
    def lay(batches):
        for _, vectors in matrices(batches, column, cuts[-1]):
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                points = vectors[:, a:b]
                if not points.size:
                    continue
                order, starts = blocks(points)
                laid = points[order]
                counts = np.diff(np.r_[starts, len(laid)])
                lists = [np.minimum.reduceat(laid, starts), np.maximum.reduceat(laid, starts), np.add.reduceat(laid, starts)]
                flat = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts * (b - a))], pa.int32()), pa.array(laid.ravel().astype(np.int32)))
                columns = [pa.array(np.full(len(starts), part, np.int32)), flat, *(pa.array(list(x), pa.list_(pa.int64())) for x in lists)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "points", "low", "high", "sums"])

    schema = "part int, points array<int>, low array<bigint>, high array<bigint>, sums array<bigint>"
    rows.select(column).mapInArrow(lay, schema).write.parquet(folder)


def _round(laid: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the points it is nearest to."""

    def add(batches):
        totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]
        for batch in batches:
            parts = batch.column("part").to_numpy()
            for part in np.unique(parts):
                entries, total = books.entries[part], totals[part]
                some = batch.filter(pa.array(parts == part))
                low, high, sums = (some.column(c).flatten().to_numpy().reshape(some.num_rows, -1) for c in ("low", "high", "sums"))
                possible = shortlists(entries, low, high)
                lengths = some.column("points").value_lengths().to_numpy().astype(np.int64) // entries.shape[1]
                alone = possible.sum(axis=1) == 1
                np.add.at(total, np.argmax(possible[alone], axis=1), np.c_[lengths[alone], sums[alone]])
                points = some.column("points").flatten().to_numpy().reshape(-1, entries.shape[1]).astype(np.int64)
                points = points[gather((np.cumsum(lengths) - lengths)[~alone], lengths[~alone])]
                lengths = lengths[~alone]
                found, _ = nearest(entries, points, np.cumsum(lengths) - lengths, possible[~alone])
                np.add.at(total, found, np.c_[np.ones(len(points), np.int64), points])
        for part, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), pa.array(list(total[used]), pa.list_(pa.int64()))], ["part", "entry", "totals"])

    found = laid.mapInArrow(add, "part int, entry int, totals array<bigint>").select("part", "entry", F.posexplode("totals").alias("at", "value"))
    lines = found.groupBy("part", "entry", "at").agg(F.sum("value").alias("value")).groupBy("part", "entry").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).value.alias("totals"))
    entries = [e.copy() for e in books.entries]
    for part, entry, totals in lines.collect():
        entries[part][entry] = np.array(totals[1:]) // totals[0]
    return Codebooks(books.cuts, entries)


def fit(rows: DataFrame, column: str, key: str, parts: int, size: int, rounds: int) -> Codebooks:
    """Codebooks of ``size`` entries for each of ``parts`` consecutive parts of the vectors.

    They start as the vectors with the smallest ``key`` (nulls last, then by content) and are fitted
    to all of ``rows`` in so many ``rounds``. Vectors are arrays of whole numbers below ``LIMIT``
    without nulls, as long as the one with the smallest key; others are left out. With fewer than
    ``size`` vectors there are fewer entries, and none for an empty table. If the length isn't a
    multiple of ``parts``, some parts have one dimension more.
    """
    spark = rows.sparkSession
    ensure_importable(spark)
    real = rows.filter(F.size(column) > 0)
    order = [F.col(key).asc_nulls_last(), F.col(column)]
    first = real.select(key, column).orderBy(*order).first()
    width = len(first[column]) if first else 0
    start = [r[column] for r in real.filter(F.size(column) == width).select(key, column).orderBy(*order).limit(size).collect()]
    cuts = [width * i // parts for i in range(parts + 1)]
    start = np.array(start, np.int64).reshape(len(start), width)
    books = Codebooks(cuts, [start[:, a:b] for a, b in zip(cuts, cuts[1:])])
    if width:
        folder = run_dir(spark, "vector-codes")
        _write_blocks(real, column, cuts, folder)
        for _ in range(rounds):
            books = _round(spark.read.parquet(folder), books)
    return books


def encode(rows: DataFrame, column: str, books: Codebooks) -> DataFrame:
    """``rows`` without ``column`` but with ``codes``, the number of the nearest entry of each part, and
    ``error``, the squared distance to them. Leaves out the rows that ``fit`` leaves out."""
    ensure_importable(rows.sparkSession)
    rows = rows.drop("codes", "error")
    kept = [f for f in rows.schema.fields if f.name != column]

    def work(batches):
        for part, vectors in matrices(batches, column, books.cuts[-1]):
            if not vectors.shape[1]:
                continue
            found = [assign(entries, vectors[:, a:b]) for entries, a, b in zip(books.entries, books.cuts, books.cuts[1:])]
            codes = pa.array(list(np.stack([f[0] for f in found], axis=1).astype(np.int32)), pa.list_(pa.int32()))
            error = pa.array(sum(f[1] for f in found))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), codes, error], [*(f.name for f in kept), "codes", "error"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "codes array<int>", "error bigint"])
    return rows.mapInArrow(work, schema)
