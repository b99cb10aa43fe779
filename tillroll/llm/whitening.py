"""Whitening of embedding tables: the leading principal axes, each scaled to variance one.

Vectors are held in fixed point, as whole numbers, so their count, sums and squared
distances from the mean are exact and don't depend on how rows are spread.  The
covariance matrix is never formed.  One pass over the table multiplies it with a thin
block of directions: every task centres its vectors and returns one small product.

The axes come from Chebyshev-filtered subspace iteration.  A polynomial in the
covariance, built up by a three-term recurrence, damps all directions whose variance
lies below the block's; QR and a Rayleigh-Ritz step then turn the block towards the
axes.  It ends when the residual of every wanted axis certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import stored

#: Fixed-point units per 1.0, and the value that 0.0 is held as.
SCALE, OFFSET = 64, 1_000_000
#: Vectors with an entry beyond this are left out, like those with infinite ones.
LARGEST_ENTRY = 2.0**31
#: Directions carried beyond the wanted ones, as a share of them and at least.
SPARE_SHARE, SPARE_LEAST = 0.5, 8
#: Highest degree of a filter, and by how much it may favour one wanted axis over another.
DEGREE, FAVOUR = 10, 1e8
#: A residual this small, against the largest variance, certifies an axis.
CERTIFIED, CERTIFIED_AT_LEAST = 2e-14, 1e-11
MAX_TURNS = 200
#: Axes whose variance is a smaller share of the largest hold rounding errors only.
NO_VARIANCE = 1e-12
#: Tasks that add up the products of all others.
ADDERS = 8


@dataclass(frozen=True)
class Whitening:
    """Axes of a table of ``n`` points with these ``sums``; ``axes`` has a column for each."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, points: np.ndarray) -> np.ndarray:
        return _centred(points, self.n, self.sums) @ (self.axes / np.sqrt(self.variances))


def fixed_points(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, point) of the vectors that are complete, with entries as whole numbers.

    Null vectors and those with null, infinite or NaN entries are left out, and so
    are those of another length than most (of equally common lengths, the longest
    stays).
    """
    entries = F.transform(column, lambda c: c.cast("double"))
    complete = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY))
    kept = vectors.select(F.col("vec_id").cast("long"), entries.alias("entries")).where(complete)
    point = F.transform("entries", lambda c: F.floor(c * SCALE).cast("long") + OFFSET)
    points = stored(kept.select("vec_id", point.alias("point")), "points")
    usual = points.groupBy(F.size("point").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return points.where(F.size("point") == (usual["length"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * points - sums) / n


def _total(points: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``of_batch`` over all points; None without any."""

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            columns = [pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str]), pa.array([list(total.shape)], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["data", "kind", "shape"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(of_batch(_matrix(batch.column(0))) for batch in batches if batch.num_rows)

    def read(rows: list[dict]) -> Iterator[np.ndarray]:
        return (np.frombuffer(row["data"], row["kind"]).reshape(row["shape"]) for row in rows)

    schema = "data binary, kind string, shape array<int>"
    added = points.select("point").mapInArrow(parts, schema).repartition(ADDERS)
    sums = added.mapInArrow(lambda batches: add(array for batch in batches for array in read(batch.to_pylist())), schema)
    found = list(read(sums.toArrow().to_pylist()))
    return sum(found[1:], start=found[0]) if found else None


def _lowest_variance(times: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator, steps: int = 8) -> float:
    """A lower bound for all variances from a few Lanczos steps."""
    basis = [np.linalg.qr(rng.standard_normal((size, 1)))[0]]
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        image = times(basis[-1])
        diagonal.append((basis[-1].T @ image).item())
        so_far = np.hstack(basis)
        for _ in range(2):
            image = image - so_far @ (so_far.T @ image)
        beside.append(float(np.linalg.norm(image)))
        if beside[-1] <= 1e-10 * max(map(abs, diagonal)):
            break
        basis.append(image / beside[-1])
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(small)[0]) - beside[-1])


def _degree(low: float, high: float, top: float, last: float) -> int:
    """Highest degree at which a filter for [low, high] favours ``top`` over ``last`` by no more than ``FAVOUR``."""
    growth = lambda value: np.arccosh(max(1.0, 1 + 2 * (value - high) / (high - low)))
    return int(np.clip(np.log(FAVOUR) / max(growth(top) - growth(last), 1e-9), 2, DEGREE))


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small on [low, high] and one at ``top``, applied to the block."""
    middle, half = (high + low) / 2, (high - low) / 2
    first = scale = half / (top - middle)
    before, now = block, (image - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def leading_axes(times: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, and their unit eigenvectors.

    ``times`` multiplies the matrix with a block of columns.
    """
    rng = np.random.default_rng(seed)
    count = min(count, size)
    width = min(size, count + max(SPARE_LEAST, int(count * SPARE_SHARE)))
    low = _lowest_variance(times, size, rng) if width < size else 0.0
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    image = times(block)
    worst = np.inf
    for _ in range(MAX_TURNS):
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.linalg.norm(image[:, :count] - block[:, :count] * values[:count], axis=0).max() / max(values[0], np.finfo(float).tiny)
        # Rounding stops the fall of the residuals at some point; no further pass would help then.
        if off <= CERTIFIED or width == size or (off <= CERTIFIED_AT_LEAST and off > worst / 2):
            return values[:count], block[:, :count]
        worst = off
        high = max(values[-1], low + 1e-9 * values[0])
        block = _filtered(times, block, image, low, high, max(values[0], high * (1 + 1e-9)), _degree(low, high, values[0], values[count - 1]))
        block = np.linalg.qr(block)[0]
        image = times(block)
    raise ArithmeticError(f"no certified axes after {MAX_TURNS} turns")


def fit_whitening(points: DataFrame, components: int = 32) -> Whitening | None:
    """The leading axes of all ``points`` (point); None without any.

    There are fewer than ``components`` if the points vary in fewer directions.
    """
    counted = _total(points, lambda batch: np.append(batch.sum(axis=0), len(batch)))
    if counted is None:
        return None
    n, sums = int(counted[-1]), counted[:-1]

    def times(block: np.ndarray) -> np.ndarray:
        def part(batch: np.ndarray) -> np.ndarray:
            centred = _centred(batch, n, sums)
            return centred.T @ (centred @ block)

        return _total(points, part) / n

    total = float(_total(points, lambda batch: np.square(_centred(batch, n, sums)).sum(keepdims=True)).item()) / n
    if total == 0:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    values, axes = leading_axes(times, len(sums), components)
    real = values > NO_VARIANCE * values[0]
    return Whitening(n, sums, axes[:, real], values[real], total)


def identity_error(points: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened points and the identity."""
    size = len(fitted.variances)
    if not size:
        return 0.0

    def part(batch: np.ndarray) -> np.ndarray:
        white = fitted.project(batch)
        return white.T @ white

    return float(np.abs(_total(points, part) / fitted.n - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) of every complete vector.

    ``vectors`` has vec_id and embedding; see ``fixed_points`` for those left out.
    Other columns are ignored; repeated rows count as often as they occur.
    ``whitened`` holds the vector's place on each axis, the one of largest variance
    first, over its standard deviation, and ``explained`` each axis's share of the
    whole variance; both are shorter than ``components`` if the vectors vary in fewer
    directions.  ``deviation`` is the exact squared distance of n times the point
    from the sum of all points (null where it exceeds a long).
    """
    points = fixed_points(vectors)
    fitted = fit_whitening(points, components)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    error = identity_error(points, fitted)
    explained = (fitted.variances / (fitted.total_variance or 1)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(1))
            away = fitted.n * values - fitted.sums
            fits = np.square(away.astype(float)).sum(axis=1) < 9.2e18
            white = fitted.project(values)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * white.shape[1]
            columns = [
                batch.column(0),
                pa.array(np.square(away).sum(axis=1), pa.int64(), mask=~fits),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    placed = points.select("vec_id", "point").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(share) for share in explained]).cast("array<double>")
    return placed.select("vec_id", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
