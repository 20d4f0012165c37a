"""Whiten vectors along the leading components of their covariance.

Spark adds up the covariance of the centred vectors; only this square matrix,
whose size is that of one vector squared, reaches the driver.  There it becomes
tridiagonal by Householder reflections.  Sturm counts (how many eigenvalues lie
below a number) drive a bisection for the leading eigenvalues, and inverse
iteration finds their vectors, made orthogonal again where eigenvalues lie close
together.  The components then go to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.packed import sum_of_tasks
from gradewell.operators.moments import sum_vectors
from gradewell.session import ship_package

COMPONENTS = 8
#: Entries become integers: floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 1024, 100_000
_ROWS = 4096
#: Eigenvalues below this share of the trace are rounding errors of zero.
_NOTHING = 1e-12
_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, side diagonal, reflections) of a symmetric matrix by Householder's method."""
    a = matrix.astype(np.float64).copy()
    d = len(a)
    reflections = np.zeros((max(d - 2, 0), d))
    for k in range(d - 2):
        column = a[k + 1 :, k].copy()
        size = np.linalg.norm(column)
        if np.linalg.norm(column[1:]) == 0:
            continue
        v = column.copy()
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        reflections[k, k + 1 :] = v
        block = a[k + 1 :, k + 1 :]
        p = 2 * (block @ v)
        q = p - (v @ p) * v
        block -= np.outer(v, q) + np.outer(q, v)
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(size, column[0])
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def sturm_counts(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each number of ``at``."""
    least = np.finfo(np.float64).tiny / _EPS
    below = np.zeros(len(at), dtype=np.int64)
    pivot = np.ones(len(at))
    for value, beside in zip(diagonal, np.insert(side, 0, 0)):
        pivot = value - at - beside**2 / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, all bisected side by side."""
    d = len(diagonal)
    reach = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    room = _EPS * max(abs(low[0]), abs(high[0]), np.finfo(np.float64).tiny) * 4
    low, high = low - room, high + room
    wanted = d - 1 - np.arange(k)  # so many eigenvalues lie below the i-th largest
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        over = sturm_counts(diagonal, side, middle) > wanted
        high, low = np.where(over, middle, high), np.where(over, low, middle)


def _solve_shifted(diagonal: np.ndarray, side: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - value) x = right by elimination with row exchanges; pivots are ``least`` at least."""
    d = len(diagonal)
    main, up, up2 = (diagonal - value).tolist(), [*side.tolist(), 0.0], [0.0] * d
    b, low = right.tolist(), side.tolist()
    for i in range(d - 1):
        if abs(low[i]) > abs(main[i]):
            factor = main[i] / low[i]
            main[i], main[i + 1], up[i] = low[i], up[i] - factor * main[i + 1], main[i + 1]
            up2[i], up[i + 1] = up[i + 1], -factor * up[i + 1]
            b[i], b[i + 1] = b[i + 1], b[i] - factor * b[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > least else least
            factor = low[i] / main[i]
            main[i + 1] -= factor * up[i]
            b[i + 1] -= factor * b[i]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    x = [0.0] * (d + 2)
    for i in range(d - 1, -1, -1):
        x[i] = (b[i] - up[i] * x[i + 1] - up2[i] * x[i + 2]) / main[i]
    return np.array(x[:d])


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, largest first, and their unit vectors as rows."""
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(k), np.eye(len(matrix))[:k]
    diagonal, side, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, side, k)
    size = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0.0)
    random = np.random.default_rng(0)
    vectors = np.zeros((k, len(matrix)))
    first = 0  # of the cluster of close eigenvalues
    for i in range(k):
        if i and values[i - 1] - values[i] > 1e-3 * size:
            first = i
        value = values[i]
        if i > first:  # equal values need different shifts
            value = min(value, shifted - 10 * _EPS * size)
        shifted = value
        x = random.uniform(0.5, 1, len(matrix))
        for _ in range(5):
            x = _solve_shifted(diagonal, side, value, x / np.linalg.norm(x), _EPS * size)
            for _ in range(2):
                x -= vectors[first:i].T @ (vectors[first:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(vectors @ v, v)
    return values * scale, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    """The integer vectors of a task, a few thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch[column].slice(at, _ROWS)
            values = np.floor(part.flatten().to_numpy(zero_copy_only=False) * STEPS)
            if np.abs(values).max(initial=0) >= 2.0**43:
                raise ValueError("a vector's entry is too large to become an integer of this scale")
            yield values.astype(np.int64).reshape(len(part), -1) + SHIFT


def _sum_of_squares(rows: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of y y' and of y, as one array; y is what ``change`` makes of the integer vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for x in _blocks(batches, "_vector"):
            y = change(x)
            total[:size] += y.T @ y
            total[size] += y.sum(0)
        lines = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), size).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), lines], names=["line", "_v"])

    parts = rows.select("_vector").mapInArrow(run, "line int, _v array<double>")
    lines = sum_vectors(parts, ["line"], rows.rdd.getNumPartitions()).collect()
    out = np.zeros((size + 1, size))
    for r in lines:
        out[r.line] = r["_s"]
    return out


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the leading components, scaled to variance one.

    Returns a row per vector and component (numbered from 1 by falling
    eigenvalue): the id, ``component``, ``n`` (vectors fitted), ``deviation`` (the
    exact sum of (n x - S)^2, with x the integer vector and S the sum of all),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity).

    Null and empty vectors and those with null or non-finite entries are left
    out.  Rows count as often as they occur, whatever their ids.  Directions
    without variance are no components, so fewer than ``components`` come back for
    few or flat vectors, and none for a single one.  Vectors of different lengths
    are fitted apart.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col), F.col(vector_col).cast("array<double>").alias("_vector")).where("size(_vector) > 0")
    rows = rows.where(F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    kind = vectors.schema[id_col].dataType.simpleString()
    ddl = f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    sizes = [r[0] for r in rows.select(F.size("_vector")).distinct().orderBy(F.size("_vector")).collect()]
    parts = [_whiten_equal(rows.where(F.size("_vector") == size), size, id_col, components, ddl) for size in sizes]
    if not parts:
        return vectors.sparkSession.createDataFrame([], ddl)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _whiten_equal(rows: DataFrame, size: int, id_col: str, components: int, ddl: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size + 1, dtype=np.int64)
        for x in _blocks(batches, "_vector"):
            total[0] += len(x)
            total[1:] += x.sum(0)
        return total

    totals = sum_of_tasks(rows.select("_vector"), count, size + 1)
    n, sums = int(totals[0]), totals[1:]
    base, rest = sums // n, sums % n  # the mean is base + rest / n
    centred = lambda x: (x - base) - rest / n
    covariance = _sum_of_squares(rows, size, centred)[:size] / n
    values, axes = leading_components(covariance, min(components, size))
    trace = float(np.trace(covariance))
    real = values > _NOTHING * trace
    values, axes = values[real], axes[real]
    project = axes.T / np.sqrt(values)
    k = len(values)
    error = 0.0
    if k:
        spread = _sum_of_squares(rows, k, lambda x: centred(x) @ project) / n
        error = float(np.abs(spread[:k] - np.outer(spread[k], spread[k]) - np.eye(k)).max())
    rest_squares = sum(int(r) ** 2 for r in rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in _blocks([batch], "_vector"):
                y = x - base
                # The sum of (n y - rest)^2, opened up so that its parts fit whole numbers.
                squares = [n * n * int(a) - 2 * n * int(b) + rest_squares for a, b in zip((y * y).sum(1), (y * rest).sum(1))]
                again = pa.array(np.repeat(np.arange(at, at + len(x)), k))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[id_col].take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(k * len(x), n)),
                        pa.array([s for s in squares for _ in range(k)], pa.decimal128(38, 0)), pa.array((centred(x) @ project).ravel()),
                        pa.array(np.tile(values / trace, len(x)) if k else np.zeros(0)), pa.array(np.full(k * len(x), error)),
                    ],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )
                at += len(x)

    return rows.mapInArrow(run, ddl)


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """All embeddings along their eight leading components.

    ``deviation`` is null where it exceeds a long, which takes some millions of vectors.
    """
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
