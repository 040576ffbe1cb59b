"""Whitening of embeddings by their leading principal components.

The covariance of all vectors comes from exact sums of whole numbers.  Its
leading eigenvalues are found by spectrum slicing: the signs of the pivots in
an LDL' factorisation of the covariance, shifted by some value, tell how many
eigenvalues lie above that value.  Halving an interval by such counts isolates
one eigenvalue, Rayleigh quotient iteration then converges to it, and two more
counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.tables import kept
from pitwall.llm.vectors import is_finite, matrix, whole_numbers

#: Components are multiplied by this, rounded down, and raised by the offset.
SCALE = 1024
OFFSET = 100_000
LIMIT = 1 << 31

#: Eigenvalues below this share of their sum count as zero.
LEAST_SHARE = 1e-12

#: Vectors that are worked on at once.
BLOCK = 4096

_EPS = np.finfo(float).eps


def eigenvalues_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``, by the inertia of LDL'.

    Rows and columns are exchanged, and pivots of two rows taken, where a
    single pivot would be too small (Bunch and Kaufman's rule).
    """
    rest = symmetric - shift * np.eye(len(symmetric))
    tiny = _EPS * max(np.abs(symmetric).max(), abs(shift), np.finfo(float).tiny)
    bound = (1 + 17**0.5) / 8
    above = 0
    while len(rest):
        column = np.abs(rest[1:, 0])
        far = 1 + int(column.argmax()) if len(column) else 0
        off = column.max(initial=0.0)
        width = 1
        if abs(rest[0, 0]) < bound * off:
            others = np.abs(np.delete(rest[far], far)).max()
            if abs(rest[0, 0]) * others < bound * off**2:
                if abs(rest[far, far]) >= bound * others:
                    rest = _exchanged(rest, 0, far)
                else:
                    rest, width = _exchanged(rest, 1, far), 2
        if width == 2:
            above += 1  # such a pivot has one eigenvalue of either sign
            rest = rest[2:, 2:] - rest[2:, :2] @ np.linalg.solve(rest[:2, :2], rest[:2, 2:])
        else:
            pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
            above += int(pivot > 0)
            rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
    return above


def _exchanged(symmetric: np.ndarray, one: int, other: int) -> np.ndarray:
    order = np.arange(len(symmetric))
    order[[one, other]] = order[[other, one]]
    return symmetric[np.ix_(order, order)]


def leading_eigenpairs(symmetric: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and unit eigenvectors as rows.

    Equal eigenvalues get any orthogonal vectors of their common space.
    """
    size = len(symmetric)
    radius = float(np.abs(symmetric).sum(axis=1).max(initial=0.0))
    narrow = 8 * size * _EPS * radius
    values, vectors = [], np.zeros((0, size))
    for number in range(1, min(most, size) + 1):
        low, high, fewest, top = -radius - narrow, radius + narrow, size, 0
        while True:
            # Between low and high lies the eigenvalue of this number, and maybe others.
            while (fewest > number or top < number - 1) and high - low > narrow:
                middle = (low + high) / 2
                count = eigenvalues_above(symmetric, middle)
                if count >= number:
                    low, fewest = middle, count
                else:
                    high, top = middle, count
            value, vector = _iterated(symmetric, (low + high) / 2, vectors, number)
            if high - low <= narrow or _has_number(symmetric, value, number, narrow):
                break
            # The iteration went to a neighbour: start nearer.
            middle = (low + high) / 2
            count = eigenvalues_above(symmetric, middle)
            low, high = (middle, high) if count >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _has_number(symmetric: np.ndarray, value: float, number: int, margin: float) -> bool:
    return eigenvalues_above(symmetric, value + margin) < number <= eigenvalues_above(symmetric, value - margin)


def _iterated(symmetric: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to those found.

    Two steps of inverse iteration turn to the nearest eigenvector; from there
    the Rayleigh quotient is the shift of each next step.
    """
    size = len(symmetric)
    vector = np.random.default_rng(seed).standard_normal(size)
    value, scale = shift, max(np.abs(symmetric).max(), np.finfo(float).tiny)
    for step in range(30):
        shifted = symmetric - value * np.eye(size)
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + 4 * _EPS * scale * np.eye(size), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ symmetric @ vector)
        if step >= 2 and np.linalg.norm(symmetric @ vector - quotient * vector) <= 4 * size * _EPS * scale:
            return quotient, vector
        value = quotient if step >= 2 else shift
    return quotient, vector


def _sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each component."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = matrix(batch.column(0), size).sum(axis=0)
            yield pa.record_batch(
                [pa.array(np.arange(size)), pa.array(sums), pa.array(np.full(size, batch.num_rows))],
                names=["component", "total", "rows"],
            )

    sums = (
        vectors.select("x")
        .mapInArrow(add, "component long, total long, rows long")
        .groupBy("component")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows"))
        .orderBy("component")
        .collect()
    )
    return sums[0]["rows"], [int(row["total"]) for row in sums]


def _products(vectors: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the products of each two centred components.

    Whole numbers give an exact sum as long as a single product is below 2**53.
    """

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, reached = None, 0.0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                x = centred(matrix(batch.column(0).slice(start, BLOCK), size))
                most = float(np.abs(x).max(initial=0.0)) ** 2 * len(x)
                if total is not None and reached + most >= 2.0**53:
                    yield _entries(total)
                    total, reached = None, 0.0
                total, reached = x.T @ x + (0 if total is None else total), reached + most
        if total is not None:
            yield _entries(total)

    rows = (
        vectors.select("x")
        .mapInArrow(multiply, "line int, place int, total double")
        .groupBy("line", "place")
        .agg(F.sum(F.col("total").cast("decimal(38,12)")).alias("total"))
        .collect()
    )
    width = 1 + max(row["place"] for row in rows)
    products = np.zeros((width, width), dtype=object)
    for row in rows:
        products[row["line"], row["place"]] = products[row["place"], row["line"]] = row["total"]
    return products


def _entries(total: np.ndarray) -> pa.RecordBatch:
    line, place = np.triu_indices(len(total))
    return pa.record_batch(
        [pa.array(line.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(total[line, place])],
        names=["line", "place", "total"],
    )


def whitened_vectors(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error.

    Each entry c counts as floor(1024 * c) + 100000.  All vectors are fitted and
    whitened but those that are null, empty, or hold null or non-finite entries,
    and those of another length than most (the shorter, if as many).
    ``deviation`` is n squared times the squared distance from the mean, null if
    beyond 64 bits.  Components without variance have no rows, so equal vectors
    or a single one give an empty result.  Repeated rows count each; other
    columns are ignored.
    """
    finite = embeddings.where(is_finite("embedding") & (F.size("embedding") > 0))
    sizes = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if not sizes:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = sizes[0]["size"]
    vectors = kept(
        finite.where(F.size("embedding") == size).select(
            F.transform(whole_numbers("embedding", SCALE, LIMIT), lambda c: c + OFFSET).alias("x"), "vec_id"
        ),
        "vectors",
    )
    n, sums = _sums(vectors, size)
    # The mean is base + over / n, with whole numbers throughout.
    base = np.array([s // n for s in sums])
    over = np.array([s % n for s in sums], dtype=object)
    products = _products(vectors, size, lambda x: (x - base).astype(float))
    covariance = ((products * n - np.outer(over, over)) / n**2).astype(float)
    values, axes = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    real = values > LEAST_SHARE * trace
    if not real.any():
        return embeddings.sparkSession.createDataFrame([], schema)
    values, axes = values[real], axes[real]
    weights, rest = (axes / np.sqrt(values)[:, None]).T, (over / n).astype(float)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - base) - rest) @ weights

    spread = _products(vectors, size, project).astype(float) / n
    error = float(np.abs(spread - np.eye(len(values))).max())

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                x = matrix(part.column(0), size)
                count = len(x) * len(values)
                yield pa.record_batch(
                    [
                        part.column(1).take(pa.array(np.repeat(np.arange(len(x)), len(values)))),
                        pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(count, n)),
                        pa.array(np.repeat(_deviations(x - base, over, n), len(values)), pa.int64()),
                        pa.array(project(x).ravel()),
                        pa.array(np.tile(values / trace, len(x))),
                        pa.array(np.full(count, error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(whiten, schema)


def _deviations(x: np.ndarray, over: np.ndarray, n: int) -> np.ndarray:
    """Sum of (n * x - over) ** 2 of each row, in whole numbers of any size."""
    exact = n * n * _dots(x, x) - 2 * n * _dots(x, over[None]) + int(over @ over)
    return np.where(exact < 1 << 63, exact, None)


def _dots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows."""
    fits = int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * x.shape[1] < 1 << 63
    kind = np.int64 if fits else object
    return (x.astype(kind) * y.astype(kind)).sum(axis=1).astype(object)
