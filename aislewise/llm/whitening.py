"""Whitening of vectors along their leading directions of variance.

Two passes over the vectors give exact sums and the covariance. Its leading eigenvalues are found by
spectrum slicing: the signs of the pivots of a factorised, shifted covariance tell how many
eigenvalues lie above the shift, so halving ranges isolates each eigenvalue under its number.
Rayleigh quotient iteration then converges inside the range, and the counts at its ends certify
that no eigenvalue is missed or numbered wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
PIVOT_RATIO = (1 + 17 ** 0.5) / 8  # Bunch and Parlett 1971: bounds the growth of the pivots
ROUNDING = 1e-13
SEED = 5


class Whitening(NamedTuple):
    """``sums`` over the ``count`` fitted vectors; ``variances`` and unit ``directions`` by falling
    variance; ``total`` variance of all directions."""
    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def projection(self) -> np.ndarray:
        return self.directions.T / np.sqrt(self.variances)


def complete(vector: Column) -> Column:
    """Whether a vector is not null or empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law it is the number of positive pivots of the shifted matrix's LDL' factors. A
    pivot of two rows, taken where the diagonal is weak, has one positive and one negative value.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i, j = sorted(divmod(int(size.argmax()), len(rest)))
        if not size[i, j]:
            break
        strongest = int(size.diagonal().argmax())
        if size[strongest, strongest] >= PIVOT_RATIO * size[i, j]:
            pivot = [strongest]
            above += int(rest[strongest, strongest] > 0)
        else:
            pivot = [i, j]
            above += 1
        for place, row in enumerate(pivot):
            rest[[place, row]] = rest[[row, place]]
            rest[:, [place, row]] = rest[:, [row, place]]
        n = len(pivot)
        cross = rest[n:, :n]
        rest = rest[n:, n:] - cross @ np.linalg.solve(rest[:n, :n], cross.T)
    return above


def _isolated(matrix: np.ndarray, components: int, least: float) -> Iterator[tuple[int, float, float]]:
    """For each leading eigenvalue its number, from 0, and a range holding it and no other. A range
    of width ``least`` or less may hold several that are equal to rounding."""
    top = float(np.abs(matrix).sum(axis=1).max()) + least
    ranges = [(-least, top, eigenvalues_above(matrix, -least), 0)]
    while ranges:
        low, high, above_low, above_high = ranges.pop()
        if above_low == above_high or above_high >= components:
            continue
        if above_low == above_high + 1 or high - low <= least:
            for number in range(above_high, min(above_low, components)):
                yield number, low, high
            continue
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]


def _converge(matrix: np.ndarray, number: int, low: float, high: float, found: np.ndarray,
              least: float) -> tuple[float, np.ndarray]:
    """The eigenvalue between ``low`` and ``high`` and its unit vector, at right angles to those
    already ``found``.

    Some eigenvalue lies no farther from a Rayleigh quotient than its residual. While that reach
    leaves the range, the shift is its middle and the range is halved by counting; inside it, the
    quotient itself is the next shift, and convergence is cubic.
    """
    vector = np.random.default_rng(SEED + number).normal(size=len(matrix))
    shift, close = (low + high) / 2, False
    for _ in range(200):
        last = close
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + least / 8) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if close := residual <= least and low - least <= value <= high + least:
            if last:
                return value, vector
            shift = value  # one more step, to the last digits
        elif low < value - residual and value + residual < high:
            shift = value
        else:
            if high - low > least:
                middle = (low + high) / 2
                low, high = (middle, high) if eigenvalues_above(matrix, middle) > number else (low, middle)
            shift = (low + high) / 2
    raise ArithmeticError(f"eigenvalue {number + 1} did not converge")


def leading_eigenpairs(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Directions without variance beyond rounding errors are left out, so fewer may return.
    """
    least = ROUNDING * max(float(np.trace(matrix)), np.finfo(float).tiny)
    values, vectors = [], np.zeros((0, len(matrix)))
    for number, low, high in sorted(_isolated(matrix, components, least)):
        if high <= least * len(matrix):
            break
        value, vector = _converge(matrix, number, low, high, vectors, least)
        if value <= least * len(matrix):
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rows(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _sums(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum of every dimension; exact for whole numbers."""
    kind = vectors.schema[0].dataType.elementType.simpleString()
    kind = "long" if kind in ("tinyint", "smallint", "int", "bigint") else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            total += _rows(batch.column(0), length).sum(axis=0, dtype=total.dtype)
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(total)], ["cell", "total"])

    return _collected(vectors.mapInArrow(add, f"cell int, total {kind}"), length)


def _covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance around ``mean``; vectors are centred before they are multiplied."""
    length = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            centred = _rows(batch.column(0), length) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(length * length), pa.int32()), pa.array(total.ravel())],
                                         ["cell", "total"])

    products = _collected(vectors.mapInArrow(multiply, "cell int, total double"), length * length)
    square = products.reshape(length, length) / count
    return (square + square.T) / 2


def _collected(parts: DataFrame, cells: int) -> np.ndarray:
    """Add the partitions' totals of each cell; only the ``cells`` sums reach the driver."""
    found = parts.groupBy("cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell")
    return found.total.to_numpy() if len(found) else np.zeros(cells)


def fit_whitening(df: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Learn the leading directions of variance from all vectors of a table.

    Vectors that are null, empty or hold null or non-finite entries take no part, nor do those of
    another length than most. Repeated rows count each time. Without vectors, or when all are equal,
    there are no directions.
    """
    whole = df.select(F.col(vector_col).alias("vector")).where(complete(F.col("vector")))
    usual = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    fitted = whole.where(F.size("vector") == usual["length"])
    count, sums = usual["count"], _sums(fitted, usual["length"])
    spread = _covariance(fitted, sums / count, count)
    return Whitening(count, sums, *leading_eigenpairs(spread, components), float(np.trace(spread)))


def whiten(vector: Column, model: Whitening) -> Column:
    """A vector's place along each direction, in standard deviations from the mean; null for
    vectors that :func:`fit_whitening` leaves out."""
    mean, projection = model.mean, model.projection if len(model.variances) else np.zeros((len(model.sums), 0))

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        places = (_rows(vectors.drop_null(), len(mean)) - mean) @ projection if known.any() else np.zeros((0, 0))
        ends = np.concatenate([[0], np.cumsum(known * projection.shape[1])])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places.ravel()),
                                        mask=pa.array(~known))

    return whitened(F.when(complete(vector) & (F.size(vector) == len(mean)), vector))


def identity_error(df: DataFrame, vector_col: str, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity: the largest absolute entry of
    their difference, measured over all fitted vectors."""
    size = len(model.variances)
    if not size:
        return 0.0
    places = df.select(whiten(F.col(vector_col), model).alias("vector")).where("vector is not null")
    return float(np.abs(_covariance(places, np.zeros(size), model.count) - np.eye(size)).max())
