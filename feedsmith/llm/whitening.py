"""Whitening of vectors: their leading principal components, scaled to
variance 1 and uncorrelated.

Spark sums up the covariance of all distinct vectors; the driver only gets that
one matrix.  Its eigenvalues are found by slicing the spectrum: the signs of
the pivots of V - sI, factorised as LDL', count the eigenvalues above s, and
halving intervals by such counts isolates each of the leading ones.  Rayleigh
quotient iteration then converges to its eigenvector, and counts on either side
of each eigenvalue confirm its number."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedsmith.llm.common import releasing_memory, stored

#: Eigenvalues below this share of the largest are taken for rounding errors.
LEAST = 1e-12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` exceed ``shift``: as
    many as pivots of ``matrix - shift I`` are positive."""
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    tiny = np.finfo(float).eps * max(float(np.abs(matrix).max()), np.finfo(float).tiny)
    while len(rest):
        # The largest pivot on the diagonal keeps the rounding errors small.
        k = int(np.abs(np.diagonal(rest)).argmax())
        if k:
            rest[[0, k]] = rest[[k, 0]]
            rest[:, [0, k]] = rest[:, [k, 0]]
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
        count += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0] / pivot, rest[0, 1:])
    return count


def _refined(matrix: np.ndarray, shift: float, known: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to ``known``."""
    def cleaned(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - known.T @ (known @ x)
        return x / np.linalg.norm(x)

    x, eye, scale = cleaned(rng.standard_normal(len(matrix))), np.eye(len(matrix)), np.abs(matrix).max()
    for step in range(40):
        try:
            x = cleaned(np.linalg.solve(matrix - shift * eye, x))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += scale * 1e-15
            continue
        value = float(x @ matrix @ x)
        if np.linalg.norm(matrix @ x - value * x) <= 1e-14 * len(matrix) * scale and step > 2:
            break
        if step > 1:  # first some steps towards the interval's own vector
            shift = value
    return value, x


def leading_eigenpairs(matrix: np.ndarray, most: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues of a covariance ``matrix``, falling,
    and their unit vectors as rows.  Those that are zero are left out."""
    rng, top = np.random.default_rng(seed), float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(most, len(matrix)) + 1):
        low, high = LEAST * top, values[-1] * (1 + 1e-12) if values else top
        if eigenvalues_above(matrix, low) < number:
            break
        upper, lower = (eigenvalues_above(matrix, x) for x in (high, low))
        while True:
            middle = (low + high) / 2
            close = high - low <= 1e-13 * top
            if close or lower == number and upper == number - 1:
                value, vector = _refined(matrix, middle, vectors, rng)
                if close or low < value <= high:
                    break
            count = eigenvalues_above(matrix, middle)
            low, lower, high, upper = (middle, count, high, upper) if count >= number else (low, lower, middle, count)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    margin = 1e-10 * top
    for number, value in enumerate(values, 1):
        if not eigenvalues_above(matrix, value + margin) < number <= eigenvalues_above(matrix, value - margin):
            raise ArithmeticError(f"eigenvalue {number} could not be confirmed")
    return np.array(values), vectors


class Whitening(NamedTuple):
    """A fitted transform.  ``n`` distinct vectors with the sums ``sums``;
    ``values`` and ``vectors``: the eigenpairs of their covariance, of trace
    ``trace``; ``error``: by how much the covariance of the whitened vectors
    differs from the identity at most."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def is_complete(vector: str | Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def _summed(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of a matrix that ``rows_of`` makes of many of
    them at a time; tasks send one matrix each, and Spark adds them up."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                part = rows_of(values.reshape(batch.num_rows, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], names=["i", "entries"])

    parts = vectors.mapInArrow(releasing_memory(partial), f"i long, entries array<{kind}>")
    entries = parts.select("i", F.posexplode("entries").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    found = entries.orderBy("i", "j").toPandas()
    return found["x"].to_numpy().reshape(int(found["i"].max()) + 1, -1)


def fit_whitening(vectors: DataFrame, column: str, most: int = 16) -> Whitening | None:
    """The transform to ``most`` components at most, fitted to the vectors in
    an array column, each distinct one counted once.

    Vectors that are NULL or hold a NULL or non-finite entry don't count, nor
    do those shorter than the longest.  Without any other, there is no
    transform.  Components without variance are left out.  The driver holds a
    square matrix of the vectors' length, which is fine up to some thousand."""
    distinct = stored(vectors.where(is_complete(column)).select(F.col(column).alias("v")).distinct(), "distinct-vectors")
    longest = distinct.agg(F.max(F.size("v"))).first()[0]
    if not longest:
        return None
    distinct = distinct.where(F.size("v") == longest)
    n = distinct.count()
    whole = isinstance(distinct.schema["v"].dataType.elementType, IntegralType)
    sums = _summed(distinct, lambda x: x.sum(axis=0, dtype=np.int64 if whole else float)[None], "long" if whole else "double")[0]
    mean = sums / n
    covariance = _summed(distinct, lambda x: (x - mean).T @ (x - mean), "double") / n
    covariance = (covariance + covariance.T) / 2
    fit = Whitening(n, sums, *leading_eigenpairs(covariance, most), float(np.trace(covariance)), 0.0)
    if not len(fit.values):
        return fit
    again = _summed(distinct, lambda x: np.vstack([fit.apply(x).T @ fit.apply(x), fit.apply(x).sum(axis=0)]), "double") / n
    return fit._replace(error=float(np.abs(again[:-1] - np.outer(again[-1], again[-1]) - np.eye(len(fit.values))).max()))


def whiten(vectors: DataFrame, column: str, fit: Whitening | None) -> DataFrame:
    """``vectors`` with ``whitened``, an array of the components of each
    vector in ``column``; NULL for those that :func:`fit_whitening` leaves out.
    An input column ``whitened`` is replaced."""
    if fit is None:
        return vectors.withColumn("whitened", F.lit(None).cast("array<double>"))

    @F.pandas_udf("array<double>")
    def components(rows: pd.Series) -> pd.Series:
        whole = rows.notna()
        found = iter(fit.apply(np.stack(rows[whole].to_numpy())) if whole.any() else ())
        return pd.Series([next(found) if x else None for x in whole])

    usable = is_complete(column) & (F.size(column) == len(fit.sums))
    return vectors.withColumn("whitened", components(F.when(usable, F.col(column))))
