"""Whitens embeddings: projects them on their principal components and gives each a variance of one.

Entries are rounded down to a grid of 64ths and made whole numbers.  The mean
and the covariance come from each distinct vector once, so copies don't
weigh.  Tasks sum up the products of their own vectors, centred on the mean's
whole part: such sums of whole numbers have no rounding error up to 2^53, and
their number depends on the vectors' length alone.  The driver gets the
covariance, finds its eigenvectors and sends them to the tasks that whiten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.eigen import WIDE, eigenvectors
from netpulse.llm.graph import stored
from netpulse.llm.shipping import ship_package
from netpulse.session import run_dir

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16
_ROWS = 4096
_LONG = 2**63
# A component with less than this share of the greatest variance has none but for rounding.
_NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors: their number, mean, components and variances."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, whose whole part is taken off exactly."""
        return (x - self.whole) - self.rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Components of unit variance; NaN for those without variance."""
        known = self.variances > _NO_VARIANCE * self.variances.max(initial=0)
        scale = np.sqrt(np.where(known, self.variances, np.nan))
        return self.centred(x) @ self.components / scale

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sum of all x)^2``, exact; None beyond 64 bits."""
        apart = x - self.whole
        most = self.n * (float(np.abs(apart).max(initial=0)) + 1)
        if most * most * max(x.shape[1], 1) < _LONG:
            return ((self.n * apart - self.rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * apart.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return [value if value < _LONG else None for value in exact]


def grid_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the vector in whole numbers, of the rows whose vector is complete and finite."""
    rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("x"))
    endless = F.lit(float("inf"))
    bad = F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == endless))
    whole = F.transform("x", lambda c: F.floor(c * GRID) + F.lit(OFFSET))
    return rows.where(F.col("x").isNotNull() & ~bad).select("id", whole.alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors as a matrix."""
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS):
            part = batch.slice(k, _ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _product_sums(fit: DataFrame, vectors: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``v v'`` over all vectors ``v = vectors(x)``: each task sends the upper half of its own sum."""
    rows, columns = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            v = vectors(x)
            total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            values = [pa.array(np.arange(len(rows))), pa.array(total[rows, columns])]
            yield pa.RecordBatch.from_arrays(values, ["place", "total"])

    sums = fit.select("x").mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros((size, size))
    for place, total in sums.collect():
        found[rows[place], columns[place]] = found[columns[place], rows[place]] = total
    return found


def _sums(fit: DataFrame, size: int) -> list[int]:
    """Exact sums of all entries by dimension, added up in two halves so that they can't overflow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for _, x in _matrices(batches):
            high += (x >> 32).sum(axis=0)
            low += (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(high), pa.array(low)], ["place", "high", "low"])

    sums = fit.select("x").mapInArrow(run, "place long, high long, low long")
    rows = sums.groupBy("place").agg(F.sum("high"), F.sum("low")).collect()
    found = [0] * size
    for place, high, low in rows:
        found[place] = (high << 32) + low
    return found


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct ``x`` once.

    Only vectors of the most frequent length count (of several, the greatest
    one).  None if there is no vector with an entry.
    """
    ship_package(vectors.sparkSession)
    fit = stored(vectors.where(F.size("x") > 0).select("x").distinct(), f"{run_dir(vectors.sparkSession, 'whitening')}/fit")
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, n = lengths
    fit = fit.where(F.size("x") == size)
    parts = [divmod(total, n) for total in _sums(fit, size)]
    whole, rest = (np.array([p[k] for p in parts], np.int64) for k in (0, 1))
    products = _product_sums(fit, lambda x: (x - whole).astype(float), size).astype(WIDE)
    mean = rest.astype(WIDE) / n
    variances, directions = eigenvectors(products / n - np.outer(mean, mean))
    variances, directions = np.maximum(variances, 0), directions[:, :components]
    total = variances.sum()
    explained = variances[:components] / total if total else np.full(len(variances[:components]), np.nan)
    fitted = Whitening(n, whole, rest, directions, variances[:components], explained)
    measured = _product_sums(fit, fitted.whitened, directions.shape[1]) / n
    error = np.abs(measured - np.eye(len(measured)))
    return replace(fitted, identity_error=None if np.isnan(error).all() else float(np.nanmax(error)))


def whiten(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """A row for each vector and each of its first ``components`` principal components, numbered from 1.

    ``whitened`` is the vector's place along the component, in standard
    deviations; ``explained`` the component's share of all variance; ``n`` the
    number of distinct vectors; ``deviation`` the squared distance from the
    mean, times the square of ``n`` (NULL beyond 64 bits); ``identity_error``
    how far the whitened vectors' covariance, measured on all of them, is from
    the identity.

    Rows are left out if their vector is NULL, empty, holds NULL, NaN or an infinity,
    or is not as long as most.  Repeated rows give repeated results.  A
    component without variance has NULL as ``whitened``; if there is none at all,
    ``explained`` and ``identity_error`` are NULL too.
    """
    vectors = grid_vectors(df, id_column, vector_column)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = (
        f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return df.sparkSession.createDataFrame([], schema)
    count = fitted.components.shape[1]
    known = lambda values: pa.array(values, pa.float64(), from_pandas=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            rows = part.num_rows
            each = pa.array(np.repeat(np.arange(rows), count))
            columns = [
                part.column("id").take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, fitted.n)),
                pa.array(fitted.deviation(x), pa.int64()).take(each),
                known(fitted.whitened(x).ravel()),
                known(np.tile(fitted.explained, rows)),
                pa.array([fitted.identity_error] * (rows * count), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_column, *schema_names])

    schema_names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    return vectors.where(F.size("x") == len(fitted.whole)).mapInArrow(run, schema)
