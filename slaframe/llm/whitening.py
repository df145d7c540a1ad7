"""Whiten embeddings with a covariance that is exact, found by polarisation.

The variance of a sum of two dimensions exceeds the sum of their variances by twice their covariance.  So it
is enough to add up squares: of every centred dimension, and of every sum of two.  All are whole numbers
centred before they are squared, so nothing cancels out, however far the values lie from zero.  Tasks add up
their own rows; what reaches the driver is one number for each pair of dimensions, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaframe.session import materialize

EXACT = 2.0**52  # doubles hold every whole number up to here

OUTPUT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of each entry; null if an entry is null, not finite or ``EXACT`` / ``scale`` in size."""
    entries = F.transform(vector, lambda entry: F.floor(entry.cast("double") * scale) + offset)
    fits = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double") * scale) < EXACT, F.lit(False)))
    return F.when(fits, entries)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _roomy(values: np.ndarray, most: int) -> np.ndarray:
    """``values``, as unbounded integers if results up to ``most`` don't fit 64 bits."""
    return values if most < 1 << 63 else values.astype(object)


def _size(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum over all rows of what ``measure`` makes of each batch of vectors, in its order."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch))
        if np.ndim(total):
            sums = pa.array(total.tolist(), pa.float64()) if kind == "double" else pa.array([str(value) for value in total]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), sums], ["place", "total"])

    rows = vectors.select("vector").mapInArrow(add_up, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [row["total"] if kind == "double" else int(row["total"]) for row in sorted(rows, key=lambda row: row["place"])]


def _sums(values: np.ndarray) -> np.ndarray:
    return _roomy(values, _size(values) * len(values)).sum(axis=0).astype(object)


def _squares(values: np.ndarray) -> np.ndarray:
    """Per dimension the sum and the sum of squares, then the sum of squares of each sum of two dimensions."""
    values = _roomy(values, 4 * _size(values) ** 2 * len(values))
    pairs = [((values[:, [i]] + values[:, i + 1 :]) ** 2).sum(axis=0) for i in range(values.shape[1])]
    return np.concatenate([values.sum(axis=0), (values**2).sum(axis=0), *pairs]).astype(object)


def covariance(totals: list[int], n: int, dimensions: int) -> np.ndarray:
    """The covariance matrix from the totals of ``_squares`` over ``n`` rows; each entry is rounded once."""
    sums, squares, pairs = totals[:dimensions], totals[dimensions : 2 * dimensions], iter(totals[2 * dimensions :])
    spread = [n * square - total**2 for square, total in zip(squares, sums, strict=True)]
    matrix = np.zeros((dimensions, dimensions))
    for i in range(dimensions):
        matrix[i, i] = spread[i] / n**2
        for j in range(i + 1, dimensions):
            both = n * next(pairs) - (sums[i] + sums[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
    return matrix


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Project whole-number vectors (``vec_id``, ``vector`` array<long>) on their leading components, at unit variance.

    The covariance is that of the distinct vectors, so copies don't weigh more.  One row for each vector and
    component, up to ``most``: ``n`` distinct vectors, ``deviation`` (squared distance from the mean, times
    ``n`` squared, exact), the ``whitened`` coordinate, the share of all variance the component has
    ``explained``, and ``identity_error``, how far the covariance of all whitened coordinates, measured on the
    vectors, is from the identity matrix.

    Null vectors take no part.  If lengths differ, vectors of the most common length take part (of the greater
    one, in a tie).  A direction without variance can't be whitened and has no component, so a single distinct
    vector, like an empty table, gives no rows.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    vectors = vectors.select("vec_id", "vector").where("vector is not null and size(vector) > 0")
    distinct = materialize(vectors.select("vector").distinct())
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    nothing = spark.createDataFrame([], f"vec_id {id_type}, {OUTPUT}")
    if lengths is None:
        return nothing
    dimensions, n = lengths
    vectors, distinct = (table.where(F.size("vector") == dimensions) for table in (vectors, distinct))

    # Whole numbers next to the mean: centring by them is exact, and the totals tell what is left of the mean.
    centre = np.array([(2 * total + n) // (2 * n) for total in _totals(distinct, _sums, "decimal(38,0)")], np.int64)
    totals = _totals(distinct, lambda values: _squares(values - centre), "decimal(38,0)")
    left = totals[:dimensions]
    matrix = covariance(totals, n, dimensions)
    variances, directions = np.linalg.eigh(matrix)
    chosen = [i for i in np.argsort(-variances) if variances[i] > dimensions * np.finfo(float).eps * variances[-1]][:most]
    if not chosen:
        return nothing
    axes = directions[:, chosen] / np.sqrt(variances[chosen])
    explained = variances[chosen] / np.trace(matrix)
    mean = np.array([total / n for total in left])
    coordinates = lambda values: ((values - centre) - mean) @ axes

    def moments(values: np.ndarray) -> np.ndarray:
        own = coordinates(values)
        return np.concatenate([own.sum(axis=0), (own.T @ own).ravel()])

    measured = np.array(_totals(distinct, moments, "double")) / n
    average, products = measured[: len(chosen)], measured[len(chosen) :].reshape(len(chosen), -1)
    error = float(np.abs(products - np.outer(average, average) - np.eye(len(chosen))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(first, 1000) for first in range(0, whole.num_rows, 1000)):
                values = _matrix(batch) - centre
                most_apart = n * _size(values) + max(map(abs, left))
                apart = _roomy(values, dimensions * most_apart**2) * n - np.array(left, dtype=object if dimensions * most_apart**2 >= 1 << 63 else np.int64)
                deviation = (apart**2).sum(axis=1)
                deviation = pa.array([str(value) for value in deviation]) if deviation.dtype == object else pa.array(deviation)
                rows = np.repeat(np.arange(batch.num_rows), len(chosen))
                every = lambda values: pa.array(np.tile(values, batch.num_rows))
                columns = [batch.column("vec_id").take(pa.array(rows)), every(np.arange(1, len(chosen) + 1, dtype=np.int32)), pa.array(np.full(len(rows), n)), deviation.cast(pa.decimal128(38, 0)).take(pa.array(rows))]
                columns += [pa.array(coordinates(values + centre).ravel()), every(explained), pa.array(np.full(len(rows), error))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, f"vec_id {id_type}, {OUTPUT}")
