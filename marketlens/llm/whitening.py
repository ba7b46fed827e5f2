"""Whitening of embeddings: principal components with unit variance, from an exactly summed covariance.

The covariance is summed over partitions in whole numbers, so its size in memory is that of one matrix and its
value does not depend on how the rows are dealt. Its eigenvectors are first found in single precision and then
refined by matrix products in extended precision; eigenvalues too close to be told apart at a step are solved
as a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored

#: Most refinement steps; each about doubles the number of right digits.
STEPS = 12
WIDE = np.longdouble
DEVIATION = pa.decimal128(38, 0)
EXACT = 2.0 ** 53  # whole numbers up to this are exact as doubles


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (as columns) of a symmetric matrix."""
    axes = _eigenvectors(matrix.astype(WIDE))
    values = ((matrix @ axes) * axes).sum(0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), axes[:, order].astype(np.float64)


def _eigenvectors(a: np.ndarray) -> np.ndarray:
    """Eigenvectors in extended precision, in no order.

    Eigenvalues closer than single precision can part are first refined as one space. The matrix within such a
    space, less its mean eigenvalue, is small, so that scaling it up parts them: it is solved in the same way.
    """
    one = np.eye(len(a), dtype=WIDE)
    size = np.abs(a).max()
    if size == 0:
        return one
    a = a / size
    width = min(1e-4, 0.25 / len(a))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE)
    for _ in range(STEPS):
        skew = one - x.T @ x
        seen = x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(skew))
        cluster = _clusters(values, width)
        close = cluster[:, None] == cluster[None, :]
        gaps = np.where(close, 1, values[None, :] - values[:, None])
        change = np.where(close, skew / 2, (seen + values[None, :] * skew) / gaps)
        x = x + x @ change
        if np.abs(change).max() < 1e-10:  # what is left is about its square
            break
    for members in (np.flatnonzero(cluster == k) for k in range(cluster.max() + 1)):
        part = x[:, members]
        inner = part.T @ (a @ part - values[members].mean() * part)
        if len(members) > 1 and np.abs(inner).max() > 8 * len(a) * np.finfo(WIDE).eps:
            x[:, members] = part @ _eigenvectors((inner + inner.T) / 2)
    return x


def _clusters(values: np.ndarray, width: float) -> np.ndarray:
    """The number of each eigenvalue's group; in a group, each is within ``width`` of the next."""
    order = np.argsort(values)
    numbers = np.empty(len(values), int)
    numbers[order] = np.cumsum([0, *(np.diff(values[order]) > width)])
    return numbers


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, exactly, as Python numbers."""
    if float(np.abs(rows).max()) ** 2 * len(rows) < EXACT:
        wide = rows.astype(np.float64)
        return (wide.T @ wide).astype(np.int64).astype(object)
    if len(rows) == 1:
        return np.outer(rows[0].astype(object), rows[0].astype(object))
    half = len(rows) // 2
    return products(rows[:half]) + products(rows[half:])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``of_batch`` gives for a batch of them.

    Each task sends one number for each cell, and the cells are summed by key.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_batch(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            values = [str(v) for v in total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], ["cell", "value"])

    sent = vectors.mapInArrow(cells, "cell int, value string")
    rows = sent.groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("total")).orderBy("cell").collect()
    return np.array([int(r.total) if kind.startswith("decimal") else r.total for r in rows])


def whiten(df: DataFrame, components: int = 16, vector: str = "vector") -> DataFrame:
    """``df`` with its vectors projected on the principal components and scaled to unit variance.

    ``vector`` holds whole numbers (array<bigint>), equally many in each row and none null. The covariance is that
    of the distinct vectors, so copies have no weight. New columns: ``n`` (distinct vectors), ``deviation``
    (the exact sum of ``(n * x - sums) ** 2`` over the dimensions), ``whitened`` and ``explained`` (arrays
    by component: the projections, and each component's share of the variance) and ``identity_error`` (the
    largest entry by which the distinct vectors' whitened covariance differs from the identity). Columns of
    ``df`` with these names are replaced. Components without variance are left out; if all rows are copies of
    one vector, the arrays are empty. Repeated rows repeat their result, and an empty table gives an empty one.
    """
    distinct = stored(df.select(F.col(vector).alias("vector")).distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _summed(distinct, lambda rows: rows.astype(object).sum(0), "decimal(38,0)") if n else np.zeros(1, object)
    dims = len(sums)
    centre = np.array([s // max(n, 1) for s in sums], np.int64)

    if n:
        squares = _summed(distinct, lambda rows: products(rows - centre), "decimal(38,0)").astype(object).reshape(dims, dims)
        left = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], object)
        covariance = (n * squares - np.outer(left, left)).astype(WIDE) / WIDE(n) ** 2
    else:
        covariance = np.zeros((dims, dims), WIDE)
    values, axes = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = min(components, int((values > trace * dims * np.finfo(np.float64).eps).sum()))
    projection = axes[:, :kept] / np.sqrt(values[:kept])

    def deviations(rows: np.ndarray) -> np.ndarray:
        return n * (rows - centre) - np.array(sums - n * centre.astype(object), np.int64)

    def whitened(rows: np.ndarray) -> np.ndarray:
        return deviations(rows) / n @ projection

    error = 0.0
    if kept:
        def moments(rows: np.ndarray) -> np.ndarray:
            found = np.column_stack([np.ones(len(rows)), whitened(rows)])
            return found.T @ found

        total = _summed(distinct, moments, "double").reshape(kept + 1, kept + 1) / n
        error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(kept)).max())

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            rows = _matrix(vectors) if len(vectors) else np.zeros((0, dims), np.int64)
            apart = deviations(rows)
            if float(np.abs(apart).max(initial=0)) ** 2 * dims >= EXACT:
                apart = apart.astype(object)
            squares = pa.array([Decimal(int(v)) for v in (apart ** 2).sum(1)], DEVIATION)
            ends = np.arange(0, (len(rows) + 1) * kept, kept, np.int32) if kept else np.zeros(len(rows) + 1, np.int32)
            flat = pa.array(whitened(rows).ravel(), pa.float64())
            yield pa.StructArray.from_arrays(
                [squares, pa.ListArray.from_arrays(pa.array(ends), flat)], ["deviation", "whitened"])

    found = F.arrow_udf(project, "deviation decimal(38,0), whitened array<double>").asNondeterministic()
    shares = F.array(*[F.lit(float(v / trace)) for v in values[:kept]]).cast("array<double>")
    return df.withColumn("_found", found(F.col(vector))).withColumns({
        "n": F.lit(n).cast("bigint"), "deviation": F.col("_found.deviation"), "whitened": F.col("_found.whitened"),
        "explained": shares, "identity_error": F.lit(error)}).drop("_found")
