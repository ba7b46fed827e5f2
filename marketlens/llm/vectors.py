"""What the operators on embeddings share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(vector: str, factor: int, shift: int = 0) -> Column:
    """A vector's components as whole numbers: each times ``factor``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(factor)) * c.cast("double")).cast("bigint") + shift)


def with_whole_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows of ``df`` whose vector has only finite components, as many as most of the vectors have.

    If several lengths are equally frequent, the greatest of them counts. An empty vector never does.
    """
    whole = df.where(F.size(vector) > 0).where(
        F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))))
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (lengths.length if lengths else 0))
