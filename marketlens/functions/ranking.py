"""Running sums and ranks over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import stored


def running_sums(df: DataFrame, groups: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """``df`` with each of the ``columns`` replaced by its sum over the group's rows up to this one, by ``order``.

    Rows are dealt to tasks by ranges of the order. A row's sum is that within its range plus the totals of the group's
    ranges before, so no task has to hold a whole group. ``order`` must be unique within a group, and no column null.
    """
    dealt = stored(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = dealt.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    before = totals.select(*groups, "_range", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumns({c: F.sum(c).over(within) for c in columns}).join(before, [*groups, "_range"])
    return summed.withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).select(*df.columns)


def with_rank(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank``: 1 for the first row by ``order``, which must be unique, 2 for the next, and so on."""
    ranked = running_sums(df.withColumn("rank", F.lit(1)), [], list(order), ["rank"])
    return ranked.withColumn("rank", F.col("rank").cast("int"))
