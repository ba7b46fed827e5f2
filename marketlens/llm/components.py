"""Connected components of a graph given as pairs of numbers, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each node of a pair.

    ``pairs`` has the columns ``a`` and ``b``, in any order and with repeats; nulls link nothing.
    Each pass ties the larger neighbours of every node to its smallest one, then the smaller ones,
    and ends when all nodes hang on their component's smallest. The number of passes grows with the
    logarithm of the longest chain, and no node's neighbours are ever gathered in one place.
    """
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    edges = stored(pairs.where("a <> b").select(*ends).distinct(), "components")
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        tied = _tied(both, both.where("to > node"))
        edges = stored(_tied(tied, tied, itself=True), "components")
        if mark == (mark := _mark(edges)):
            return edges.select("node", F.col("to").alias("component")).unionByName(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to")), F.sum(F.col("to").cast("decimal(38,0)"))).first())


def _tied(neighbours: DataFrame, tie: DataFrame, itself: bool = False) -> DataFrame:
    """Edges from the neighbours in ``tie`` (and the node itself) to each node's smallest neighbour."""
    least = neighbours.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
    edges = tie.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    if itself:
        edges = edges.unionByName(least.select("node", F.col("least").alias("to")))
    return edges.where("node <> to").distinct()
