import random
from collections import Counter

from pyspark.sql import functions as F

from marketlens.functions.ranking import running_sums, with_rank


def test_running_sums_of_a_hot_group(spark):
    draw = random.Random(4)
    rows = [("hot" if k % 10 else f"g{k % 30}", k, draw.randint(-5, 5)) for k in range(3000)]
    found = running_sums(spark.createDataFrame(rows, "g string, k int, n bigint").repartition(7), ["g"], [F.desc("k")], ["n"])
    want, sums = {}, Counter()
    for g, k, n in reversed(rows):
        sums[g] += n
        want[g, k] = sums[g]
    assert {(r.g, r.k): r.n for r in found.collect()} == want


def test_ranks(spark):
    found = with_rank(spark.range(1000).withColumn("half", F.floor(F.col("id") / 2)), F.desc("half"), F.col("id"))
    assert [r.rank for r in found.orderBy(F.desc("half"), "id").collect()] == list(range(1, 1001))
    assert with_rank(spark.range(0), F.col("id")).count() == 0
