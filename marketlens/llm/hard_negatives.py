"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Rows are dealt into blocks, and every anchor is compared with every block. A block holds its vectors by dimension. For an
anchor, the dimensions are read from its largest component to its smallest. After every few, each candidate's
score lies between what has been read plus the least, and plus the most, that the other dimensions can add in this
block. Candidates that can't be among the first ones of any wanted range of scores are dropped, until the exact
scores of the rest are known.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import stored

#: Rows in a block, and anchors that one group compares with a block; they bound a group's memory and time.
ROWS, ANCHORS = 8192, 16_384
#: Dimensions read between two looks at the candidates.
STEP = 8
EXACT = 2.0 ** 53  # whole numbers up to this are exact as doubles


def vertical_scan(columns: np.ndarray, anchor: np.ndarray, candidates: np.ndarray, ranges: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those ``candidates`` that may be among the first ``k`` in one of the ``ranges`` of scores, and their exact scores.

    ``columns`` has a row for each dimension and a column for each vector; ``candidates`` are column numbers.
    Candidates that tie with the last of the first ``k`` are kept.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * columns.min(1), anchor * columns.max(1)], axis=0)[:, order]
    scores = np.zeros(len(candidates), columns.dtype)
    for start in range(0, len(order), STEP):
        read = order[start:start + STEP]
        scores = scores + anchor[read] @ columns[np.ix_(read, candidates)]
        least, most = (scores + rest.sum() for rest in ends[:, start + STEP:])
        wanted = np.zeros(len(candidates), bool)
        for low, high in ranges:
            possible = (most >= low) & (least <= high)
            sure = least[(least >= low) & (most <= high)]
            if len(sure) > k:
                possible &= most >= np.partition(sure, -k)[-k]
            wanted |= possible
        candidates, scores = candidates[wanted], scores[wanted]
    return candidates, scores


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _first_of_block(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """For each anchor and each of its ranges, the first ``k`` rows of the block."""
    found = {name: [] for name in ("anchor_id", "range", "id", "score")}
    if anchors.num_rows and rows.num_rows:
        vectors, columns = _matrix(anchors["anchor_vector"]), _matrix(rows["vector"]).T
        size = float(np.abs(vectors).max()) * float(np.abs(columns).max()) * len(columns)
        number = np.float64 if size < EXACT else object
        vectors, columns = vectors.astype(number), np.ascontiguousarray(columns, number)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        for anchor, own_id, label, ranges in zip(vectors, *(anchors[c].to_pylist() for c in ("anchor_id", "anchor_label", "ranges"))):
            ranges = [(-math.inf if r["low"] is None else r["low"], math.inf if r["high"] is None else r["high"]) for r in ranges]
            candidates = np.flatnonzero(((labels == label) == same_label) & (ids != own_id))
            candidates, scores = vertical_scan(columns, anchor, candidates, ranges, k)
            order = np.lexsort((ids[candidates], -scores))
            candidates, scores = candidates[order], scores[order]
            for number_of_range, (low, high) in enumerate(ranges):
                first = np.flatnonzero((scores >= low) & (scores <= high))[:k]
                found["anchor_id"] += [own_id] * len(first)
                found["range"] += [number_of_range] * len(first)
                found["id"] += ids[candidates[first]].tolist()
                found["score"] += map(int, scores[first])
    return pa.table({c: pa.array(v, pa.int32() if c == "range" else pa.int64()) for c, v in found.items()})


def _first(anchors: DataFrame, rows: DataFrame, blocks: int, slices: int, k: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its ``ranges``, the first ``k`` of all rows, with their ``rank``.

    A range's null end is open.
    """
    def dealt(over: int) -> Column:
        return F.pmod(F.monotonically_increasing_id(), F.lit(over)).cast("int")

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    held = rows.withColumn("block", dealt(blocks)).withColumn("slice", each(slices)).groupBy("block", "slice")
    asked = anchors.withColumn("slice", dealt(slices)).withColumn("block", each(blocks)).groupBy("block", "slice")
    of_block = partial(_first_of_block, k=k, same_label=same_label)
    found = asked.cogroup(held).applyInArrow(lambda a, r: of_block(a, r), "anchor_id bigint, range int, id bigint, score bigint")
    best_first = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label.

    ``df`` has ``vec_id`` (bigint), ``label`` (a whole number) and ``vector`` (array<bigint>, equally many in each row);
    other columns are left out. A row's score is its inner product with the anchor. Higher scores come first, and equal
    ones by ``vec_id``. An anchor's positives are its first ``positives`` other rows of the same label. For each
    of them the result has the first ``negatives`` rows of other labels whose score is from ``lowest`` to ``highest``
    percent of the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. A positive with a score below zero has none.

    Rows with a null id, label or vector take no part, and equal rows count once. Anchors without a positive or
    without negatives aren't in the result, so an empty table gives an empty one. A score beyond 64 bits is an error.
    """
    whole = df.select(F.col("vec_id").alias("id"), "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    rows = stored(whole.distinct(), "labelled-vectors")
    anchors = rows.where("is_anchor").select(*(F.col(c).alias(f"anchor_{c}") for c in ("id", "label", "vector")))
    rows = rows.drop("is_anchor")
    grid = max(1, math.ceil(rows.count() / ROWS)), max(1, math.ceil(anchors.count() / ANCHORS))

    any_score = F.expr("array(named_struct('low', CAST(NULL AS BIGINT), 'high', CAST(NULL AS BIGINT)))")
    found = stored(_first(anchors.withColumn("ranges", any_score), rows, *grid, positives, True), "positives")
    # Scores are whole numbers, so the bounds are rounded inwards.
    low, high = (F.expr(f"CAST({f}(CAST(score AS DECIMAL(38, 0)) * {share} / 100) AS BIGINT)") for f, share in (("ceil", lowest), ("floor", highest)))
    by_rank = F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high"))))
    ranges = found.groupBy("anchor_id").agg(by_rank.alias("ranges"))
    near = _first(anchors.join(ranges, "anchor_id"), rows, *grid, negatives, False)
    positive = found.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(positive, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
