import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives
from marketlens.llm.hard_negatives import mine_hard_negatives, vertical_scan

SCHEMA = "vec_id bigint, label int, vector array<bigint>, rank string"


def expected(rows, every, positives, negatives, lowest, highest):
    """All pairs, in Python's whole numbers."""
    found = set()
    rows = list({(i, label, tuple(v)) for i, label, v, _ in rows if None not in (i, label, v)})
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(-s, i) for s, i, other in scored if other != label and lowest * -score <= -100 * s <= highest * -score]
            found |= {(anchor, positive, k + 1, i, -score, s) for k, (s, i) in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("size", [40, 10 ** 8])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROWS", 70)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = np.random.default_rng(1)
    centres = rng.integers(-size, size, (4, 20))
    rows = [(k, k % 4, (centres[k % 4] * (k % 3) // 2 + rng.integers(-size, size, 20)).tolist(), "x") for k in range(300)]
    rows += [(300 + k, k % 4, rows[8][2], "x") for k in range(100)]  # many equal vectors, so many ties
    rows += [(500, 1, None, "x"), (505, None, rows[0][2], "x"), (None, 1, rows[0][2], "x"), rows[5], rows[5], (510, 77, rows[0][2], "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 3, 4).collect()
    want = expected(rows, 5, 3, 4, 30, 90)
    assert len(found) == len(want) > 300
    assert {tuple(r) for r in found} == want


def test_scan_drops_candidates_early(monkeypatch):
    rng = np.random.default_rng(2)
    columns = rng.integers(-9, 10, (32, 500)).astype(float)
    anchor = np.where(np.arange(32) < 8, 50.0, 1.0)
    seen = []
    monkeypatch.setattr(np, "ix_", lambda dims, columns, plain=np.ix_: seen.append(len(columns)) or plain(dims, columns))
    found, scores = vertical_scan(columns, anchor, np.arange(500), [(-10 ** 6, 10 ** 6), (0, 100)], 5)
    exact = anchor @ columns
    assert (scores == exact[found]).all()
    assert set(np.argsort(-exact)[:5]) <= set(found)
    inside = np.flatnonzero((exact >= 0) & (exact <= 100))
    assert set(inside[np.argsort(-exact[inside])][:5]) <= set(found)
    assert seen[0] == 500 and seen[1] < 200


def test_without_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [1, 2], "x"), (2, 2, [1, 2], "x")], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0
