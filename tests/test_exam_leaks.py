"""Benchmark items that leak into a corpus, against comparing all runs of words."""

import datetime as dt
import glob
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
import regex

from marketlens import jobs
from marketlens.operators.exam_leaks import benchmark_drift
from marketlens.session import shared_root
from tests.rows import table


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def expected(items, texts):
    dates = sorted({date for _, date, _ in texts})
    split = [(date, words(text)) for _, date, text in texts]
    runs = {n: [(date, {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}) for date, w in split] for n in {min(8, len(words(text))) for _, text in items} - {0}}
    for item_id, text in items:
        own, before = words(text), 0
        n = min(8, len(own))
        for crawl in dates:
            seen = [found for date, found in runs.get(n, []) if date <= crawl]
            starts = [k for k in range(len(own) - n + 1) if n and any(tuple(own[k:k + n]) in found for found in seen)]
            leaked = len({k + j for k in starts for j in range(n)})
            copies = sum(any(tuple(own[k:k + n]) in found for k in starts) for found in seen)
            share = (Decimal(100 * leaked) / len(own)).quantize(Decimal("0.1"), ROUND_HALF_UP) if own else None
            yield item_id, crawl, len(own), leaked, share, leaked - before, copies
            before = leaked


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_comparing_all_runs(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    items, texts = (list(pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))[columns].itertuples(index=False, name=None))
                    for name, columns in (("exam_items", ["item_id", "text"]), ("crawl_texts", ["text_id", "crawl_date", "text"])))
    want = sorted(expected(items, texts))
    assert sorted(map(tuple, jobs.benchmark_drift(spark, data_dir).collect())) == want
    assert any(row[3] for row in want)


def test_short_items_and_empty_texts(spark):
    items = table(spark, "exam_items", [{"item_id": 1, "text": "Two Words"}, {"item_id": 2, "text": "?!"}])
    texts = table(spark, "crawl_texts", [{"text_id": k, "crawl_date": dt.date(2026, k, 1), "text": t} for k, t in enumerate([None, "one two, WORDS", "two and words"], 1)])
    rows = {(r.item_id, r.crawl_date.month): (r.leaked_words, r.leaked_pct, r.added_words, r.texts) for r in benchmark_drift(items, texts).collect()}
    full = Decimal("100.0")
    assert rows == {(1, 1): (0, 0, 0, 0), (1, 2): (2, full, 2, 1), (1, 3): (2, full, 0, 1), (2, 1): (0, None, 0, 0), (2, 2): (0, None, 0, 0), (2, 3): (0, None, 0, 0)}
    assert benchmark_drift(items.limit(0), texts).count() == 0


def test_only_runs_that_an_item_has_are_kept(spark):
    """Texts are cut into nearly as many runs as they have words; few of these are an item's."""
    items = table(spark, "exam_items", [{"item_id": 1, "text": "a b c d e f g h i"}, {"item_id": 2, "text": "z"}])
    texts = table(spark, "crawl_texts", [{"text_id": k, "crawl_date": dt.date(2026, 1, 1), "text": t} for k, t in enumerate(["x y b c d e f g h i j k l", "q r s t u v w x y"])])
    assert [r.leaked_words for r in benchmark_drift(items, texts).orderBy("item_id").collect()] == [8, 0]
    kept = max(glob.glob(f"{shared_root(spark).removeprefix('file:')}/marketlens/shared_runs-*"), key=os.path.getmtime)
    assert [tuple(r) for r in spark.read.parquet(kept).select("text_id", "run").collect()] == [(0, "b c d e f g h i")]
