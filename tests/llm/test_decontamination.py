import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm import decontamination
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items):
    """Words inside any window of an item, and the items, by trying every window at every place."""
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        size = min(10, len(own))
        for k in range(len(own) - size + 1) if own else ():
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == own[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


PASSAGE = "One two three four five six seven eight nine ten eleven twelve thirteen"
ITEMS = [(1, PASSAGE), (2, PASSAGE), (2, PASSAGE), (3, "short item"), (4, ""), (5, None), (6, "a a a a a a a a a a a a"), (10, "É tude-numéro 5")]
TEXTS = [None, "", PASSAGE, "x, " + PASSAGE.upper() + "! y", "one two three four five six seven eight nine", "a " * 40, "A short\nitem and a short item", "short", "é tude numéro 5",
         "two three four five six seven eight nine ten eleven " * 3, "word " * 60_000 + PASSAGE, PASSAGE]


@pytest.mark.parametrize(("shard", "block"), [(500_000, 16_000_000), (12, 60)])
def test_hits_match_every_window(spark, monkeypatch, shard, block):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    df = documents(spark, TEXTS).withColumn("matches", F.lit("x"))
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = decontamination.summarise_matches(decontamination.find_passages(df, benchmark)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {k: plain_hits(t, ITEMS) for k, t in enumerate(TEXTS)}
    assert {r.doc_id: r.longest_match for r in found if r.doc_id in (2, 3, 5, 6, 7)} == {2: 13, 3: 13, 5: 12, 6: 2, 7: 0}
    clean = decontamination.drop_contaminated(df, benchmark)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, t in enumerate(TEXTS) if not plain_hits(t, ITEMS)[1]}


def test_places_of_a_match(spark):
    df = documents(spark, ["so: three four five six seven eight nine ten eleven twelve. End"])
    match = decontamination.find_passages(df, spark.createDataFrame(ITEMS[:1], "item_id bigint, text string")).first().matches
    assert [tuple(m) for m in match] == [(1, 11, "1", 2)]


def test_empty_tables(spark):
    df, benchmark = documents(spark, TEXTS), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert decontamination.drop_contaminated(df, benchmark.limit(0)).count() == len(TEXTS)
    assert decontamination.find_passages(df.limit(0), benchmark).count() == 0
