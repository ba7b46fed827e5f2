import random

import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import simhash
from marketlens.llm.components import connected_components
from tests.llm.helpers import documents


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest reachable id of each (id, fingerprint), by repeated comparison of all pairs."""
    label = {i: i for i, _ in values}
    changed = True
    while changed:
        changed = False
        for i, a in values:
            for j, b in values:
                if (a ^ b).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "one two three four", "Ünder the É tree\x0bone", "a b c " * 40_000])
def test_fingerprint(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("paired", [48, 2])
def test_close_fingerprints_are_linked_whatever_the_size_of_a_block(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    draw = random.Random(5)
    values = []
    for centre in (0, (1 << 64) - 1, draw.getrandbits(64), draw.getrandbits(64)):
        for _ in range(18):
            values.append(centre)
            for bit in draw.sample(range(64), draw.randint(0, 4)):
                values[-1] ^= 1 << bit
    values = list(enumerate(dict.fromkeys(values)))
    prints = spark.createDataFrame([(i, signed(v)) for i, v in values], "first_id bigint, fingerprint bigint")
    groups = {r.node: r.component for r in connected_components(simhash.close_pairs(prints)).collect()}
    assert {i: groups.get(i, i) for i, _ in values} == plain_groups(values)


def test_groups_of_documents(spark):
    long = " ".join(f"word{k}" for k in range(3000))
    texts = ["x y z", None, "", "X  y\nz", long, long + " end", "other words here", "x y z"]
    df = documents(spark, texts).withColumn("fingerprint", F.lit("x"))
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(df).collect()}
    assert {k: r.fingerprint for k, r in rows.items()} == {k: f"{plain_fingerprint(t):016x}" for k, t in enumerate(texts)}
    assert {k: r.component_id for k, r in rows.items()} == plain_groups([(k, plain_fingerprint(t)) for k, t in enumerate(texts)])
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    df = documents(spark, ["a b c", "a b c", "d e f", "d e f", None, ""], doc_id=[3, 1, 7, 7, 9, None])
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.select("doc_id", F.coalesce("text", F.lit("-")).alias("text")).collect()) == [(0, ""), (1, "a b c"), (7, "d e f"), (9, "-")]


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(k + 1, k) for k in range(10, 60)] + [(5, 5), (None, 3), (100, 200), (200, 100)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(pairs).collect()}
    assert found == {**{k: 10 for k in range(10, 61)}, 100: 100, 200: 100}
