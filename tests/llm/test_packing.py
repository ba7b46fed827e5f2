import random
from collections import Counter, defaultdict

from marketlens.llm import packing

SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster string, place string"


def packed(spark, rows, capacity=100):
    return packing.pack_documents(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), capacity).collect()


def tightest(pieces, capacity):
    """Best fit by trying every sequence for each piece."""
    sequences, placed = [], []
    for size, source, cluster in pieces:
        fits = [(capacity - sum(p[0] for p in s), k) for k, s in enumerate(sequences)
                if sum(p[0] for p in s) + size <= capacity and all(source is None or source != p[1] for p in s) and all(cluster is None or cluster != p[2] for p in s)]
        k = min(fits)[1] if fits else len(sequences)
        if not fits:
            sequences.append([])
        placed.append((k, sum(p[0] for p in sequences[k])))
        sequences[k].append((size, source, cluster))
    return placed


def test_each_piece_takes_the_tightest_sequence_without_conflict():
    draw = random.Random(3)
    for _ in range(30):
        pieces = [(draw.randint(1, 60), draw.choice([None, "a", "b", "c", "d"]), draw.choice([None, *range(8)])) for _ in range(60)]
        assert packing.best_fit(pieces, 100) == tightest(pieces, 100)


def test_whole_documents_are_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 50)
    draw = random.Random(4)
    rows = [(k, draw.choice([0, 5, 30, 70, 100, 250]), draw.choice(["hot", "hot", "a", "b"]), str(draw.randint(0, 40))) for k in range(300)]
    found = packed(spark, rows)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.doc_start, r.n_tokens))
        if r.sequence_id is not None:
            sequences[r.sequence_id].append(r)
    for doc, size, *_ in rows:
        at = 0
        for start, length in sorted(pieces[doc]):
            assert start == at
            at += length
        assert at == size
    clusters = {r[0]: r[3] for r in rows}
    for inside in sequences.values():
        at = 0
        for r in sorted(inside, key=lambda r: r.place):
            assert r.place == at
            at += r.n_tokens
        assert at <= 100
        assert len({clusters[r.doc_id] for r in inside}) == len(inside)


def test_a_sequence_holds_one_document_of_each_source(spark):
    """One source has half of the documents, the others a tenth each."""
    rows = [(k, 10, "large" if k % 2 else f"s{k % 10}", str(k)) for k in range(200)]
    sources = defaultdict(list)
    for r in packed(spark, rows):
        sources[r.sequence_id].append(rows[r.doc_id][2])
    assert sum(map(len, sources.values())) == 200
    assert all(len(set(inside)) == len(inside) for inside in sources.values())


def test_repeated_rows_are_dealt_over_the_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 100)
    found = packed(spark, [(1, 10, "a", "x")] * 301 + [(None, 10, "b", "y")] * 300)
    assert Counter(r.doc_id for r in found) == {1: 301, None: 300}
    for doc in (1, None):
        shards = Counter(r.sequence_id.split("-")[0] for r in found if r.doc_id == doc)
        assert max(shards.values()) <= 100


def test_odd_rows(spark):
    found = packed(spark, [(1, None, None, None), (2, 0, "a", "b"), (None, 10, None, None), (3, 10, None, None), (3, 10, None, None)])
    assert sorted((r.doc_id or 0, r.sequence_id is None, r.n_tokens) for r in found) == [(0, False, 10), (1, True, 0), (2, True, 0), (3, False, 10), (3, False, 10)]
    assert packed(spark, []) == []
