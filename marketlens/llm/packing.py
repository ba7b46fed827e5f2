"""Packing documents into training sequences of fixed length, without conflicts.

Documents are dealt into shards of bounded size, and each shard is packed by best fit, longest
document first. Its open sequences are ordered by the room they have left, and each carries two
bitmaps: the sources and the duplicate clusters inside it. A document goes to the first sequence from
the tightest upwards that has room and shares neither its source nor a cluster with it. A document can
be in several clusters, so near copies are kept apart without first joining them into groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
#: Documents that are packed together; bounds a task's memory and its search for a fitting sequence.
SHARD_DOCUMENTS = 4000


def best_fit(pieces: list[tuple], capacity: int) -> list[tuple[int, int]]:
    """The sequence of each piece (length, source, any number of clusters) and its place there, in the given order.

    Pieces are taken as they come, so callers sort them. A null source or cluster is in no conflict.
    """
    met = Counter(c for _, _, *own in pieces for c in set(own) if c is not None)
    bits = ({}, {c: k for k, c in enumerate(c for c, n in met.items() if n > 1)})  # a cluster of one piece needs none
    room: list[tuple[int, int]] = []  # (left, sequence), tightest first
    sources, clusters, left = [], [], []
    placed = []
    for length, source, *own in pieces:
        own_source = 0 if source is None else 1 << bits[0].setdefault(source, len(bits[0]))
        own_cluster = 0
        for c in own:
            if c in bits[1]:
                own_cluster |= 1 << bits[1][c]
        at = bisect_left(room, (length, -1))
        while at < len(room) and (sources[room[at][1]] & own_source or clusters[room[at][1]] & own_cluster):
            at += 1
        if at < len(room):
            sequence = room.pop(at)[1]
        else:
            sequence = len(left)
            sources.append(0)
            clusters.append(0)
            left.append(capacity)
        placed.append((sequence, capacity - left[sequence]))
        left[sequence] -= length
        sources[sequence] |= own_source
        clusters[sequence] |= own_cluster
        if left[sequence]:
            insort(room, (left[sequence], sequence))
    return placed


def pack_documents(df: DataFrame, capacity: int = CAPACITY, doc_id: str = "doc_id", length: str = "n_tokens", source: str = "source", cluster: str = "cluster", near: str | None = None) -> DataFrame:
    """Where each document goes: ``sequence_id``, ``place``, ``doc_id``, ``doc_start``, ``n_tokens``.

    A document longer than ``capacity`` is cut into full sequences and a rest that is packed like a short
    document; ``doc_start`` is the token of the document where a piece begins. A sequence holds at most
    one piece from each cluster and from each source, so a source with a large share of the documents
    leaves room unused. Documents of length null or 0 are listed once with a
    null ``sequence_id``. ``near`` can name a column with an array of numbers; documents that have one of
    them in common are near copies and go into different sequences too. Documents of equal length go by id, and repeated rows are packed as copies of
    each other. An empty table packs into an empty one.
    """
    rows = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(length), F.lit(0)).cast("bigint").alias("length"),
                     F.col(source).cast("string").alias("source"), F.col(cluster).cast("string").alias("cluster"),
                     (F.col(near) if near else F.lit(None)).cast("array<bigint>").alias("near"))
    shards = max(1, ceil(df.count() / SHARD_DOCUMENTS))
    # Equal rows are counted and dealt in portions, as one hash would send all of them to one shard.
    portion = max(1, SHARD_DOCUMENTS // 50)
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    portions = counted.withColumn("portion", F.explode(F.expr(f"sequence(0, (copies - 1) div {portion})")))
    dealt = portions.withColumn("copies", F.least(F.lit(portion), F.col("copies") - F.col("portion") * portion))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "portion"), F.lit(shards)))

    def pack(shard: pa.Table) -> pa.Table:
        documents = shard.sort_by([("length", "descending"), ("doc_id", "ascending"), ("cluster", "ascending")]).to_pydict()
        number = documents["shard"][0]
        out = defaultdict(list)

        def put(doc, sequence, place, start, size):
            for name, value in zip(("sequence_id", "place", "doc_id", "doc_start", "n_tokens"), (sequence, place, doc, start, size)):
                out[name].append(value)

        rests, full = [], 0
        each = zip(*(documents[c] for c in ("doc_id", "length", "source", "cluster", "near", "copies")))
        for doc, size, of, like, near_to in (row for *row, copies in each for _ in range(copies)):
            whole = size // capacity
            for k in range(whole):
                put(doc, f"{number}-full-{full + k}", 0, k * capacity, capacity)
            full += whole
            if size % capacity:
                rests.append((size % capacity, of, (like, *(near_to or ())), doc, whole * capacity))
            elif not size:
                put(doc, None, None, 0, 0)
        rests.sort(key=lambda r: -r[0])
        for (size, _, _, doc, start), (sequence, place) in zip(rests, best_fit([(size, of, *own) for size, of, own, *_ in rests], capacity)):
            put(doc, f"{number}-{sequence}", place, start, size)
        return pa.table(dict(out), schema=kinds)

    kinds = pa.schema([("sequence_id", pa.string()), ("place", pa.int64()), ("doc_id", pa.int64()), ("doc_start", pa.int64()), ("n_tokens", pa.int64())])
    return dealt.groupBy("shard").applyInArrow(pack, "sequence_id string, place bigint, doc_id bigint, doc_start bigint, n_tokens bigint")
