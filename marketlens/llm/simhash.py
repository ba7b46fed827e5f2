"""Near-duplicate documents by SimHash fingerprints.

Documents whose fingerprints differ in few bits are linked, and linked documents form a group. To
find such pairs, a fingerprint is split into blocks: of ``MAX_BITS + 2`` blocks, a close pair shares
at least two, so pairs are sought only among fingerprints with two equal blocks, and then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK_BITS = 16
#: Fingerprints that share blocks are compared pair by pair up to this many; larger groups go by near values.
PAIRED = 48
#: Hashes whose bits are counted at once; bounds the memory that one long text needs.
PIECE = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The 64-bit SimHash of a UTF-8 text as an unsigned number; a text without words has 0.

    Only A-Z are lower-cased, and only ASCII white space parts words, as ``bytes`` methods do.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), PIECE):
        bits = np.unpackbits(hashes[at:at + PIECE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``fingerprint``, the SimHash's bits as a signed number."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py()) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64), pa.int64())

    return df.withColumn("fingerprint", F.arrow_udf(hashed, "bigint").asNondeterministic()(F.col(text).cast("binary")))


def _in_shared_blocks(prints: DataFrame) -> DataFrame:
    """Each fingerprint once for every two of its blocks: ``blocks`` (which two), ``key`` (their bits)."""
    masks = [sum(((1 << BLOCK_BITS) - 1) << BLOCK_BITS * b for b in two) for two in combinations(range(MAX_BITS + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)]))
    return prints.select("first_id", "fingerprint", each.alias("of")).select("first_id", "fingerprint", "of.*")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``MAX_BITS`` of each other.

    ``prints`` has distinct ``fingerprint`` values, each with a ``first_id``. Few fingerprints with two
    equal blocks are compared with each other. Where many share blocks, each is listed under itself and
    every value one bit away in its other blocks: two fingerprints at most two bits apart meet at a
    value between them, and those that meet are never further apart. So work grows with the number of
    fingerprints, not with its square.
    """
    placed = _in_shared_blocks(prints)
    sizes = placed.groupBy("blocks", "key").agg(F.count("*").alias("size")).where("size > 1")
    placed = stored(placed.join(sizes, ["blocks", "key"]), "simhash-blocks")

    few = placed.where(F.col("size") <= PAIRED).drop("size")
    other = few.select("blocks", "key", F.col("first_id").alias("b"), F.col("fingerprint").alias("near"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near")))
    compared = few.join(other, ["blocks", "key"]).where((F.col("first_id") < F.col("b")) & (apart <= MAX_BITS))

    pairs = list(combinations(range(MAX_BITS + 2), 2))
    free = F.array(*[F.array(F.lit(0).cast("bigint"), *[F.lit(1).cast("bigint") * _bit(b * BLOCK_BITS + k)
                     for b in range(MAX_BITS + 2) if b not in two for k in range(BLOCK_BITS)]) for two in pairs])
    many = placed.where(F.col("size") > PAIRED).withColumn("flip", F.explode(free[F.col("blocks")]))
    met = many.groupBy("blocks", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")).agg(F.collect_list("first_id").alias("ids"))
    linked = met.where(F.size("ids") > 1).select(F.explode("ids").alias("a"), F.array_min("ids").alias("b"))
    return compared.select(F.col("first_id").alias("a"), "b").unionByName(linked.where("a <> b")).distinct()


def _bit(place: int) -> Column:
    return F.lit((1 << place) - (1 << 64) if place == 63 else 1 << place)


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of the group.

    One row for each row of ``df``, whatever its other columns. Null, empty and blank texts have
    fingerprint zero and so form one group. Repeated rows are linked like any copies. A row without
    an id gets the group's smallest id, or null if no row of the group has one. An empty table gives an
    empty result.
    """
    rows = stored(with_fingerprint(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).drop("text"), "simhash")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(firsts.where("first_id IS NOT NULL")))
    named = firsts.join(groups, F.col("first_id") == F.col("node"), "left")
    named = named.select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    found = rows.join(named, "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one document of each group, the one with the smallest id, and all columns.

    Rows that repeat an id count as one document. Rows without an id can't be told apart and stay.
    """
    groups = near_duplicate_groups(df.where(F.col(doc_id).isNotNull()), doc_id, text)
    kept = groups.groupBy("component_id").agg(F.min("doc_id").alias(doc_id)).select(doc_id)
    unique = df.join(kept, doc_id, "left_semi").dropDuplicates([doc_id])
    return unique.unionByName(df.where(F.col(doc_id).isNull()))
