"""Logged conversations as chat-formatted training texts, without logs that a longer one contains.

A service that logs a conversation after every turn leaves many beginnings of the same one. Each turn
gets a hash of all turns up to it; a conversation whose last hash stands inside a longer conversation is
a beginning of it and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import stored

#: Turns that are put in order and rendered together, about; longer conversations give several parts.
PART_TURNS = 1000
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
_MARKS = r"<\|(im_start|im_end)\|>"
NO_ROLE = "unknown"


def _rendered(role: Column, text: Column) -> Column:
    """One turn in the chat format. Format marks inside a text lose their bars, so that they open no turn."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), _MARKS, "<$1>")
    before, between, after = TURN.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    return F.concat(F.lit(before), F.coalesce(role, F.lit(NO_ROLE)), F.lit(between), text, F.lit(after))


def _part() -> Column:
    return F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part")


def hashed_beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` of the turn numbers, ``place`` (from 1) and ``so_far``, the hash of all turns up to it, for each distinct turn.

    Only hashes are ordered and summed up, never texts. Places and hashes are first found within each part
    and then carried on from part to part, so no conversation has to fit into one task.
    """
    said = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    rows = turns.select("conv_id", "turn", F.xxhash64(*said).alias("one"), F.xxhash64(F.lit("two"), *said).alias("two"), _part()).distinct()
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "one", "two")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("bigint")

    sizes = rows.groupBy("conv_id", "part").agg(F.count("*").alias("size"))
    before = sizes.select("conv_id", "part", F.coalesce(F.sum("size").over(earlier), nothing).alias("before"))
    placed = rows.withColumn("row", F.row_number().over(within)).join(before, ["conv_id", "part"]).withColumn("place", F.col("row") + F.col("before"))
    placed = stored(placed.withColumns({c: F.xxhash64("place", c) for c in ("one", "two")}), "chat-turns")

    totals = placed.groupBy("conv_id", "part").agg(*[F.bit_xor(c).alias(c) for c in ("one", "two")])
    carried = totals.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), nothing).alias(f"before_{c}") for c in ("one", "two")])
    in_order = Window.partitionBy("conv_id", "part").orderBy("place")
    running = placed.withColumns({c: F.bit_xor(c).over(in_order) for c in ("one", "two")}).join(carried, ["conv_id", "part"])
    return running.select("conv_id", "part", "place", F.struct(*[F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in ("one", "two")]).alias("so_far"))


def maximal_conversations(beginnings: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that begin no longer one; of equal ones, the smallest id."""
    lasts = beginnings.groupBy("conv_id").agg(F.max(F.struct("place", "so_far")).alias("last"))
    unique = lasts.groupBy("last").agg(F.min("conv_id").alias("conv_id"))
    inner = beginnings.join(lasts.select("conv_id", F.col("last.place").alias("turns")), "conv_id").where("place < turns")
    return unique.join(inner.select(F.struct("place", "so_far").alias("last")).distinct(), "last", "left_anti").select("conv_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text`` in the chat format, for each maximal conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by number
    (null first), role and text, and exact repeats count once. A conversation gives one row, whatever its turn
    numbers; only one of more than ``PART_TURNS`` turns may give more, in the order of ``part``. A null role is written as ``unknown``, a null text
    as an empty one. Turns without a ``conv_id`` belong to no conversation and are not rendered. An empty table
    gives an empty result.
    """
    turns = turns.where("conv_id IS NOT NULL")
    beginnings = stored(hashed_beginnings(turns), "chat-beginnings")
    kept = turns.join(maximal_conversations(beginnings), "conv_id", "left_semi").withColumn("numbers", _part())
    # High turn numbers may begin a part of their own or, where numbers are sparse, belong to an earlier one.
    first = beginnings.where("part != 0").groupBy("conv_id", F.col("part").alias("numbers")).agg(F.floor((F.min("place") - 1) / PART_TURNS).alias("part"))
    parts = kept.join(first, ["conv_id", "numbers"], "left").groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part")).agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    texts = F.array_join(F.transform("turns", lambda t: _rendered(t["role"], t["text"])), "")
    return parts.select("conv_id", F.col("part").cast("int"), F.size("turns").cast("bigint").alias("n_turns"), texts.alias("text"))
