"""Benchmark passages inside training documents, found with suffix arrays.

Each task takes its documents in shards, sorts the places where a benchmark passage could start by
the words that follow (the shard's suffix array), and looks up every suffix of the benchmark's items
by binary search. Neighbouring finds join into the longest verbatim matches and their places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored

WINDOW = 10
#: Words in a shard, but for a longer document, and UTF-8 bytes of benchmark texts searched in one pass; both bound memory.
SHARD_WORDS = 500_000
BLOCK_BYTES = 16_000_000

#: Letters of UTF-8 texts in lower case, with a space for ASCII characters that are neither letters nor digits.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_FOUND = "n_words bigint, matches array<struct<start: bigint, end: bigint, item_id: string, item_start: bigint>>"


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


class PassageIndex:
    """Every suffix of the benchmark's items that can start a match, as ``WINDOW`` word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.numbers: dict[bytes, int] = {}
        same = defaultdict(set)
        for item_id, text in items:
            if words := split_words(text):
                same[tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)].add(item_id)
        self.ids = [sorted(ids, key=lambda i: (i is None, i)) for ids in same.values()]
        suffixes, self.width, self.item, self.offset = [], [], [], []
        for k, words in enumerate(same):
            width = min(WINDOW, len(words))
            for at in range(len(words) - width + 1):
                suffixes.append(words[at:at + width] + (0,) * (WINDOW - width))
                self.width.append(width)
                self.item.append(k)
                self.offset.append(at)
        self.width, self.item, self.offset = (np.array(x, np.int64) for x in (self.width, self.item, self.offset))
        self.first = np.array(suffixes, np.int32).reshape(-1, WINDOW)
        beyond = np.arange(WINDOW) >= self.width[:, None]
        self.last = np.where(beyond, np.int32(2**31 - 1), self.first)
        self.shortest = int(self.width.min(initial=WINDOW))

    def search(self, documents: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """Longest matches in a shard: document, first word, end, item, first word in the item."""
        ends = np.cumsum([len(d) + 1 for d in documents])
        text = np.zeros(ends[-1] + WINDOW, np.int32)  # 0: a word of no item, or a document's end
        for d, end in zip(documents, ends):
            text[end - 1 - len(d):end - 1] = d
        gaps = np.flatnonzero(text == 0)
        places = np.flatnonzero(text)
        room = gaps[np.searchsorted(gaps, places)] - places
        places, room = places[room >= self.shortest], room[room >= self.shortest]
        if not len(places) or not len(self.width):
            return []
        following = text[places[:, None] + np.arange(WINDOW)]
        following[np.arange(WINDOW) >= room[:, None]] = 0
        keys = _sortable(following)
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        low = np.searchsorted(keys, _sortable(self.first), "left")
        high = np.searchsorted(keys, _sortable(self.last), "right")

        times = high - low
        suffix = np.repeat(np.arange(len(times)), times)
        at = places[np.arange(len(suffix)) - np.repeat(np.cumsum(times) - times, times) + low[suffix]]
        item, offset = self.item[suffix], self.offset[suffix]
        order = np.lexsort((at, at - offset, item))
        at, item, offset, width = at[order], item[order], offset[order], self.width[suffix][order]
        joins = (item[1:] == item[:-1]) & (at[1:] == at[:-1] + 1) & (offset[1:] == offset[:-1] + 1)
        starts = np.flatnonzero(np.r_[True, ~joins][:len(at)])
        stops = np.r_[starts[1:], len(at)][:len(starts)] - 1
        document = np.searchsorted(ends, at[starts], "right")
        begin = np.r_[0, ends][document]
        found = (document, at[starts] - begin, at[stops] + width[stops] - begin, item[starts], offset[starts])
        return list(zip(*(x.tolist() for x in found)))


def _sortable(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings of the same order."""
    return np.ascontiguousarray(words.astype(">i4")).view(f"S{4 * WINDOW}").ravel()


def _with_matches(df: DataFrame, index: PassageIndex, text: str) -> DataFrame:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, found, shard, first, size = [], [[] for _ in texts], [], 0, 0
            for k, value in enumerate(texts):
                words = split_words(value.as_py())
                counts.append(len(words))
                shard.append(np.fromiter((index.numbers.get(w, 0) for w in words), np.int32, len(words)))
                size += len(words)
                if size >= SHARD_WORDS or k == len(texts) - 1:
                    for document, start, end, item, offset in index.search(shard):
                        found[first + document] += [{"start": start, "end": end, "item_id": i, "item_start": offset} for i in index.ids[item]]
                    shard, first, size = [], k + 1, 0
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string()), ("item_start", pa.int64())]))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, kind)], ["n_words", "matches"])

    return df.withColumn("_found", F.arrow_udf(search, _FOUND).asNondeterministic()(F.col(text).cast("binary")))


def find_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``df`` with ``n_words`` and ``matches``, the longest verbatim matches with benchmark items.

    A match has at least ``WINDOW`` words, or is a whole shorter item. It names its first word and end
    in the document, the item, and its first word there. Null and wordless texts have no matches, nor
    have items without words; the ids of equal items are all named, and a null id like any other. The benchmark is searched for in blocks of
    bounded size, so it may be of any length. Columns of ``df`` with the names of the new ones are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).dropna(subset=["text"]).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    indexes = (PassageIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()]) for b in range(blocks))
    found = _with_matches(df, next(indexes), text)
    for index in indexes:
        more = _with_matches(stored(found.withColumnRenamed("_found", "_before"), "passages"), index, text)
        both = F.struct(F.col("_found.n_words"), F.concat("_before.matches", "_found.matches").alias("matches"))
        found = more.withColumn("_found", both).drop("_before")
    return found.withColumns({"n_words": F.col("_found.n_words"), "matches": F.col("_found.matches")}).drop("_found")


def summarise_matches(found: DataFrame) -> DataFrame:
    """``n_hit`` (words inside any match), ``items`` (sorted ids, a null one last), ``longest_match`` and ``contaminated``."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("hit"))
    covered = F.aggregate(
        F.array_sort("matches"), start,
        lambda so_far, m: F.struct(F.greatest(so_far["end"], m["end"]).alias("end"),
                                   (so_far["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(so_far["end"], m["start"]))).alias("hit")))
    lengths = F.transform("matches", lambda m: m["end"] - m["start"])
    return found.withColumns({
        "n_hit": covered["hit"],
        "items": F.array_sort(F.array_distinct("matches.item_id")),
        "longest_match": F.coalesce(F.array_max(lengths), F.lit(0).cast("bigint")),
        "contaminated": F.size("matches") > 0,
    })


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` without any benchmark passage, with their columns as they were."""
    columns = df.columns
    place = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")
    found = find_passages(df.select(place, F.col(text).alias("_text")), benchmark, "_text")
    return found.where(F.size("matches") == 0).select("_row.*")
