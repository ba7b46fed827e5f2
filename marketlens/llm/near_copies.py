"""Keys that near copies of a text have in common.

A text is seen as the set of its runs of five words. Each run is hashed by many functions, and the
smallest hash under each is kept: two texts agree in one of these with a probability equal to the
share of runs that they have in common. Every four of them form a key, so texts that share most runs
almost surely share a key, and texts that share few runs seldom do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 5
#: Of the pairs that share four fifths of their runs, about 3 in 100,000 have no key in common.
KEYS, KEY_HASHES = 20, 4
SEED = 7
#: Runs that are hashed at once; bounds the memory that one long text needs.
PIECE = 4096

_draw = np.random.default_rng(SEED)
_FACTORS = _draw.integers(0, 1 << 31, (KEYS * KEY_HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = _draw.integers(0, 1 << 63, KEY_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=64)
def _table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers; tables for common lengths are remembered."""
    return (_table if count <= 1 << 16 else _table.__wrapped__)(base, count.bit_length())[:count]


def _run_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each run of five words, or of all words if they are fewer.

    The bytes' polynomial is summed up once, and each run's part of it is shifted to the run's start.
    """
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(letters == 32)
    starts = np.r_[0, ends[:-1] + 1][:max(1, len(words) - RUN_WORDS + 1)]
    sums = np.cumsum(letters * _powers(_BASE, len(letters)))
    before = np.append(np.uint64(0), sums[ends[:len(starts) - 1]])
    back = _powers(_INVERSE, int(starts[-1]) + 1)[starts]
    return ((sums[ends[-len(starts):]] - before) * back >> np.uint64(32)).astype(np.uint32)


def copy_keys(text: str | None) -> list[int]:
    """The keys of a text as signed numbers; case and the kind of white space are ignored.

    A text of fewer than five words is a single run, and a text without words has no keys.
    """
    words = (text or "").lower().encode().split()
    if not words:
        return []
    pieces = (words[at:at + PIECE + RUN_WORDS - 1] for at in range(0, max(1, len(words) - RUN_WORDS + 1), PIECE))
    least = np.min([(_run_hashes(piece) * _FACTORS).min(1) for piece in pieces], 0)
    return (least.reshape(KEYS, KEY_HASHES) * _MIX).sum(1, dtype=np.uint64).view(np.int64).tolist()


def with_copy_keys(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``copy_keys``, the keys of each text."""

    def keyed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([copy_keys(t.as_py()) for t in texts], pa.list_(pa.int64()))

    return df.withColumn("copy_keys", F.arrow_udf(keyed, "array<bigint>").asNondeterministic()(F.col(text)))
