"""Secrets in texts: patterns for known kinds, and two letter models for random strings.

The models hold how often one character follows another in random keys and in ordinary identifiers.
A long string that no pattern covers is a secret if the first model explains it much better: if the
sum of the log-likelihood ratios over its characters reaches ``MIN_LOG_ODDS``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: About as many documents are drawn to learn from.
SAMPLE_DOCUMENTS = 4000
#: Characters that a key has at least, to be told from a password that someone made up.
LEAST_KEY = 20
MIN_LOG_ODDS = 10.0
MASK = "[secret]"

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_WORD = re.compile(r"[A-Za-z0-9]+")

_PLACE = np.zeros(128, np.intp)
_PLACE[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def known_secrets(text: str) -> list[Span]:
    """Spans of the patterned kinds, each kind without overlaps, in the order of the text."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _steps(text: str) -> tuple[np.ndarray, np.ndarray]:
    places = _PLACE[np.frombuffer(text.encode("ascii"), np.uint8)]
    return places[:-1], places[1:]


def _count(counts: np.ndarray, text: str) -> None:
    np.add.at(counts, _steps(text), 1)


def is_random(text: str, log_odds: np.ndarray) -> bool:
    return log_odds[_steps(text)].sum() >= MIN_LOG_ODDS


def labelled_strings(text: str) -> tuple[list[str], list[str]]:
    """The keys that patterns find in a text, and its other words joined as identifiers are.

    The styles are ``two_words``, ``two-words``, ``two/words``, ``TWO_WORDS`` and ``TwoWords``.
    """
    known = known_secrets(text)
    values = [_ASSIGN.match(text, s.start)[2] if s.kind == 0 else text[s.start:s.end] for s in known]
    words = _WORD.findall(masked(text, known, " "))
    joined = ["_".join(words), "-".join(words), "/".join(words), "_".join(words).upper(), "".join(w.capitalize() for w in words)]
    return [v.replace(".", "") for v in values if len(v) >= LEAST_KEY], joined


def learn_log_odds(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """For each pair of characters, the log of how much likelier the second follows the first in a key.

    Both models learn from about ``SAMPLE_DOCUMENTS`` documents: one from the keys that patterns find there, one from
    identifiers of their other words. Pairs that no key has count as equally likely, so keys of other alphabets are
    told from identifiers too. Without any document the models flag nothing.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(SYMBOLS), len(SYMBOLS)), np.int64)
        for batch in batches:
            for value in batch.column(0):
                for of_class, strings in zip(counts, labelled_strings(value.as_py())):
                    for string in strings:
                        _count(of_class, string)
        yield pa.RecordBatch.from_pydict({"counts": [counts.ravel()]})

    share = max(1, documents.count() // SAMPLE_DOCUMENTS)
    drawn = documents.where(F.pmod(F.xxhash64(doc_id), F.lit(share)) == 0).select(F.col(text).alias("text")).dropna()
    parts = drawn.mapInArrow(counted, "counts array<bigint>").select(F.posexplode("counts").alias("pair", "n"))
    counts = np.zeros(2 * len(SYMBOLS) ** 2)
    for pair, n in parts.groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    keys, ordinary = counts.reshape(2, len(SYMBOLS), len(SYMBOLS))
    if not ordinary.any():
        return np.zeros_like(ordinary)
    likely = [(c + 0.5) / (c + 0.5).sum(1, keepdims=True) for c in (keys, ordinary)]
    return np.log(likely[0] / likely[1])


def find_secrets(text: str, log_odds: np.ndarray) -> list[Span]:
    """All spans: the patterned ones, and random strings that overlap none of them."""
    known = known_secrets(text)
    starts, reach = [s.start for s in known], list(accumulate((s.end for s in known), max))
    found = []
    for m in _LONG.finditer(text):
        before = bisect_left(starts, m.end())
        free = not before or reach[before - 1] <= m.start()
        if free and is_random(m[0], log_odds):
            found.append(Span(m.start(), 3, m.end()))
    return sorted(known + found)


def masked(text: str, spans: list[Span], mask: str = MASK) -> str:
    """``text`` with each stretch that spans cover replaced by ``mask``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


def scan_secrets(df: DataFrame, log_odds: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with ``secrets``, an array of (``kind``, ``start``, ``end``) by start, then by ``KINDS``.

    Places are in characters, the end is exclusive. Null and empty texts have none. Columns of ``df``
    named ``secrets`` are replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(t.as_py() or "", log_odds)] for t in texts], kind)

    return df.withColumn("secrets", F.arrow_udf(scan, "array<struct<kind: string, start: bigint, end: bigint>>").asNondeterministic()(F.col(text)))


def mask_secrets(df: DataFrame, log_odds: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``MASK``; all rows and other columns stay."""

    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if (t := v.as_py()) is None else masked(t, find_secrets(t, log_odds)) for v in texts], pa.string())

    return df.withColumn(text, F.arrow_udf(mask, "string").asNondeterministic()(F.col(text)))
