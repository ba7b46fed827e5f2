"""Language identification with high-dimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. Three letters in a row are bound into one
vector by shifting each letter's vector by its place and multiplying them; a text's vector is the
sum over all its three-letter runs. A language's prototype is the sum over its labelled texts, and a
text belongs to the language whose prototype has the greatest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 20_011
UNKNOWN = "und"
#: Characters whose runs are counted at once; bounds the memory that one long text needs.
PIECE = 1_000_000
#: Runs of letters and texts that one matrix product takes.
BLOCK_RUNS, BLOCK_TEXTS = 8_000, 64

_BITS = 21  # a code point's width, so that three fit into 64 bits


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng((SEED, code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct three-letter runs of a text as numbers, and how often each occurs. Case is ignored;
    whatever stands between words counts as one space."""
    found, counts = [], []
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(f" {text[at:at + PIECE].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letters()[codes], codes, 32).astype(np.uint64)
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        if len(codes) > 2:
            runs = codes[:-2] << np.uint64(2 * _BITS) | codes[1:-1] << np.uint64(_BITS) | codes[2:]
            each = np.unique(runs, return_counts=True)
            found.append(each[0])
            counts.append(each[1])
    if len(found) < 2:
        return (found[0], counts[0]) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
    return _summed(np.concatenate(found), np.concatenate(counts))


def _summed(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    runs, at = np.unique(runs, return_inverse=True)
    return runs, np.bincount(at, counts, len(runs)).astype(np.int64)


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """One row for each run: its letters' vectors, shifted by place and multiplied."""
    bound = np.ones((len(runs), DIMENSIONS), np.int8)
    for place in range(3):
        codes, at = np.unique(runs >> np.uint64(place * _BITS) & np.uint64(2**_BITS - 1), return_inverse=True)
        bound *= np.stack([np.roll(letter_vector(int(c)), place) for c in codes])[at]
    return bound


def text_vectors(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The vectors of texts given by their runs and counts."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    runs, at = np.unique(np.concatenate([r for r, _ in texts]), return_inverse=True)
    counts = np.zeros((len(texts), len(runs)), np.float32)
    counts[np.repeat(np.arange(len(texts)), [len(r) for r, _ in texts]), at] = np.concatenate([c for _, c in texts])
    for k in range(0, len(runs), BLOCK_RUNS):
        out += counts[:, k:k + BLOCK_RUNS] @ run_vectors(runs[k:k + BLOCK_RUNS]).astype(np.float32)
    return out


def learn_prototypes(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, list[float]]:
    """The unit vector of each language over all rows that have a text and a language.

    Every task sums its own rows, so one short vector for each task and language is shuffled, and
    the result is as large as the number of languages. An empty table gives no prototypes.
    """

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            of: dict[str, list] = {}
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                texts = of.setdefault(name, [])
                texts.append(letter_runs(value.as_py()))
                if len(texts) == BLOCK_TEXTS:
                    texts[:] = [_summed(*(np.concatenate(x) for x in zip(*texts)))]
            for name, texts in of.items():
                runs, counts = _summed(*(np.concatenate(x) for x in zip(*texts)))
                for k in range(0, len(runs), BLOCK_RUNS):
                    part = counts[k:k + BLOCK_RUNS].astype(np.float64) @ run_vectors(runs[k:k + BLOCK_RUNS])
                    sums[name] = sums.get(name, 0) + part
        if sums:
            yield pa.RecordBatch.from_pydict({"language": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    parts = rows.mapInArrow(bundled, "language string, bundle array<double>")
    places = parts.select("language", F.posexplode("bundle").alias("place", "value"))
    sums = places.groupBy("language", "place").agg(F.sum("value").alias("value"))
    whole = sums.groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("bundle"))
    found = {}
    for row in whole.select("language", "bundle.value").orderBy("language").collect():
        vector = np.array(row.value)
        if vector.any():
            found[row.language] = (vector / np.linalg.norm(vector)).tolist()
    return found


def identify_language(df: DataFrame, prototypes: dict[str, list[float]], text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    A text that is null or has no letter, and any text when there are no prototypes, gets ``und``
    and score 0. Equal cosines go to the language first in alphabetical order. Whole texts count,
    however long. Columns of ``df`` with the names of the new ones are replaced.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS).T

    def judged(texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[str], list[float]]:
        if not names or not any(len(r) for r, _ in texts):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        vectors = text_vectors(texts)
        cosines = vectors @ matrix / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        best = cosines.argmax(1)
        return ([names[b] if len(r) else UNKNOWN for b, (r, _) in zip(best, texts)],
                [float(np.clip(c[b], 0, 1)) if len(r) else 0.0 for c, b, (r, _) in zip(cosines, best, texts)])

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            languages, scores = [], []
            for at in range(0, len(batch), BLOCK_TEXTS):
                block = judged([letter_runs(value.as_py() or "") for value in batch[at:at + BLOCK_TEXTS]])
                languages += block[0]
                scores += block[1]
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    found = df.withColumn("_found", F.arrow_udf(identify, "language string, score double").asNondeterministic()(F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.language"), "score": F.col("_found.score")}).drop("_found")


def keep_recognised(df: DataFrame, prototypes: dict[str, list[float]], text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of ``df`` in which a language is recognised, with that language in the column ``language``.

    Without prototypes no language can be told from another, and every text with a letter stays as it was.
    """
    if not prototypes:
        return df.where(F.col(text).rlike(r"\p{L}"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), F.col(text).alias("_text"))
    return identify_language(rows, prototypes, "_text").where(F.col("lang_pred") != UNKNOWN).select("_row.*", "lang_pred").withColumn(language, F.col("lang_pred")).select(*[f"`{c}`" for c in df.columns])
