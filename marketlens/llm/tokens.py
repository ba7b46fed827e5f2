"""Exact token counts of texts, at every prefix, for a SentencePiece BPE vocabulary.

The tokens of a prefix are the tokens of a shorter prefix and one last token, so one pass over a
text gives the count at every prefix: for each position, of all vocabulary pieces that end there,
exactly one follows the shorter prefix's last token without merging with it. Questions about
budgets and truncation are then look-ups. No piece crosses the start of a run of spaces or a
newline, so the pass works word by word and remembers the totals of the words it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose counts a Python worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 500_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class WordCounter(dict):
    """Maps a word (spaces written as U+2581) to its number of tokens, as the library gives it."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ordinary = (i for i in range(model.get_piece_size())
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ordinary}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n") for p in self.scores):
            raise ValueError(f"{model_file} has pieces that reach over the end of a word")

    def total(self, word: str) -> int:
        return len(self.model.encode("\n" + word)) - 2  # the newline keeps the space in front of a text apart

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = total = self.total(word)
        return total

    def _words(self, text: str) -> list[str]:
        return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self._words(text)))


class PrefixCounter(WordCounter):
    """Counts by the pass over prefixes, so that the counts of all prefixes are at hand."""

    def __init__(self, model_file: str):
        super().__init__(model_file)
        self.pieces = list(self.scores)
        self.numbers = {p: i for i, p in enumerate(self.pieces)}
        self.longest = max(map(len, self.pieces))
        self.apart: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The tokens of a few characters, by merging the best neighbours first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -1e30), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _stays(self, before: int, token: int) -> bool:
        """Whether piece ``token`` remains a token of its own after piece ``before`` (-1: after nothing)."""
        first = [self.pieces[before]] if before >= 0 else []
        return self._merged("".join(first) + self.pieces[token]) == [*first, self.pieces[token]]

    def total(self, word: str) -> int:
        return self.word_prefixes(word)[-1]

    def word_prefixes(self, word: str) -> list[int]:
        """The token counts of a word's prefixes, from none of its characters to all."""
        number, apart, many = self.numbers.get, self.apart, len(self.pieces)
        counts, last = [0], [-1]  # last: the last token of each prefix; -1 is a character that never merges
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = number(word[start:end])
                if token is None:
                    continue
                pair = last[start] * many + token
                if (stays := apart.get(pair)) is None:
                    stays = apart[pair] = self._stays(last[start], token)
                if stays:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:
                counts.append(counts[-1] + len(word[end - 1].encode()))
                last.append(-1)
        if len(apart) >= 2 * REMEMBERED_WORDS:
            apart.clear()
        return counts

    def prefix_counts(self, text: str) -> list[int]:
        """Token counts of ``text[:0]``, ``text[:1]`` and so on up to the whole text."""
        counts = [0]
        for w in self._words(text):
            before = counts[-1]
            counts += [before + n for n in self.word_prefixes(w)[1:]]
        return [0, *counts[2:]]  # the tokenizer puts a space in front of the text

    def fitting(self, text: str, limit: int) -> int:
        """Length in characters of the longest prefix with at most ``limit`` tokens."""
        at, before = -1, 0
        for word in self._words(text):
            if before + self[word] > limit:
                return max(0, at + max(i for i, n in enumerate(self.word_prefixes(word)) if before + n <= limit))
            at += len(word)
            before += self[word]
        return len(text)


@lru_cache(maxsize=2)
def counter(model_file: str, kind: type[WordCounter] = PrefixCounter) -> WordCounter:
    return kind(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def token_lengths(df: DataFrame, text: str = "text", model_file: str | None = None) -> DataFrame:
    """``df`` with ``n_tokens`` alone, for callers that need no counts of prefixes; null texts have 0."""
    path = model_file or default_model()

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            known = counter(path, WordCounter)
            yield pa.array([known.count(t.as_py() or "") for t in texts], pa.int64())

    return df.withColumn("n_tokens", F.arrow_udf(count, "bigint").asNondeterministic()(F.col(text)))


def token_counts(df: DataFrame, limit: int = 4096, text: str = "text", model_file: str | None = None) -> DataFrame:
    """``df`` with ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars``.

    ``fit_chars`` is the length of the longest prefix that keeps to ``limit`` tokens. A null or
    empty text has no bytes and no tokens. Rows are judged one by one: repeated rows repeat their
    result, an empty table gives an empty one, and columns of ``df`` with the names of the new ones
    are replaced. ``model_file`` defaults to the vocabulary in the folder ``TOKENIZER_DIR``.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = counter(path)
        for texts in batches:
            totals, fits = [], []
            for value in texts:
                t = value.as_py() or ""
                totals.append(n := known.count(t))
                fits.append(len(t) if n <= limit else known.fitting(t, limit))
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fits, pa.int64())], ["n", "fit"])

    counted = F.arrow_udf(count, "n bigint, fit bigint").asNondeterministic()
    found = df.withColumn("_counted", counted(F.col(text)))
    return found.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text).cast("bigint"), F.lit(0).cast("bigint")),
        "n_tokens": F.col("_counted.n"),
        "over_limit": F.col("_counted.n") > limit,
        "fit_chars": F.col("_counted.fit"),
    }).drop("_counted")
