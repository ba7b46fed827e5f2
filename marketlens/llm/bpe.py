"""Encoding texts with a word-wise BPE vocabulary, and decoding them again.

A text is cut where a rolling hash of its last bytes is small, so texts with the same passage are cut into
the same chunks, wherever the passage stands. A chunk is encoded when it is first met and looked up from
then on. A cut may go through a word: at each join the encoding is repaired by widening the span around the
cut until it ends at white space on both sides, and encoding that span anew. No token of such a vocabulary
reaches over white space, so there both chunks' tokens agree with those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
#: Bytes that the rolling hash sees; a power of two.
WINDOW = 16
#: Mean length of a chunk in bytes.
CHUNK = 512
#: What a Python worker remembers before it starts afresh, and the longest entries; bounds its memory.
REMEMBERED_CHUNKS, REMEMBERED_WORDS = 20_000, 200_000
LONGEST_CHUNK, LONGEST_WORD = 4096, 64
#: Rows whose results are returned together. Spark may send thousands of long texts at once.
ROWS = 200
SPACES = b" \t\n\r\v\f"

#: Latin letters that stay letters in lower case, and marks that never join a letter before them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]*)")
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write the bytes that can't be printed as the characters from 256 on.
_BYTES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_VALUES = np.random.default_rng(12).integers(0, 1 << 32, 256, np.uint32)
_BASE = 0x9E3779B1


def cuts(data: bytes, mean: int) -> list[int]:
    """Where to cut: after each run of ``WINDOW`` bytes whose hash is among the lowest of ``mean`` parts."""
    sums = _VALUES[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:  # from sums over ``width`` bytes to sums over twice as many
        sums[width:] += sums[:-width] * np.uint32(pow(_BASE, width, 1 << 32))
        width *= 2
    return (np.flatnonzero(sums < (1 << 32) // mean) + 1).tolist()


class WordEncoder(dict):
    """Maps a word, which is a span between white space, to its token ids, packed as 32-bit numbers."""

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        for space in SPACES.decode():
            if self._ids(f"a's{space}'s!{space}{space}b") != b"".join(map(self._ids, ("a's", "'s!", "b"))):
                raise ValueError(f"{vocabulary_file} has tokens that depend on what stands beyond white space")
        if any(self._letters(word) != self._ids(word) for word in ("Keys", "ÉTUDES", "überſtraße", "żółć")):
            raise ValueError(f"{vocabulary_file} doesn't take lower-cased words as bytes")

    def _ids(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of plain letters, by the merges alone."""
        spelled = word.lower()
        if not spelled.isascii():
            spelled = spelled.encode().decode("latin-1").translate(_BYTES)
        return array("i", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        ids = self._letters(plain[1]) + self[plain[2].encode()] if plain else self._ids(text)
        if len(word) <= LONGEST_WORD:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ChunkEncoder:
    """Gives texts' token ids, packed as 32-bit numbers, as the library does without added special tokens."""

    def __init__(self, vocabulary_file: str, mean: int = CHUNK):
        self.words = WordEncoder(vocabulary_file)
        self.mean = mean
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}

    def _encoded(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """A chunk's bytes before its first white space, the ids up to its last one, and the bytes after
        that; None if it has no white space."""
        words = chunk.split()
        if len(words) == 1 and len(words[0]) == len(chunk):
            return None
        first = words.pop(0) if words and chunk[0] not in SPACES else b""
        last = words.pop() if words and chunk[-1] not in SPACES else b""
        return first, b"".join(map(self.words.__getitem__, words)), last

    def encode(self, text: str) -> bytes:
        data = text.encode()
        ids, start = [], 0
        span: list[bytes] = []  # the bytes since the last white space, which may go on in the next chunk
        for end in [*cuts(data, self.mean), len(data)]:
            chunk = data[start:end]
            start = end
            if chunk in self.chunks:
                parts = self.chunks[chunk]
            else:
                parts = self._encoded(chunk)
                if len(chunk) <= LONGEST_CHUNK:
                    if len(self.chunks) >= REMEMBERED_CHUNKS:
                        self.chunks.clear()
                    self.chunks[chunk] = parts
            if parts is None:
                span.append(chunk)
                continue
            first, inner, last = parts
            ids += self.words[b"".join([*span, first])], inner
            span = [last]
        return b"".join([*ids, self.words[b"".join(span)]])


@lru_cache(maxsize=2)
def encoder(vocabulary_file: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary_file)


def _in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, len(batch), ROWS))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(df: DataFrame, text: str = "text", vocabulary_file: str | None = None) -> DataFrame:
    """``df`` with ``token_ids``, the ids of each text's tokens.

    A null or empty text, or one of white space alone, has none. Rows are encoded one by one: repeated rows
    repeat their result, an empty table gives an empty one, and a column ``token_ids`` of ``df`` is replaced.
    ``vocabulary_file`` defaults to the one in the folder ``TOKENIZER_DIR``.
    """
    path = vocabulary_file or default_vocabulary()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(path)
        for texts in _in_parts(batches):
            packed = [known.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
            numbers = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
            yield pa.ListArray.from_arrays(pa.array(ends), numbers)

    return df.withColumn("token_ids", F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text)))


def decode_tokens(df: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``df`` with ``decoded``, the text that the library makes of ``token_ids``, special tokens included.

    Null or no ids give an empty text. This vocabulary drops case and white space, so ``decoded`` spells out
    the tokens rather than the first text.
    """
    path = vocabulary_file or default_vocabulary()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_file(path)
        for rows in _in_parts(batches):
            # One row's numbers at a time: as Python objects, those of a whole batch take ten times the room.
            ids = (row.values.to_numpy().tolist() if row.is_valid else [] for row in rows)
            yield pa.array([tokenizer.decode(row, skip_special_tokens=False) for row in ids], pa.string())

    return df.withColumn("decoded", F.arrow_udf(decode, "string").asNondeterministic()(F.col("token_ids")))
