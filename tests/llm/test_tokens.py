import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm.tokens import counter, default_model, token_counts, token_lengths
from tests.llm.helpers import documents

PATH = default_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


TEXTS = st.text(st.sampled_from(list("  \n\t▁aehinrst.,<s>/0é日ﬁ\x00😀")), max_size=40)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(0, 12))
def test_every_prefix_has_the_librarys_count(text, limit):
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    expected = [len(model.encode(text[:k])) for k in range(len(text) + 1)]
    assert counter(PATH).prefix_counts(text) == expected
    assert counter(PATH).fitting(text, limit) == max(k for k, n in enumerate(expected) if n <= limit)


def test_rows(spark, library):
    texts = [None, "", "Some words, and more words.", "Some words, and more words.", "word " * 30_000, "x" * 5_000]
    df = documents(spark, texts).withColumn("n_tokens", F.lit("an older column"))
    rows = {r.doc_id: r for r in token_counts(df, limit=100).collect()}
    for k, text in enumerate(texts):
        assert rows[k].n_tokens == len(library.encode(text or ""))
        assert rows[k].n_bytes == len(text or "")
        assert rows[k].over_limit == (rows[k].n_tokens > 100)
        assert len(library.encode((text or "")[:rows[k].fit_chars])) <= 100
    assert {r.doc_id: r.n_tokens for r in token_lengths(df).collect()} == {k: r.n_tokens for k, r in rows.items()}
    assert token_counts(df.limit(0)).count() == 0
