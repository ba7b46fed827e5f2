import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.bpe import ChunkEncoder, cuts, decode_tokens, default_vocabulary, encode_texts
from tests.llm.helpers import documents

PATH = default_vocabulary()
LIBRARY = Tokenizer.from_file(PATH)
# Cuts every few bytes, so that most words are cut.
OFTEN_CUT = ChunkEncoder(PATH, mean=3)
PARTS = [*" \n\t\r\v\f'sSİΣé日😀1٣!.,|<>\x00\x1c\x85\xa0 ​̧́", "the", "'ll", "'Re", "<|endoftext|>", "<|startoftext|>", "ment"]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=60).map("".join))
def test_ids_equal_the_librarys(text):
    ids = memoryview(OFTEN_CUT.encode(text)).cast("i").tolist() if text else []
    assert ids == library_ids(text)


def test_each_latin_letter():
    words = [f"Ab{chr(code)}{chr(code)}c{end}" for code in range(0xA1, 0x250) for end in ("", ".,")]
    assert [memoryview(OFTEN_CUT.encode(word)).cast("i").tolist() for word in words] == [library_ids(word) for word in words]


def test_shared_passage_is_cut_alike():
    passage = " ".join(f"word{k}" for k in range(400))
    one, other = ("x" * 37 + passage).encode(), ("another beginning " + passage).encode()
    found = [{data[a:b] for a, b in zip(at, at[1:])} for data in (one, other) for at in [cuts(data, 64)]]
    assert len(found[0] & found[1]) >= len(found[0]) - 2 > 10


def test_rows(spark):
    texts = [None, "", " \n ", "It's one text, It's ONE text.", "It's one text, It's ONE text.", "two words " * 40_000, "x" * 20_000, "é" * 9_999]
    df = documents(spark, texts).withColumn("token_ids", F.lit("an older column"))
    rows = {r.doc_id: r for r in decode_tokens(encode_texts(df)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        assert rows[k].token_ids == library_ids(text)
        assert rows[k].decoded == LIBRARY.decode(library_ids(text), skip_special_tokens=False)
    assert decode_tokens(encode_texts(df.limit(0))).count() == 0


def test_vocabulary_with_tokens_over_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        ChunkEncoder(PATH.replace("word_bpe_49k", "byte_bpe_50k"))
