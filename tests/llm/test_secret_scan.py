"""All keys and passwords in this file are made up for the tests."""

import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.secret_scan import KINDS, find_secrets, is_random, known_secrets, labelled_strings, learn_log_odds, mask_secrets, scan_secrets
from tests.llm.helpers import documents

HEX = "0123456789abcdef01234567"
CASES = [
    ("", []),
    ("password: hunter2x", [("assign", 0, 18)]),
    ("PassWord = 'abcdef' end", [("assign", 0, 18)]),
    ("token=short", []),
    ("secret: = abcdefg", []),
    ("é api-key=abcdefgh apikey:abcdefgh", [("assign", 19, 34)]),
    ("AKIA" + "A1" * 8 + "é", [("access", 0, 20)]),
    ("AKIA" + "A1" * 7, []),
    (f"z{HEX}z {HEX[:23]} {HEX}", [("hex", 1, 25), ("hex", 51, 75)]),
    (f'token = "{HEX}"', [("assign", 0, 33), ("hex", 9, 33)]),
    ("to\N{KELVIN SIGN}en=abcdefgh", []),
]


@pytest.mark.parametrize(("text", "expected"), CASES)
def test_patterns(text, expected):
    assert [(KINDS[s.kind], s.start, s.end) for s in known_secrets(text)] == expected


#: Alphabets of the keys that services hand out.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/")


def test_held_out_keys_and_identifiers(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    odds = learn_log_odds(docs.where(~held_out))
    texts = [labelled_strings(r.text) for r in docs.where(held_out & F.col("text").isNotNull()).collect()]
    keys = [key for found, _ in texts for key in found]
    identifiers = [style[at:at + 30] for _, joined in texts for style in joined for at in range(0, min(len(style), 300) - 30, 30)]
    assert len(keys) >= 5 and len(identifiers) >= 5000
    assert np.mean([is_random(key, odds) for key in keys]) >= 0.98
    assert np.mean([is_random(identifier, odds) for identifier in identifiers]) <= 0.001


@pytest.fixture(scope="module")
def log_odds(spark, sf001):
    return learn_log_odds(spark.read.parquet(os.path.join(sf001, "documents.parquet")))


def test_models_tell_random_keys_from_identifiers(log_odds):
    draw = random.Random(11)
    keys = ["".join(draw.choices(alphabet, k=32)) for alphabet in ALPHABETS for _ in range(40)]
    found = [bool(find_secrets(f"x {k} y", log_odds)) for k in keys]
    assert np.mean(found) >= 0.98
    ordinary = ["the_number_of_orders_in_the_week", "NumberOfOrdersInTheOtherWeek", "path/to/the/other/reports/here", "and-then-there-is-another-one", "=" * 40, "internationalisation"]
    assert not any(find_secrets(word, log_odds) for word in ordinary)


def test_rows_and_masks(spark, log_odds):
    key = "".join(random.Random(2).choices(string.ascii_letters + string.digits, k=40))
    texts = [None, "", f"my key {key}, and token = {HEX}.", "nothing here", "nothing here", "word " * 50_000 + key]
    df = documents(spark, texts).withColumn("secrets", F.lit("x"))
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(df, log_odds).collect()}
    assert rows == {0: [], 1: [], 2: [("random", 7, 47), ("assign", 53, 86), ("hex", 61, 85)], 3: [], 4: [], 5: [("random", 250_000, 250_040)]}
    masked = {r.doc_id: r.text for r in mask_secrets(df, log_odds).collect()}
    assert masked == {0: None, 1: "", 2: "my key [secret], and [secret]", 3: texts[3], 4: texts[4], 5: "word " * 50_000 + "[secret]"}
    assert mask_secrets(df.limit(0), log_odds).count() == 0


def test_without_documents_the_models_flag_nothing(spark):
    assert not learn_log_odds(documents(spark, ["a"]).limit(0)).any()
