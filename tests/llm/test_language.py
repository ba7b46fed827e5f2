import os

from pyspark.sql import functions as F

from marketlens.llm.language import identify_language, keep_recognised, learn_prototypes
from tests.llm.helpers import documents

TEXTS = ["the cat sat on the mat with the other cats", "der Hund lief durch den Wald und die Stadt", "the dog ran into the wood", "und die Katze lag auf der Matte"]
LANGUAGES = ["en", "de", "en", "de"]


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_language(docs.where(held), learn_prototypes(docs.where(~held)))
    right, rows = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.97 * rows


def test_odd_texts(spark):
    prototypes = learn_prototypes(documents(spark, [*TEXTS, None, "the"], lang=[*LANGUAGES, "en", None]))
    assert list(prototypes) == ["de", "en"]
    odd = documents(spark, [None, "", "12 !? 34", "the cats " * 200_000, "THE CATS", "the cats"]).withColumn("score", F.lit("x"))
    rows = {r.doc_id: r for r in identify_language(odd, prototypes).collect()}
    assert [rows[k].lang_pred for k in range(6)] == ["und", "und", "und", "en", "en", "en"]
    assert [rows[k].score for k in range(3)] == [0, 0, 0]
    assert all(0 < rows[k].score <= 1 for k in (3, 4, 5)) and rows[4].score == rows[5].score
    assert {r.doc_id for r in keep_recognised(odd, prototypes).collect()} == {3, 4, 5}
    assert keep_recognised(odd, prototypes).columns == odd.columns


def test_nothing_to_learn_from(spark):
    empty = documents(spark, TEXTS).limit(0)
    assert learn_prototypes(empty) == {}
    assert {r.lang_pred for r in identify_language(documents(spark, TEXTS), {}).collect()} == {"und"}
    assert identify_language(empty, {}).count() == 0
