import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def test_stages_keep_the_columns_and_take_effect(spark, tmp_path):
    """The key in the last text is made up for the test."""
    texts = [None, "123 !", f"see {LONG}", "the cats sat on the mat", "the cats sat on the mat", "der Hund lief", "the token = 0a1b2c3d4e5f is here"]
    docs = documents(spark, texts, lang=["en", "en", "en", "en", "en", "de", None]).withColumn("score", F.lit(1))
    spark.createDataFrame([(1, LONG)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        left.append({r.doc_id for r in docs.collect()})
        if name == "language_id":
            assert {r.doc_id: r.lang for r in docs.collect()} == {2: "en", 3: "en", 4: "en", 5: "de", 6: "en"}
    assert left == [{2, 3, 4, 5, 6}, {2, 3, 5, 6}, {3, 5, 6}, {3, 5, 6}]
    assert docs.where("doc_id = 6").select("text", "n_chars").first() == ("the [secret] is here", 20)
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()} == {3, 5, 6}


def test_texts_stay_when_no_row_names_its_language(spark, tmp_path):
    docs = documents(spark, [None, "", "12 !?", "the cats", "é", "\u732b 1"])
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5}


def test_whole_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    ids = {r.doc_id for r in packed.collect()}
    total = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    assert 0.5 * total < len(ids) <= total
