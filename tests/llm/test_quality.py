import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from marketlens.llm import quality
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, places = WORD.findall(text), {}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    for k in range(len(words) - 2):
        places.setdefault(tuple(words[k:k + 3]), []).append(k)
    repeated = {k + step for found in places.values() if len(found) > 1 for k in found for step in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    draw = random.Random(1)
    texts = [None, "", "  ", "one", "a b", "a a a a", "a b c a b c", " \x0bé|x\n\nsame line\nsame line\n \n", "x y " * 30_000]
    texts += [" ".join(draw.choices("abc", k=draw.randint(0, 30))) + draw.choice(["", "\n", "\na b", "\t#"]) for _ in range(60)]
    df = documents(spark, texts).withColumn("n_words", F.lit("x"))
    rows = quality.measure_texts(df).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {k: plain_counts(t) for k, t in enumerate(texts)}
    assert quality.measure_texts(df.limit(0)).count() == 0


@pytest.mark.parametrize(("risk", "mistrust"), [(0.0125, 0.003), (0.05, 0.05), (0.3, 0.01)])
def test_allowed_rejections_are_the_exact_binomial_bound(spark, risk, mistrust):
    sizes = [0, 1, 9, 10, 59, 300, 1000]
    found = quality.allowed_rejections(spark.createDataFrame([(str(n), n) for n in sizes], "stratum string, n bigint"), risk, F.lit(mistrust))

    def allowed(n):
        total, k = 0.0, 0
        while k <= n and (total := total + comb(n, k) * risk**k * (1 - risk) ** (n - k)) <= mistrust:
            k += 1
        return k - 1

    assert {r.stratum: r.allowed for r in found.collect()} == {str(n): allowed(n) for n in sizes}


def labelled(spark, rows):
    measures = ", ".join(f"{r} double" for r in quality.RULES)
    return spark.createDataFrame([(s, good, k, symbols, *[0.0] * (len(quality.RULES) - 1)) for k, (s, good, symbols) in enumerate(rows)],
                                 f"stratum string, good boolean, copy_of bigint, {measures}")


def test_thresholds_part_good_from_bad_only_where_labels_prove_it(spark):
    draw = random.Random(2)
    many = [("many", True, draw.random() * 0.1) for _ in range(2000)] + [("many", False, 0.2 + draw.random()) for _ in range(100)]
    few = [("few", True, 0.0)] * 40 + [("few", False, 0.9)] * 40
    mixed = [("mixed", k % 2 == 0, draw.random()) for k in range(3000)]
    found = {(r.stratum, r.rule): r.threshold for r in quality.certify_thresholds(labelled(spark, many + few + mixed)).collect()}
    assert 0.1 < found["many", "symbol_share"] < 0.35
    assert all(stratum != "few" for stratum, _ in found)
    assert found.get(("mixed", "symbol_share"), 1) > 0.95


def test_good_documents_are_rarely_rejected(spark):
    """Over repeated draws, the true share of rejected good documents exceeds the limit as rarely as promised."""
    draw = random.Random(8)
    rows = [(f"draw {d}", good, draw.gauss(0 if good else 1.5, 1)) for d in range(20) for good in [True] * 1500 + [False] * 500]
    thresholds = [r.threshold for r in quality.certify_thresholds(labelled(spark, rows)).where("rule = 'symbol_share'").collect()]
    good = [draw.gauss(0, 1) for _ in range(50_000)]
    risks = [sum(g >= t for g in good) / len(good) for t in thresholds]
    assert thresholds and max(risks) <= quality.RISK / len(quality.RULES)


def test_verdicts(spark):
    words = " ".join(f"word{k}" for k in range(60))
    texts = [None, "too short", words, words + " #" * 60, words + " #" * 60]
    measured = quality.measure_texts(documents(spark, texts)).withColumn("stratum", F.when(F.col("doc_id") < 4, "a").otherwise("b"))
    thresholds = spark.createDataFrame([("a", "symbol_share", 0.1)], "stratum string, rule string, threshold double")
    rows = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge_quality(measured, thresholds).collect()}
    assert rows == {0: (True, False), 1: (True, False), 2: (False, True), 3: (False, False), 4: (False, True)}
    assert all(r.kept != r.base_failed for r in quality.judge_quality(measured, thresholds.limit(0)).collect())
