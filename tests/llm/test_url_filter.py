import pytest
from pyspark.sql import functions as F

from marketlens.llm import url_filter

URLS = [
    (None, "", "", None, "allow"),
    ("no address", "", "", None, "allow"),
    ("http://", "", "", None, "allow"),
    ("http://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://net", "net", "", None, "allow"),
    ("http://internet/x", "internet", "/x", None, "allow"),
    ("https://www.example.com/de/1#top", "www.example.com", "/de/1", "example.com/de/", "block"),
    ("https://www.example.com/en?x=http://b.net/", "www.example.com", "/en", None, "allow"),
    ("x://best-casino.example.org/fr/", "best-casino.example.org", "/fr/", "org/fr/", "allow"),
    ("x://best-casino.example.org/en/", "best-casino.example.org", "/en/", None, "block"),
    ("x://bestcasino.example.org?/fr/", "bestcasino.example.org", "", None, "allow"),
    ("x://É.org/" + "a" * 100_000, "É.org", "/" + "a" * 100_000, None, "allow"),
]


@pytest.mark.parametrize("most_bits", [url_filter.MOST_BITS, 20])
def test_verdicts(spark, monkeypatch, most_bits):
    monkeypatch.setattr(url_filter, "MOST_BITS", most_bits)
    df = spark.createDataFrame([(k, u[0], "x") for k, u in enumerate(URLS * 2)], "page_id int, url string, host string")
    found = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    assert found == dict(enumerate(URLS * 2))
    assert url_filter.judge_urls(df.limit(0)).count() == 0


@pytest.mark.parametrize("most_bits", [url_filter.MOST_BITS, 400])
def test_a_given_list_is_exact_without_joining_the_pages(spark, monkeypatch, most_bits):
    monkeypatch.setattr(url_filter, "MOST_BITS", most_bits)
    pages = spark.range(3000).select("id", F.concat(F.lit("http://h"), F.col("id") % 900, F.lit(".de/x")).alias("url"))
    listed = spark.range(0, 2000, 7).select(F.concat(F.lit("h"), "id", F.lit(".de")).alias("host")).unionByName(spark.sql("SELECT 'h7.de' AS host UNION ALL SELECT NULL"))
    found = url_filter.judge_urls(pages, listed)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.id for r in found.where("verdict = 'block'").collect()} == {k for k in range(3000) if k % 900 % 7 == 0}


@pytest.mark.parametrize("share", [0, 3, 500, 1000])
def test_the_cascade_is_exact_for_every_key(spark, share):
    keys = spark.range(4000).select(F.concat(F.lit("host-"), "id").alias("key"), (F.pmod(F.xxhash64("id"), F.lit(1000)) < share).alias("listed"))
    levels = url_filter.build_cascade(keys)
    assert keys.where(url_filter.is_listed(F.col("key"), levels) != F.col("listed")).count() == 0
