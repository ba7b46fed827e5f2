"""How much of each benchmark item a growing text corpus contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import r
from marketlens.session import stored
from marketlens.sources.tables import by_shuffle


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _runs(words: str, width: Column) -> Column:
    """All runs of ``width`` successive words, each as one text."""
    places = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - width + 1))
    return F.transform(places, lambda at: F.array_join(F.slice(words, at, width), " "))


def _shared_runs(crawl_texts: DataFrame, runs: DataFrame, widths: list[int]) -> DataFrame:
    """The runs of words of each text that may stand in an item, as (text_id, crawl_date, run).

    Only hashes of a text's runs are shuffled to find those that an item has too, since all runs together are many times
    as long as the text. Their places then give the words; a run whose hash only happens to be equal is no item's run.
    """
    each = [F.coalesce(_runs("words", F.lit(w)), F.array().cast("array<string>")) for w in widths]
    own_runs = F.array_distinct(F.flatten(F.array(*each))) if each else F.array().cast("array<string>")
    words = _words("text").alias("words")
    hashes = crawl_texts.select("text_id", words).select("text_id", F.posexplode(F.transform(own_runs, lambda run: F.xxhash64(run))).alias("at", "hash"))
    known = runs.select(F.xxhash64("run").alias("hash")).distinct()
    places = hashes.join(by_shuffle(known), "hash", "left_semi").groupBy("text_id").agg(F.collect_set("at").alias("places"))
    quoting = crawl_texts.join(by_shuffle(places), "text_id").select("text_id", "crawl_date", "places", words).select("text_id", "crawl_date", "places", own_runs.alias("runs"))
    return quoting.select("text_id", "crawl_date", F.explode(F.transform("places", lambda at: F.get("runs", at))).alias("run"))


def benchmark_drift(exam_items: DataFrame, crawl_texts: DataFrame, window: int = 8) -> DataFrame:
    """Per benchmark item and crawl: its words that stand in the corpus so far, as parts of ``window`` successive words.

    Texts and items are matched by their runs of words, first by hashes and then by the words themselves. An item with fewer
    words is one run, so texts are also cut into runs of the lengths that such items have.
    """
    items = exam_items.select("item_id", _words("text").alias("words"))
    width = F.least(F.size("words"), F.lit(window))
    runs = items.where(F.size("words") > 0).select("item_id", width.alias("width"), F.posexplode(_runs("words", width)).alias("at", "run"))
    widths = [w.width for w in runs.select("width").distinct().collect()]  # at most ``window`` numbers
    found = stored(_shared_runs(crawl_texts, runs, widths), "shared_runs")

    first_seen = found.groupBy("run").agg(F.min("crawl_date").alias("crawl_date")).join(runs, "run")
    leaked = first_seen.select("item_id", "crawl_date", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("width") - 1)).alias("word"))
    added = leaked.groupBy("item_id", "word").agg(F.min("crawl_date").alias("crawl_date")).groupBy("item_id", "crawl_date").agg(F.count(F.lit(1)).alias("added_words"))
    quoting = found.join(runs.select("run", "item_id"), "run").select("item_id", "crawl_date", "text_id").distinct().groupBy("item_id", "crawl_date").agg(F.count(F.lit(1)).alias("new_texts"))

    crawls = crawl_texts.agg(F.array_sort(F.collect_set("crawl_date"))).scalar()
    grid = items.select("item_id", F.size("words").cast("bigint").alias("words"), F.explode(crawls).alias("crawl_date"))
    keys = ["item_id", "crawl_date"]
    each = grid.join(added, keys, "left").join(quoting, keys, "left").na.fill(0, ["added_words", "new_texts"])
    so_far = Window.partitionBy("item_id").orderBy("crawl_date")
    total = each.withColumns({"leaked_words": F.sum("added_words").over(so_far), "texts": F.sum("new_texts").over(so_far)})
    share = r(F.when(F.col("words") > 0, F.col("leaked_words").cast("decimal(20,0)") * 100 / F.col("words")), 1)
    return total.select(*keys, "words", "leaked_words", share.alias("leaked_pct"), "added_words", "texts")
