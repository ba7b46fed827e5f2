"""Verdicts on page addresses: host and path rules, then a blocklist held in a cascade of Bloom filters.

A Bloom filter never misses a listed host but also takes some others for listed. The next filter
holds just those others, the one after it the listed hosts that this filter takes for such, and so on
until no mistake is left among all hosts of the corpus. Every host then gets its exact answer from a few
bits that travel with the plan, and the pages are read once without being joined or shuffled.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored

#: Verdict, host and path of each rule. A rule covers the host's subdomains and all longer paths.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words that list a host when they stand in its name between dots and hyphens.
LISTED_WORDS = ("adult", "casino", "escort", "gambling", "payday", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx")

LEAST_HASHES = 4
#: Bits that one filter may have (64 MB); for a longer list, hosts are dealt into slices with a cascade each.
MOST_BITS = 1 << 29

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    return df.withColumns({
        "host": F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")),
    })


def matching_rule(rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path`` as (``rule``, ``verdict``), or null; of equals, the first."""
    chosen = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        chosen = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _places(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(hashes)]


def _filter_words(keys: DataFrame, level: int, hashes: int, bits: int) -> Column:
    """One Bloom filter over ``keys`` as an array of 64-bit words."""
    places = keys.select(F.explode(F.array(*_places(F.col("key"), level, hashes, bits))).alias("place"))
    one = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bit"))
    words = places.select(F.floor(F.col("place") / 64).alias("word"), one.alias("bit")).unionByName(empty)
    whole = words.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return whole.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"])).scalar()


def filter_size(within: int, others: int) -> tuple[int, int]:
    """Hashes and bits of a filter over ``within`` keys that takes about as many of the ``others`` for its own."""
    hashes = max(LEAST_HASHES, ceil(log2(1 + others / within)))
    return hashes, 64 * ceil(1.45 * hashes * within / 64)


def build_cascade(keys: DataFrame) -> list[tuple[Column, int, int]]:
    """The filters (words, hashes, bits) that tell the listed ones of ``keys`` from the rest.

    ``keys`` has every ``key`` of the corpus once, with ``listed``. No filters mean that nothing is listed.
    """
    levels: list[tuple[Column, int, int]] = []
    left = keys
    while True:
        inside = F.col("listed") == F.lit(len(levels) % 2 == 0)
        within, others = left.agg(F.count_if(inside), F.count_if(~inside)).first()
        if not within:
            return levels
        hashes, bits = filter_size(within, others)
        level = (_filter_words(left.where(inside), len(levels), hashes, bits), hashes, bits)
        left = stored(left.where(inside | _holds(F.col("key"), len(levels), level)), "url-filter")
        levels.append(level)


def _holds(key: Column, number: int, level: tuple[Column, int, int]) -> Column:
    words, hashes, bits = level
    held = F.lit(True)
    for place in _places(key, number, hashes, bits):
        word = F.get(words, F.floor(place / 64).cast("int"))
        held = held & (F.call_function("getbit", word, (place % 64).cast("int")) == 1)
    return held


def is_listed(key: Column, levels: list[tuple[Column, int, int]]) -> Column:
    """Whether a key of the corpus is listed: the first filter without it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        answer = F.when(~_holds(key, number, levels[number]), F.lit(number % 2 == 1)).otherwise(answer)
    return answer


def named_for(words: tuple[str, ...] = LISTED_WORDS) -> Column:
    """Whether a host (``key``) has one of the words in its name."""
    return F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, words)))


def judge_urls(df: DataFrame, listed: DataFrame | None = None, url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides. Without one, hosts on the blocklist are blocked. ``listed`` has them in a column
    ``host``, in lower case; null and repeated ones there don't matter, and subdomains are hosts of their own. Without a
    list, ``LISTED_WORDS`` decide. Addresses without a host are allowed. Every row is judged, repeated
    ones alike, and columns of ``df`` with the names of the new ones are replaced.
    """
    parsed = with_host_and_path(df, url)
    keys = parsed.select(F.col("host").alias("key")).distinct()
    if listed is None:
        keys = keys.withColumn("listed", named_for())
    else:
        on_list = listed.select(F.col("host").alias("key"), F.lit(True).alias("listed")).where("key != ''").distinct()
        keys = keys.join(on_list, "key", "left").na.fill(False, ["listed"])
    keys = stored(keys, "url-keys")
    within, others = keys.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    slices = ceil(filter_size(within, others)[1] / MOST_BITS) if within else 1

    def judged(number: int) -> DataFrame:
        def own(rows: DataFrame, key: str) -> DataFrame:
            return rows if slices == 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(slices)) == number)

        return own(parsed, "host").withColumn("_listed", is_listed(F.col("host"), build_cascade(own(keys, "key"))))

    parsed = reduce(DataFrame.unionByName, map(judged, range(slices)))
    own = F.when(F.col("_listed"), "block").otherwise("allow")
    ruled = parsed.withColumn("_rule", matching_rule())
    return ruled.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", own)}).drop("_rule", "_listed")
