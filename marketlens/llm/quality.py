"""Quality rules whose thresholds keep the risk of rejecting good documents within a stated limit.

Each rule rejects a document when one measure of its text reaches a threshold. Thresholds are set for
each stratum (the document's language) from labelled documents, in two halves. The first half, the
holdout, bounds the risk: a threshold that rejects k of n good documents is allowed only if so few would
be rejected with a probability of at most ``MISTRUST`` by chance, had it rejected more than ``RISK`` of
all good documents. That is the exact binomial bound, and it is divided by the number of strata and
rules that are tested. The other half picks, of the allowed thresholds, the one that best parts bad
documents from good ones. Where labels are too few to prove anything, a rule rejects nothing.
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import running_sums

#: Most good documents that all rules together may reject in a stratum, and the chance that they reject more.
RISK = 0.05
MISTRUST = 0.05

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

_SPACE = r"[\x20\x09-\x0D]+"
#: What each rule measures; all are shares, so long and short texts compare.
RULES = ("symbol_share", "shout_share", "duplicate_line_share", "repeated_word_share")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside a window of three words that occurs twice or more in the same text."""
    places = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(WINDOW_WORDS)]))
    placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (w["window"] == F.get(ordered, i - 1)["window"]) | (w["window"] == F.get(ordered, i + 1)["window"]))
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda w: w["at"])), start,
            lambda done, at: F.struct(at.alias("last"), (done["words"] + F.least(F.lit(WINDOW_WORDS), at - done["last"])).alias("words")),
            lambda done: done["words"])

    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(_with(placed, covered))


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the base counts and the measure of each rule.

    A word is a run without ASCII white space. A null text counts like an empty one: no words, and
    all measures 0. Columns of ``df`` with the names of the new ones are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = df.withColumn("_words", F.filter(F.split(whole, _SPACE), lambda w: w != "")).withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.regexp_replace(whole, _SPACE, "")).cast("bigint"),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint"),
        "n_repeat_words": _with(F.col("_words"), repeated_words).cast("bigint"),
        "_shouts": F.regexp_count(whole, F.lit("!")),
        "_lines": F.regexp_count(whole, F.lit("\n")) + 1,
    })
    share = lambda part, of: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(of).cast("double")), F.lit(0.0))
    return counted.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "shout_share": share("_shouts", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    }).drop("_words", "_shouts", "_lines")


def _log_factorial(n: Column) -> Column:
    """Stirling's series from 10 on, where it is exact to 12 digits; the product itself below."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(2 * pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n < 10, F.log(F.factorial(n.cast("int")).cast("double"))).otherwise(series)


def allowed_rejections(strata: DataFrame, risk: float, mistrust: Column) -> DataFrame:
    """``strata`` (with ``n`` good documents each) with ``allowed``: the most of them that a threshold may reject.

    That is the greatest k with P(Binomial(n, risk) <= k) <= mistrust, or -1 if there is none. The sum
    leaves out terms more than 12 standard deviations below the mean, which add less than 1e-30.
    """
    mean, spread = F.col("n") * risk, F.sqrt(F.col("n") * (risk * (1 - risk)))
    lowest = F.greatest(F.lit(0), F.floor(mean - 12 * spread)).cast("bigint")
    k = F.sequence(lowest, F.ceil(mean).cast("bigint"))
    terms = strata.withColumn("mistrust", mistrust).withColumn("k", F.explode(k)).where("k <= n")
    log_term = (_log_factorial(F.col("n")) - _log_factorial(F.col("k")) - _log_factorial(F.col("n") - F.col("k"))
                + F.col("k") * log(risk) + (F.col("n") - F.col("k")) * log(1 - risk))
    from_below = "SUM(EXP(log_term)) OVER (PARTITION BY stratum ORDER BY k)"
    sums = terms.withColumn("log_term", log_term).withColumn("chance", F.expr(from_below))
    return sums.groupBy("stratum").agg(F.coalesce(F.max(F.when(F.col("chance") <= F.col("mistrust"), F.col("k"))), F.lit(-1)).alias("allowed"))


def certify_thresholds(labelled: DataFrame) -> DataFrame:
    """``stratum``, ``rule`` and ``threshold`` for each rule that may reject in a stratum.

    ``labelled`` has ``stratum``, ``good`` (boolean), ``copy_of`` (equal for copies) and the rules'
    measures. Copies count once, as only independent documents prove anything. Ties take the higher threshold.
    """
    once = labelled.groupBy("stratum", "copy_of").agg(F.min("good").alias("good"), *[F.max(r).alias(r) for r in RULES])
    halves = once.withColumn("holdout", F.pmod(F.xxhash64("copy_of"), F.lit(2)) == 0)
    measured = halves.select("stratum", "good", "holdout", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("value")) for r in RULES])).alias("of"))
    tally = measured.select("stratum", "good", "holdout", "of.*").groupBy("stratum", "rule", "value").agg(
        F.count_if(F.col("holdout") & F.col("good")).alias("held"),
        F.count_if(~F.col("holdout") & F.col("good")).alias("good"),
        F.count_if(~F.col("holdout") & ~F.col("good")).alias("bad"))

    sizes = tally.where(F.col("rule") == RULES[0]).groupBy("stratum").agg(F.sum("held").alias("n"), F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    tests = sizes.agg(F.count("*") * len(RULES)).scalar()
    allowed = allowed_rejections(sizes.select("stratum", "n"), RISK / len(RULES), MISTRUST / tests)

    reached = running_sums(tally, ["stratum", "rule"], [F.desc("value")], ["held", "good", "bad"])
    parted = F.col("bad") / F.col("all_bad") - F.col("good") / F.col("all_good")
    rated = reached.join(sizes, "stratum").join(allowed, "stratum").where("held <= allowed AND bad > 0 AND all_good > 0").withColumn("parted", parted)
    best = rated.where("parted > 0").groupBy("stratum", "rule").agg(F.max_by("value", F.struct("parted", "value")).alias("threshold"))
    return best


def judge_quality(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``df`` with ``rejected_by``, the rules whose threshold the document's stratum reaches, and ``kept``.

    ``df`` has the measures, ``base_failed`` and ``stratum``. A stratum without thresholds keeps what
    passes the base. ``thresholds`` has one row for each stratum and rule, and is read as one short list.
    """
    listed = thresholds.agg(F.collect_list(F.struct("stratum", "rule", "threshold"))).scalar()
    value = F.create_map(*[x for r in RULES for x in (F.lit(r), F.col(r))])
    own = F.filter("_thresholds", lambda t: (t["stratum"] == F.col("stratum")) & (F.col("_values")[t["rule"]] >= t["threshold"]))
    judged = df.withColumns({"_thresholds": listed, "_values": value}).withColumn("rejected_by", F.array_sort(F.transform(own, lambda t: t["rule"])))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("_thresholds", "_values")
