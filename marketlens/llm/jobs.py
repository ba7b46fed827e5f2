"""Ready-made runs of the text operators over the tables in a folder.

Each function takes the session and the folder with the tables, applies one operator to all rows of
its table, and returns the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, chat, decontamination, hard_negatives, html_text, language, near_copies, packing, quality, secret_scan, simhash, tokens, url_filter, vectors, whitening
from marketlens.session import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined(parts: Column) -> Column:
    return F.array_join(parts, ",")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 8,192 tokens, with copies and one source's texts kept apart."""
    return packed(_table(spark, data_dir, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    """Documents packed by their token lengths; near copies, and texts equal but for case and white space, are kept apart."""
    plain = F.lower("text")
    for space in " \n\t\r":
        plain = F.replace(plain, F.lit(space))
    measured = tokens.token_lengths(documents.select("doc_id", "source", "text", F.xxhash64(plain).alias("cluster")))
    keyed = near_copies.with_copy_keys(measured).select("doc_id", "source", "cluster", "n_tokens", "copy_keys")
    return packing.pack_documents(keyed, near="copy_keys")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, with thresholds certified on the labelled documents of its language."""
    documents = _table(spark, data_dir, "documents")
    stratum = F.coalesce("lang", F.lit("none")).alias("stratum")
    measured = stored(quality.measure_texts(documents.select("doc_id", "text", stratum, F.xxhash64("text").alias("copy_of"))).drop("text"), "quality")
    labels = _table(spark, data_dir, "labels").where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    thresholds = quality.certify_thresholds(measured.where("NOT base_failed").join(labels, "doc_id"))
    return quality.judge_quality(measured, thresholds).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation in the chat format."""
    return chat.format_conversations(_table(spark, data_dir, "conversations"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    prototypes = language.learn_prototypes(documents.where(~held_out))
    found = language.identify_language(documents.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the patterned kinds, their digest, and all spans."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(documents, secret_scan.learn_log_odds(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return _joined(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    counted = tokens.token_counts(_table(spark, data_dir, "documents").select("doc_id", "text"), limit=4096)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and the longest match."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(documents, _table(spark, data_dir, "benchmark"))
    return decontamination.summarise_matches(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(_joined(F.col("items")), 256).alias("items_sha256"), "contaminated", "longest_match")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def bpe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and digests of their ids and of the text they decode to."""
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return bpe.decode_tokens(encoded).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, by inner products of components in steps of 1/256."""
    whole = vectors.with_whole_vectors(embeddings.select("vec_id", "label", "embedding").where("label IS NOT NULL"))
    scaled = whole.select("vec_id", "label", vectors.scaled("embedding", 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(scaled, is_anchor=F.col("vec_id") % 100 == 0)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole embedding's first 16 principal components with unit variance, one row for each."""
    whole = vectors.with_whole_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    found = whitening.whiten(whole.select("vec_id", vectors.scaled("embedding", 64, 1_000_000).alias("vector")))
    each = F.arrays_zip("whitened", "explained")
    return found.select("vec_id", "n", F.col("deviation").cast("bigint"), F.posexplode(each).alias("at", "each"), "identity_error").select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "each.whitened", "each.explained", "identity_error")
