"""The operators applied to whole tables, with results small enough to compare: counts and digests.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourscope.llm import (
    alignment, decontaminate, jaccard, lines, nearest, packing, phrases, quality, repeats, secret_scan, tokens, warc,
    windows,
)
from hourscope.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    return tokens.count_tokens(documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines go because other documents repeat them, and a digest of the rest."""
    kept = lines.drop_repeated_lines(documents(spark, data_dir), report=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that stand in benchmark passages of ten words, and a digest of the items hit."""
    found = decontaminate.contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive holds it: payload size and digest, and the page whose payload it repeats."""
    index = warc.archive_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that go because a passage of 35 words repeats, and a digest of the rest."""
    kept = repeats.drop_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return jaccard.similar_groups(documents(spark, data_dir), shingle=4, percent=85)


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of low quality or toxic, and whether training keeps it."""
    return quality.rate_documents(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "network")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def ordered_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training windows of 2048 tokens that keep the documents' order."""
    return windows.pack_in_order(documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers overlap, and a digest of the groups they form."""
    return alignment.align_tokens(documents(spark, data_dir)).withColumnRenamed("groups", "groups_sha256")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language, with the counts that their score rests on."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
