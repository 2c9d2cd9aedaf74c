"""The text operators with production settings, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    line_dedup,
    mixing,
    packing,
    passage_dedup,
    quality_classifier,
    quality_rules,
    simhash,
    source_audit,
    target_resampling,
    token_files,
    url_filter,
    vector_search,
)
from .common import read_table, stored
from .tokens import tokenizer_json

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    mixed = mixing.mix(mixing.document_sizes(read_table(spark, tables_dir, "documents")), weights=(1, 2, 3))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish_time")


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of what is left, with lines of ten documents or more removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every page's url; a page's outcome is the quality label under its id."""
    labels = read_table(spark, tables_dir, "labels")
    outcomes = labels.select(F.col("doc_id").alias("id"), (1 - F.col("quality")).alias("bad"))
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    base = quality_rules.fails_policy("base")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~quality_rules.fails_policy("v2")).alias("kept"), "failed_rules",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0)
    return packing.pack(stored(pieces, "token-pieces")).withColumnRenamed("id", "doc_id")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from token files."""
    found = token_files.token_file_round_trip(read_table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=2)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document under the quality classifier, and whether it is kept."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return quality_classifier.classify(read_table(spark, tables_dir, "documents"), labels).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, exactly."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's wording is from the others of its language, and the terms that set it apart."""
    return source_audit.divergence(read_table(spark, tables_dir, "documents"), min_docs=3, top_terms=200)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words before and removed, and a digest of what is left, without passages of 13 words from earlier documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    done = passage_dedup.drop_repeated_passages(docs, window=13)
    return done.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the ``benchmark`` table's."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    drawn = target_resampling.resample(docs, target, percent=10, longest_run=1, buckets=10_000, min_words=20, seed=2024)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
