"""The operators applied to whole tables, with their production settings.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``.  Texts are reduced to digests in the results, which keeps
them small; the operators themselves return the texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright.llm import (
    bpe, decontaminate, exact_dedup, line_dedup, pseudonyms, quality, secrets, simhash, source_audit,
    substring_dedup, token_alignment, token_counts, toxicity,
)
from pipewright.llm.common import documents, labels


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    encoded = bpe.encode_documents(documents(spark, tables_dir), bpe.read_rank_file())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and items it shares with ``benchmark``."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.contamination(documents(spark, tables_dir), benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the byte strings that repeat in the corpus."""
    cut = substring_dedup.remove_repeats(documents(spark, tables_dir))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score, from a model fitted to ``labels``."""
    docs = documents(spark, tables_dir)
    return quality.score_quality(docs, quality.train(docs, labels(spark, tables_dir)))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score, from a model fitted to ``labels``."""
    docs = documents(spark, tables_dir)
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels(spark, tables_dir)))


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the places of credentials in it."""
    found = secrets.find_secrets(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secrets.listed("base"), 256).alias("base_sha256"), secrets.listed("spans").alias("spans"),
        F.col("live").alias("n_live"), secrets.judged_spans("spans").alias("verdicts"),
    )


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses under pseudonyms.

    The session setting ``spark.pipewright.pseudonymKey`` holds the secret key.
    Without it each run draws its own, so pseudonyms of different runs cannot be
    linked.
    """
    key = spark.conf.get("spark.pipewright.pseudonymKey", None) or os.urandom(32).hex()
    return pseudonyms.pseudonymise(documents(spark, tables_dir), key)


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.deduplicate_lines(documents(spark, tables_dir).select("doc_id", "text"))


def run_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each."""
    return source_audit.compare_sources(documents(spark, tables_dir))


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counted = token_counts.count_tokens(documents(spark, tables_dir), token_counts.read_vocabulary_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual that is in the corpus."""
    return token_alignment.score_alignments(
        documents(spark, tables_dir), token_counts.read_vocabulary_file(), token_alignment.read_piece_model())
