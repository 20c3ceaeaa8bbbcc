"""Predefined jobs that each apply one operator to a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from docsink import llm
from docsink.jobs.data import read_table
from docsink.llm.mixing import assign_cyclic_weights
from docsink.llm.text import word_count
from docsink.storage import materialize

# Weights assigned round-robin to the sources, ordered by name.
SOURCE_WEIGHTS = (1, 2, 3)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    vocabulary = llm.read_vocabulary()
    tokens = llm.encode(read_table(spark, data_dir, "documents"), vocabulary)
    ids_text = concat_ws(" ", col("ids").cast("array<string>"))
    tokens_with_stats = tokens.withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_text, 256)}
    )
    decoded = llm.decode(tokens_with_stats, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it as ChatML."""
    return llm.format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, of=5)
    model = llm.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = llm.with_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under an n-gram model trained on the whole corpus."""
    return llm.backoff_scores(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    predictions = llm.with_language(docs, llm.fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = llm.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter decision and any learned rule that rejects it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = llm.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return llm.with_quality(docs, rules).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mixed = llm.mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return llm.scan_licenses(read_table(spark, data_dir, "documents"))


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` (as a string) modulo ``of`` equals ``fold``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
