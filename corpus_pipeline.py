"""Corpus preprocessing pipeline: filter, deduplicate, resample and tokenize raw documents.

    spark-submit corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage takes a Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size, struct

from docsink import llm
from docsink.jobs.data import read_table
from docsink.llm.jobs import SOURCE_WEIGHTS
from docsink.llm.language import UNDETERMINED
from docsink.llm.mixing import assign_cyclic_weights
from docsink.llm.text import or_empty, word_count
from docsink.session import build_session
from docsink.storage import ScratchTables, materialize

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and the rules learned from ``labels``.

    Rows with null or empty text are dropped. Duplicate rows get the same result.
    """
    rules = llm.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        llm.with_quality(_select_with_original_row(docs, "text"), rules)
        .where("kept")
        .select("original.*")
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents unambiguously identified as one of the languages in the ``lang`` column.

    Texts that are ambiguous (including ties), null or contain no letters are dropped. If ``lang``
    is null throughout the corpus, all rows are dropped. An individual document's ``lang`` may be
    null and is never modified.
    """
    _set_default_arrow_batch_size(spark)
    predictions = llm.with_language(
        _select_with_original_row(docs, "text"), llm.fit_languages(docs)
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    return predictions.where(is_confident).select("original.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ``doc_id`` per group.

    Null and blank texts count as duplicates of each other. Rows with a null ``doc_id`` are dropped.
    """
    return llm.drop_near_duplicates(docs)


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to three times so word counts per source follow the source weights.

    A null source sorts last, and null text counts as zero words. Copies keep their ``doc_id``.
    """
    sized = _select_with_original_row(
        docs, "doc_id", "source", word_count("text").alias("size")
    )
    mixed = llm.mix_sources(sized, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return llm.repeat_copies(mixed).select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as token ids, including duplicate rows.

    Returns ``doc_id``, ``lang``, ``source``, ``ids`` and ``n_tokens``, plus a round-trip check:
    ``decoded_sha256`` is the hash of the decoded text, and ``lossless`` is true if it matches the
    hash of the input text. Null or empty text produces no ids.
    """
    _set_default_arrow_batch_size(spark)
    vocabulary = llm.read_vocabulary()
    metadata_cols = ["doc_id", "lang", "source"]
    hashed = docs.select(
        *metadata_cols, "text", sha2(or_empty("text"), 256).alias("expected")
    )
    # Materialize so that no task needs two Python workers, one to reassemble and one to decode.
    tokens = materialize(
        llm.encode(hashed, vocabulary, keep=[*metadata_cols, "expected"]), "tokens"
    )
    decoded = llm.decode(tokens.withColumn("tokens", col("ids")), vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).select(
        *metadata_cols,
        col("tokens").alias("ids"),
        size("tokens").cast("long").alias("n_tokens"),
        "decoded_sha256",
        (col("decoded_sha256") == col("expected")).alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", resample_by_source_weight),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory.

    Every stage accepts empty input. All stages except the last preserve their input columns,
    regardless of the column names.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (last_name, last_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for stage_index, (name, stage) in enumerate(selection_stages):
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir), name)
            if stage_index:
                scratch.drop(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB unless the session already configures a size.

    Executors retain off-heap buffers for their largest batches. The setting is not restored,
    because stages are lazy and only execute when the caller writes their output.
    """
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "1m"))


def _select_with_original_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus the full row, nested in a struct so operators cannot overwrite it."""
    return docs.select(struct("*").alias("original"), *columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
