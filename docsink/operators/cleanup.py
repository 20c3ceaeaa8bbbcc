"""Find duplicate documents and orphaned index generations left by failed or repeated loads."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2, size, when

from docsink.functions.columns import utf8_length
from docsink.operators.skew import find_hot_keys, salted_join
from docsink.plans.names import GENERATION_PATTERN, to_utc


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents per index, keeping the smallest ``doc_id`` and counting ``copies``."""
    return documents.groupBy("index_name", "doc").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )


def find_removed_duplicates(documents: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each duplicate removed by :func:`deduplicate_documents` to the retained document.

    Returns ``index_name``, ``doc_id`` and ``kept_id``.
    """
    content_hash = sha2(concat(sha2("index_name", 256), "doc"), 256).alias("text")
    duplicate_groups = deduplicated.where("copies > 1").select(
        content_hash, col("doc_id").alias("kept_id"), "copies"
    )
    hot_keys = find_hot_keys(duplicate_groups, "text", "copies")
    candidates = documents.select("index_name", "doc_id", content_hash)
    return (
        salted_join(
            candidates, duplicate_groups.drop("copies"), "text", hot_keys, ["doc_id"]
        )
        .where(col("doc_id") != col("kept_id"))
        .select("index_name", "doc_id", "kept_id")
    )


def classify_generations(
    catalog: DataFrame, now: datetime, grace_period: timedelta = timedelta(days=1)
) -> DataFrame:
    """Assign each ``index_name`` a ``status``: 'plain', 'live', 'recent' or 'dropped' (orphaned).

    A generation without an alias only counts as orphaned after ``grace_period``, because its load
    may still be running until then.
    """
    status = (
        when(~col("index_name").rlike(GENERATION_PATTERN), "plain")
        .when(size("aliases") > 0, "live")
        .when(col("created_at") > lit(to_utc(now) - grace_period), "recent")
        .otherwise("dropped")
    )
    return catalog.select("index_name", status.alias("status"))


def with_index_sizes(indices: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``n_docs`` and ``doc_bytes`` for each ``index_name``; both are 0 for an empty index."""
    sizes = documents.groupBy("index_name").agg(
        count("*").alias("n_docs"), F.sum(utf8_length("doc")).alias("doc_bytes")
    )
    return indices.join(sizes, "index_name", "left").fillna(0, ["n_docs", "doc_bytes"])
