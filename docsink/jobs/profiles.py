"""Profiling jobs that help choose the id column and batch limits before a large load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsink.jobs.data import (
    PURCHASE_ORDER,
    purchase_documents,
    purchase_sizes,
    read_table,
)
from docsink.operators import profiling
from docsink.operators.census import profile_field_types
from docsink.operators.cutting import Caps

_CANDIDATE_CAPS = [
    Caps(bulk_actions, bulk_size)
    for bulk_actions in (100, 1_000, 5_000)
    for bulk_size in (65_536, 5_242_880)
]


def bulk_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how purchases would be batched under six pairs of action and byte limits."""
    sizes = purchase_sizes(read_table(spark, data_dir, "purchases"))
    return profiling.compare_batch_limits(sizes, PURCHASE_ORDER, _CANDIDATE_CAPS)


def largest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 largest purchase documents, which would exceed a byte limit the most."""
    sizes = purchase_sizes(read_table(spark, data_dir, "purchases"), keep=["id"])
    return profiling.get_largest_documents(sizes, PURCHASE_ORDER, 100)


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchase ids and flag those that tasks would race to write."""
    documents = purchase_documents(
        read_table(spark, data_dir, "purchases"), keep=["id"]
    )
    return profiling.find_duplicate_ids(documents, "id", PURCHASE_ORDER)


def field_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types of every field path in the JSON feed and flag type conflicts."""
    return profile_field_types(read_table(spark, data_dir, "json_lines"), "raw_line")


def approx_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of indexed purchases for each of three candidate id columns."""
    purchases = read_table(spark, data_dir, "purchases")
    return profiling.estimate_index_sizes(purchases, ["id", "account", "event_time"])


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: ids and accounts with more than about 0.15% of the purchases."""
    purchases = read_table(spark, data_dir, "purchases")
    return profiling.estimate_hot_ids(purchases, ["id", "account"], share=0.0015)


def approx_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile document size in each index."""
    return profiling.estimate_size_percentiles(
        read_table(spark, data_dir, "index_docs")
    )
