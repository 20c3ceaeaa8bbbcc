"""Jobs that validate and clean up the stored indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docsink.jobs.data import (
    PURCHASE_FIELDS,
    PURCHASE_ORDER,
    RUN_TIME,
    read_table,
    restored_store,
    stored_documents,
)
from docsink.operators.cleanup import (
    deduplicate_documents,
    classify_generations,
    find_removed_duplicates,
    with_index_sizes,
)
from docsink.operators.compare import diff_generations, reconcile
from docsink.operators.merge import latest_per_key
from docsink.plans.options import DEFAULT_SNAPSHOT_WAIT_SECS
from docsink.plans.replace import drop_after_snapshots
from docsink.session import collect_control_rows
from docsink.sources.stored import from_documents
from docsink.storage import store_table


def index_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored document into a typed purchase where possible."""
    return from_documents(
        read_table(spark, data_dir, "index_docs"), PURCHASE_FIELDS
    ).drop("doc")


def source_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest purchase row for each id with the ledger index, field by field."""
    keyed = (
        read_table(spark, data_dir, "purchases")
        .drop("attrs")
        .where(col("id").isNotNull())
    )
    latest = latest_per_key(keyed, ["id"], PURCHASE_ORDER.columns)
    source = latest.withColumn("doc_id", col("id").cast("string"))
    return reconcile(
        source, stored_documents(spark, data_dir, "ledger"), PURCHASE_FIELDS
    )


def generation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents added, removed and changed between consecutive generations."""
    catalog = read_table(spark, data_dir, "index_catalog")
    return diff_generations(catalog, read_table(spark, data_dir, "index_docs"))


def duplicate_document_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the indices by content, store the result, and return the removed duplicates."""
    documents = read_table(spark, data_dir, "index_docs")
    deduplicated = store_table(deduplicate_documents(documents), "cleaned-indices")
    return find_removed_duplicates(documents, deduplicated)


def orphan_generation_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop generations that have had no alias for a day and report each index's status and size."""
    store = restored_store(spark, data_dir)
    statuses = classify_generations(store.catalog_table(), RUN_TIME)
    for orphan in collect_control_rows(
        statuses.where(col("status") == "dropped"), "generations"
    ):
        drop_after_snapshots(store, orphan.index_name, DEFAULT_SNAPSHOT_WAIT_SECS)
    return with_index_sizes(statuses, read_table(spark, data_dir, "index_docs"))
