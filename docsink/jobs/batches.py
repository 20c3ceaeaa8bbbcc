"""Jobs that split purchases into batches, bulk requests and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from docsink.jobs.data import (
    PURCHASE_ORDER,
    purchase_documents,
    purchase_sizes,
    read_table,
)
from docsink.operators.batching import (
    assign_batches,
    assign_batches_by_count,
    measure_batches,
    to_requests,
)
from docsink.operators.cutting import DEFAULT_BULK_ACTIONS, Caps
from docsink.operators.sharding import shard_by_bytes, shard_by_id
from docsink.operators.totals import load_total, task_report
from docsink.sinks.export import export_requests
from docsink.storage import scratch_folder, store_table

_SENDERS = 64


def count_capped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each task into batches of up to 1000 rows and return their counts and row ranges."""
    purchases = read_table(spark, data_dir, "purchases").select(*PURCHASE_ORDER.columns)
    return (
        assign_batches_by_count(purchases, DEFAULT_BULK_ACTIONS, PURCHASE_ORDER)
        .groupBy("task_id", "batch_no")
        .agg(
            count("*").alias("n_docs"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )


def byte_capped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase a batch and position, flushing batches at 100 rows or 18000 bytes."""
    sizes = purchase_sizes(read_table(spark, data_dir, "purchases"))
    return assign_batches(
        sizes, Caps(bulk_actions=100, bulk_size=18_000), PURCHASE_ORDER
    )


def bulk_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bulk requests that load the purchases, keyed by account, into a version 7 server."""
    documents = purchase_documents(
        read_table(spark, data_dir, "purchases"), id="account"
    )
    requests = to_requests(
        documents, "last_purchase", "purchase", 7, order=PURCHASE_ORDER
    )
    return requests.select(
        "task_id", "batch_no", "url_path", "n_docs", "doc_bytes", "body"
    )


def bulk_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the purchases as ready-to-post bulk request files and return the manifest."""
    documents = purchase_documents(read_table(spark, data_dir, "purchases"), id="id")
    requests = to_requests(documents, "ledger", order=PURCHASE_ORDER)
    return export_requests(requests, scratch_folder(spark, "export"), "task_id").drop(
        "file"
    )


def task_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-task counts under the default batch limits, along with the load total."""
    sizes = purchase_sizes(read_table(spark, data_dir, "purchases"))
    batch_stats = measure_batches(sizes, order=PURCHASE_ORDER)
    report = store_table(task_report(batch_stats, "task_id"), "task-report")
    return report.withColumn("load_total", load_total(report).scalar())


def id_sharded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase a shard and batch, preserving write order for each ID."""
    purchases = read_table(spark, data_dir, "purchases").select(
        "task_id", "row_no", "id"
    )
    sharded = shard_by_id(purchases, "id", PURCHASE_ORDER, _SENDERS, bulk_actions=100)
    return sharded.select(*purchases.columns, "shard", "batch_no", "pos")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign purchases to shards in contiguous ranges of roughly equal byte size."""
    sizes = purchase_sizes(read_table(spark, data_dir, "purchases"))
    return shard_by_bytes(sizes, PURCHASE_ORDER, _SENDERS)
