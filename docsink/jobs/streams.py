"""Jobs that read the tables as streams, process all available data, and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from docsink.jobs.data import (
    JSON_PURCHASE_FIELDS,
    PURCHASE_COLUMNS,
    PURCHASE_ORDER,
    empty_store,
    stream_table,
)
from docsink.plans.options import LoadOptions
from docsink.storage import scratch_folder
from docsink.streaming import monitors
from docsink.streaming.increments import StoredAggregate
from docsink.streaming.loads import (
    RequestOutbox,
    get_quarantine_table,
    stream_into_index,
    stream_json_lines,
)


def stream_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases into an index, keeping each id's latest event regardless of arrival time."""
    store = empty_store(spark)
    stream_into_index(
        stream_table(spark, data_dir, "purchases"),
        store,
        LoadOptions("ledger", id="id", columns=PURCHASE_COLUMNS),
        PURCHASE_ORDER,
        checkpoint=f"{store.root}/checkpoint",
        version=unix_micros("event_time"),
    ).awaitTermination()
    row_no = col("origin.position").alias("row_no")
    return store.read("ledger").select("doc_id", "origin.task_id", row_no, "doc")


def stream_jsonl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index or quarantine each JSON line exactly once, and return the rows of both outputs."""
    store = empty_store(spark)
    quarantine = get_quarantine_table(spark, f"{store.root}/quarantine")
    stream_json_lines(
        stream_table(spark, data_dir, "json_lines"),
        JSON_PURCHASE_FIELDS,
        store,
        LoadOptions("feed", fill_null_for_empty_column=True),
        quarantine,
        checkpoint=f"{store.root}/checkpoint",
    ).awaitTermination()
    rejected = quarantine.read().select(
        "file_path", "line_no", "reject_reason", col("raw_line").alias("payload")
    )
    loaded = store.read("feed").select(
        "origin.file_path",
        col("origin.position").alias("line_no"),
        col("doc").alias("payload"),
    )
    return rejected.unionByName(loaded, allowMissingColumns=True)


def stream_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch streamed purchases into an outbox of bulk requests and return each row's request."""
    outbox = RequestOutbox(
        stream_table(spark, data_dir, "purchases"),
        LoadOptions("ledger", id="id", columns=PURCHASE_COLUMNS),
        PURCHASE_ORDER,
        scratch_folder(spark, "outbox"),
    )
    outbox.start().awaitTermination()
    return outbox.packed_rows()


def stream_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of inserted documents for each load."""
    reports = stream_table(spark, data_dir, "task_reports")
    return _catch_up_and_read(
        monitors.running_totals(reports, scratch_folder(spark, "run-totals"))
    )


def stream_node_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, throttling, errors and timeouts per node and hour."""
    attempts = stream_table(spark, data_dir, "bulk_attempts")
    return _catch_up_and_read(
        monitors.node_health(attempts, scratch_folder(spark, "node-health"))
    )


def stream_unacknowledged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that were not acknowledged within a minute."""
    requests = stream_table(spark, data_dir, "bulk_requests")
    attempts = stream_table(spark, data_dir, "bulk_attempts")
    acks = monitors.acknowledgements(
        requests, attempts, scratch_folder(spark, "acknowledgements")
    )
    return monitors.unacknowledged(_catch_up_and_read(acks))


def _catch_up_and_read(aggregate: StoredAggregate) -> DataFrame:
    aggregate.start().awaitTermination()
    return aggregate.read()
