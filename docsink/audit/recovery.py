"""Recover rejected documents, unsent documents or entire indices from captured requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from docsink.audit.captures import (
    join_documents_with_replies,
    is_rejected,
    split_requests,
    with_action_id,
)
from docsink.audit.outcomes import classify_requests
from docsink.functions.columns import is_success
from docsink.operators.merge import get_latest_writes, latest_per_key
from docsink.storage import materialize


def find_rejected_documents(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return documents rejected at the item level in replies with a successful HTTP status."""
    rejected = join_documents_with_replies(requests, attempts).where(
        is_rejected(col("item_status"))
    )
    return with_action_id(rejected).select(
        "request_id", "pos", "index_name", "doc_id", "item_status", "error_type", "doc"
    )


def find_outstanding_documents(
    requests: DataFrame, attempts: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the documents to send on restart, from requests that are unsent or pending a retry.

    To avoid overwriting newer data, only the latest outstanding write per id is kept, and only if
    the target has not accepted that id from a request created later.
    """
    write_order = ["created_at", "request_id", "pos"]
    key_cols = ["index_name", "doc_id"]
    outcomes = classify_requests(requests, attempts, runs)
    outstanding_requests = outcomes.where(col("outcome").isin("unsent", "pending"))
    documents = split_requests(
        requests.join(outstanding_requests, "request_id", "left_semi")
    )
    docs_with_index = documents.where(col("index_name").isNotNull()).select(
        *key_cols, *write_order, "doc"
    )
    outstanding = materialize(
        get_latest_writes(docs_with_index, write_order, ["index_name"]), "outstanding"
    )
    accepted = (
        join_documents_with_replies(requests, attempts)
        .where(is_success("item_status"))
        .groupBy("index_name", col("item_id").alias("doc_id"))
        .agg(F.max(struct(*write_order)).alias("accepted"))
    )
    has_id = col("doc_id").isNotNull()
    is_newer = col("accepted").isNull() | (struct(*write_order) > col("accepted"))
    newer_writes = (
        outstanding.where(has_id).join(accepted, key_cols, "left").where(is_newer)
    )
    output_cols = ["request_id", "pos", *key_cols, "doc"]
    return newer_writes.select(*output_cols).union(
        outstanding.where(~has_id).select(*output_cols)
    )


def replay(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reconstruct index contents from accepted writes, with an ``n_writes`` count per id.

    Assumes the indices started empty. Ids are read from the replies, so ids auto-generated by the
    target are also recovered.
    """
    write_order = ["sent_at", "request_id", "pos"]
    accepted = (
        join_documents_with_replies(requests, attempts)
        .where(is_success("item_status") & col("item_id").isNotNull())
        .select("index_name", col("item_id").alias("doc_id"), "doc", *write_order)
    )
    n_writes = count("*").alias("n_writes")
    latest = latest_per_key(accepted, ["index_name", "doc_id"], write_order, n_writes)
    return latest.select("index_name", "doc_id", "doc", "n_writes")
