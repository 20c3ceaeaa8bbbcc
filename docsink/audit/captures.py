"""Parse captured bulk request bodies and replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    split,
)

from docsink.functions import json_text
from docsink.functions.columns import evaluate_once, is_success
from docsink.functions.json_text import member, object_schema
from docsink.operators.merge import latest_per_key
from docsink.sinks.client import THROTTLED

_ENTRY = r"\G[^\n]*+\n[^\n]*+\n"
_ACTION = object_schema({"index": object_schema(["_id"])})
_REPLY = object_schema({"items": "ARRAY<STRING>"})
_ITEM = object_schema({"index": object_schema(["_id", "status", "error"])})


def entries() -> Column:
    """Extract complete action/document line pairs from ``body``, ignoring a truncated last pair."""
    return regexp_extract_all("body", lit(_ENTRY), 0)


def split_requests(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per document.

    Replaces ``body`` with ``pos``, ``index_name``, ``doc_id`` and ``doc``.
    """
    exploded = _with_index_name(requests).select(
        "*", posexplode(entries()).alias("pos", "entry")
    )
    return with_action_id(_with_lines(exploded.drop("body")))


def with_action_id(documents: DataFrame) -> DataFrame:
    """Replace ``action_line`` with ``doc_id``, parsed from its string or integer id if present."""
    parsed = json_text.with_object(documents, "_action", col("action_line"), _ACTION)
    doc_id = json_text.as_text(member(member(col("_action"), "index"), "_id"))
    return parsed.withColumn("doc_id", doc_id).drop("_action", "action_line")


def final_replies(attempts: DataFrame) -> DataFrame:
    """Return ``request_id``, ``sent_at`` and ``items`` from each request's latest attempt.

    Requests are omitted if that attempt failed or its reply has no parseable ``items``.
    """
    projected = attempts.select(
        "request_id", "attempt_no", "sent_at", "http_status", "reply"
    )
    latest = latest_per_key(projected, ["request_id"], ["attempt_no"]).where(
        is_success("http_status")
    )
    return (
        json_text.with_object(latest, "_reply", col("reply"), _REPLY)
        .select("request_id", "sent_at", member(col("_reply"), "items").alias("items"))
        .where(col("items").isNotNull())
    )


def reply_items(replies: DataFrame) -> DataFrame:
    """Explode reply items into rows with ``pos``, ``item_id``, ``item_status``, ``error_type``."""
    exploded = replies.select("*", posexplode("items").alias("pos", "item"))
    return _with_item_fields(exploded.drop("items"))


def join_documents_with_replies(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Match each document's ``action_line`` and ``doc`` to its item in the request's final reply.

    Requests and replies are joined before exploding, to avoid shuffling individual documents.
    """
    pairs = arrays_zip(entries().alias("entry"), col("items").alias("item"))
    request_cols = ["request_id", "index_name", "created_at", "sent_at"]
    paired = (
        _with_index_name(requests)
        .join(final_replies(attempts), "request_id")
        .select(*request_cols, posexplode(pairs).alias("pos", "pair"))
        .select(*request_cols, "pos", "pair.*")
        .where(col("entry").isNotNull() & col("item").isNotNull())
    )
    return _with_lines(_with_item_fields(paired))


def is_rejected(item_status: Column) -> Column:
    """Check whether an item status is a permanent rejection: any error other than throttling."""
    return (item_status >= 400) & (item_status != THROTTLED)


def _with_index_name(requests: DataFrame) -> DataFrame:
    return requests.withColumn("index_name", regexp_substr("url_path", lit("[^/]+")))


def _with_lines(documents: DataFrame) -> DataFrame:
    lines = split("entry", "\n")
    return documents.withColumns({"action_line": lines[0], "doc": lines[1]}).drop(
        "entry"
    )


def _with_item_fields(items: DataFrame) -> DataFrame:
    parsed = evaluate_once(items, "_item", json_text.as_object(col("item"), _ITEM))
    result = member(col("_item"), "index")
    error = json_text.as_object(member(result, "error"), object_schema(["type"]))
    return parsed.withColumns(
        {
            "item_id": json_text.as_string(member(result, "_id")),
            "item_status": json_text.as_long(member(result, "status")).try_cast("int"),
            "error_type": json_text.as_text(member(error, "type")),
        }
    ).drop("_item", "item")
