"""Jobs that preview the documents and bulk action lines that a load would send."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from docsink.functions import json_text
from docsink.functions.columns import evaluate_once, utf8_length
from docsink.jobs.data import PURCHASE_COLUMNS, purchase_documents, read_table
from docsink.operators.documents import (
    encode_document,
    encode_doc_id,
    to_documents,
    with_action,
)

_ZONES = ("Asia/Tokyo", "America/New_York", "+05:30")
_ID_CANDIDATES = ("id", "event_time", "comment_text")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each purchase with the default options and return the document and its byte size."""
    documents = purchase_documents(read_table(spark, data_dir, "purchases"))
    return documents.select(
        "task_id", "row_no", "doc", utf8_length("doc").alias("doc_bytes")
    )


def encode_explicit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each purchase with explicit nulls and report the null count and byte overhead."""
    purchases = read_table(spark, data_dir, "purchases")
    null_flags = {name: col(name).isNull().cast("int") for name in PURCHASE_COLUMNS}
    n_nulls = sum(null_flags.values())
    # Each null adds a member and a comma, but an all-null document has one fewer comma.
    null_bytes = sum(
        is_null * len(f'"{name}":null,') for name, is_null in null_flags.items()
    )
    extra_bytes = null_bytes - (n_nulls == len(PURCHASE_COLUMNS)).cast("long")
    null_metrics = {"n_nulls": n_nulls, "extra_bytes": extra_bytes}
    documents = purchase_documents(
        purchases.withColumns(null_metrics),
        list(null_metrics),
        fill_null_for_empty_column=True,
    )
    return documents.select("task_id", "row_no", "doc", *null_metrics)


def encode_zoned_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each purchase's two timestamps as a document in each of three time zones."""
    purchases = read_table(spark, data_dir, "purchases")
    timestamp_fields = [purchases.schema[name] for name in ("event_time", "purchase")]
    by_zone = {zone: encode_document(timestamp_fields, zone) for zone in _ZONES}
    return purchases.select(
        "task_id", "row_no", _explode_variants(by_zone).alias("time_zone", "doc")
    )


def embed_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed ``attrs`` as nested JSON in each purchase's document and extract its channel.

    The document is null for rows where ``attrs`` contains invalid JSON.
    """
    purchases = read_table(spark, data_dir, "purchases")
    fields = [purchases.schema[name] for name in ("id", "attrs")]
    doc = when(
        col("attrs_kind") != "invalid", encode_document(fields, json_columns=["attrs"])
    )
    classified = evaluate_once(
        purchases, "attrs_kind", json_text.json_kind(col("attrs"))
    )
    doc_with_attrs = when(col("attrs_kind") == "object", col("doc"))
    raw_channel = try_variant_get(
        try_parse_json(doc_with_attrs), "$.attrs.channel", "variant"
    )
    channel = when(schema_of_variant("found") == "STRING", col("found").cast("string"))
    return evaluate_once(
        classified.withColumn("doc", doc), "found", raw_channel
    ).select("task_id", "row_no", "attrs_kind", channel.alias("channel"), "doc")


def encode_rich_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode accounts as documents with struct, array, decimal, date, float and binary fields."""
    accounts = read_table(spark, data_dir, "accounts")
    return to_documents(accounts, keep=["account"]).drop("doc_id")


def bulk_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each purchase's document ID and action line for numeric, timestamp and string keys."""
    purchases = read_table(spark, data_dir, "purchases")
    ids = {name: encode_doc_id(purchases, name) for name in _ID_CANDIDATES}
    keyed = purchases.select(
        "task_id", "row_no", _explode_variants(ids).alias("id_column", "doc_id")
    )
    return with_action(keyed)


def _explode_variants(variants: Mapping[str, Column]) -> Column:
    """Explode into one row per label-value pair, so that all variants share a single scan."""
    return explode(map_from_arrays(lit(list(variants)), array(*variants.values())))
