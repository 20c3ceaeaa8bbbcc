"""Jobs that load documents with nested objects, arrays and long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    from_json,
    json_object_keys,
    lit,
    pmod,
    size,
)

from docsink.functions.columns import floor_div
from docsink.jobs.data import (
    PURCHASE_COLUMNS,
    PURCHASE_ORDER,
    RUN_TIME,
    empty_store,
    read_table,
    with_row_key,
)
from docsink.operators.nesting import nest_children, nest_latest, nest_parent
from docsink.operators.ordering import RowOrder
from docsink.plans.load import load
from docsink.plans.options import LoadOptions

_LATEST_PURCHASES = 10
_TEXTS_PER_SHARD = 500


def nested_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one document per order, nesting its customer and line items, and return the index."""
    orders = read_table(spark, data_dir, "orders")
    customers = read_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment"
    )
    line_items = read_table(spark, data_dir, "lineitem").select(
        col("l_orderkey").alias("o_orderkey"), "l_linenumber", "l_partkey", "l_quantity"
    )
    with_customer = nest_parent(
        orders, customers, "o_custkey", "customer", ["o_orderkey"]
    )
    nested = nest_children(with_customer, line_items, "o_orderkey", "lines")
    columns = ["o_orderkey", "o_orderdate", "o_totalprice", "customer", "lines"]
    store = empty_store(spark)
    load(
        nested,
        store,
        LoadOptions("orders", id="o_orderkey", columns=columns, unique_ids=True),
    )
    n_lines = size(from_json("doc", "lines ARRAY<STRUCT<l_linenumber: INT>>")["lines"])
    return store.read("orders").select("doc_id", n_lines.alias("n_lines"), "doc")


def enriched_purchase_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all purchases, enriched with the account holder's name, tier and city where known."""
    purchases = read_table(spark, data_dir, "purchases")
    holders = read_table(spark, data_dir, "accounts").select(
        "account", "display_name", "tier", "address.city"
    )
    enriched = nest_parent(
        purchases, holders, "account", "holder", PURCHASE_ORDER.columns
    )
    columns = [*PURCHASE_COLUMNS, "holder"]
    options = LoadOptions("purchases", id="row_key", columns=columns, unique_ids=True)
    store = empty_store(spark)
    load(with_row_key(enriched), store, options, PURCHASE_ORDER)
    has_holder = array_contains(json_object_keys("doc"), "holder")
    return store.read("purchases").select(
        "doc_id", has_holder.alias("has_holder"), "doc"
    )


def account_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one document per account with its purchase count and ten latest purchases."""
    purchases = read_table(spark, data_dir, "purchases").where(
        col("account").isNotNull()
    )
    purchase_counts = purchases.groupBy("account").agg(count("*").alias("n_purchases"))
    accounts = read_table(spark, data_dir, "accounts").select("account", "display_name")
    summaries = nest_latest(
        accounts.join(purchase_counts, "account", "left").fillna(0, "n_purchases"),
        purchases,
        key="account",
        name="latest",
        columns=["id", "event_time", "score"],
        order_by=["event_time", *PURCHASE_ORDER.columns],
        how_many=_LATEST_PURCHASES,
    )
    options = LoadOptions("profiles", "replace", id="account", unique_ids=True)
    store = empty_store(spark)
    load(summaries, store, options, run_time=RUN_TIME)
    return store.read("profiles").select("doc_id", "doc")


def long_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load full texts and labels with a 256 KiB bulk size and return each document's batch."""
    labels = read_table(spark, data_dir, "labels")
    texts = read_table(spark, data_dir, "documents").join(labels, "doc_id", "left")
    sharded = texts.withColumns(
        {
            "shard": floor_div(col("doc_id"), _TEXTS_PER_SHARD),
            "place": pmod("doc_id", lit(_TEXTS_PER_SHARD)),
        }
    )
    options = LoadOptions(
        "texts",
        id="doc_id",
        columns=["doc_id", "text", "lang", "source", "quality", "toxic"],
        fill_null_for_empty_column=True,
        bulk_size=262_144,
        unique_ids=True,
    )
    order = RowOrder("shard", "place", longest=_TEXTS_PER_SHARD)
    report = load(sharded, empty_store(spark), options, order, per_task=True)
    return report.receipts.select(
        col("doc_id").cast("long"), "shard", "batch_no", "doc"
    )


def vector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load float vectors and parse them back to show that the round trip is lossless."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    store = empty_store(spark)
    load(vectors, store, LoadOptions("vectors", id="vec_id", unique_ids=True))
    parsed = from_json("doc", "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    return (
        store.read("vectors")
        .select(parsed.alias("vector"), "doc")
        .select("vector.*", "doc")
    )
