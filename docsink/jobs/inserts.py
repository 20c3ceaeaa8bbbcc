"""Jobs that insert tables into indices."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    translate,
    when,
)

from docsink.functions.columns import sum_or_zero
from docsink.functions.timestamps import utc_date
from docsink.jobs.data import (
    PURCHASE_COLUMNS,
    PURCHASE_ORDER,
    empty_store,
    explicit_id,
    read_table,
    store_with_index,
)
from docsink.operators.compare import find_changed_documents
from docsink.operators.documents import check_id_column, encode_document, encode_doc_id
from docsink.operators.merge import latest_per_key, upsert
from docsink.operators.ordering import RowOrder
from docsink.plans.load import encode, load, load_documents, load_routed
from docsink.plans.options import LoadOptions
from docsink.session import run_concurrently
from docsink.storage import JsonStateStore

log = logging.getLogger(__name__)

# Maps each warehouse table to its id column. lineitem has no key column of its own.
_WAREHOUSE_IDS = {
    "lineitem": None,
    "orders": "o_orderkey",
    "events": "event_id",
    "part": "p_partkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
}


def insert_into_existing(
    df: DataFrame, data_dir: str, options: LoadOptions, order: RowOrder
) -> DataFrame:
    """Insert rows into a copy of an existing index, save the report, and read the index back.

    The ``outcome`` column marks each document as 'kept', 'overwritten' or 'created'.
    """
    check_id_column(options.id, df.columns)
    store = store_with_index(df.sparkSession, data_dir, options.index)
    load(df, store, options, order).save(f"{store.root}/report")
    outcome = (
        when(col("origin.load_no") == 0, "kept")
        .when(col("first_load") == 0, "overwritten")
        .otherwise("created")
    )
    return store.read(options.index).select(
        explicit_id(), "doc", outcome.alias("outcome")
    )


def table_insert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert purchases into the ledger index by id (last write wins) and return the index."""
    options = LoadOptions("ledger", id="id", columns=PURCHASE_COLUMNS)
    purchases = read_table(spark, data_dir, "purchases")
    return insert_into_existing(purchases, data_dir, options, PURCHASE_ORDER)


def unkeyed_insert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append purchases to the ledger twice without ids and count the copies of each document."""
    options = LoadOptions("ledger", columns=PURCHASE_COLUMNS)
    purchases = read_table(spark, data_dir, "purchases")
    store = store_with_index(spark, data_dir, "ledger")
    for run_no in (1, 2):
        report_dir = f"{store.root}/report-{run_no}"
        load(purchases, store, options, PURCHASE_ORDER, report_folder=report_dir).save(
            report_dir
        )
    return (
        store.read("ledger")
        .groupBy("doc")
        .agg(count("*").alias("copies"), count_distinct("doc_id").alias("distinct_ids"))
    )


def upsert_latest_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest purchase into 'last_purchase' and return the index."""
    store = store_with_index(spark, data_dir, "last_purchase")
    purchases = read_table(spark, data_dir, "purchases")
    incoming = purchases.drop("attrs").withColumn(
        "doc_id", encode_doc_id(purchases, "account")
    )
    existing = store.read("last_purchase").select("doc_id", "doc")
    merged = upsert(existing, incoming, ["event_time", *PURCHASE_ORDER.columns])
    # Merge the typed rows before encoding, since the upsert discards most of them.
    encoded = encode_document(purchases.schema[name] for name in PURCHASE_COLUMNS)
    doc = coalesce("doc", encoded).alias("doc")
    stored = store.rewrite(
        "last_purchase", merged.select("doc_id", "generated", doc, "n_writes")
    )
    return stored.select(explicit_id(), "doc", "n_writes")


def changed_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ledger incrementally by loading only changed documents, and return them."""
    options = LoadOptions("ledger", id="id", columns=PURCHASE_COLUMNS, unique_ids=True)
    store = store_with_index(spark, data_dir, "ledger")
    purchases = read_table(spark, data_dir, "purchases").drop("attrs")
    has_id = col("id").isNotNull()
    latest = latest_per_key(purchases.where(has_id), ["id"], PURCHASE_ORDER.columns)
    changes = find_changed_documents(encode(latest, options), store.read("ledger"))
    report = load_documents(changes, store, options)

    null_id_count = purchases.where(~has_id).count()
    log.info("left out %d rows that have no id to be matched by", null_id_count)
    JsonStateStore(spark, f"{store.root}/report").write(
        {**report.totals, "left_out": null_id_count}
    )
    return report.receipts.select("doc_id", "change_kind", "doc")


def daily_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route purchases to daily indices by UTC event date and return per-index statistics."""
    options = LoadOptions("ledger", id="id", columns=PURCHASE_COLUMNS)
    day = translate(utc_date(col("event_time")).cast("string"), "-", ".")
    suffix = concat(lit("-"), coalesce(day, lit("undated")))
    store = empty_store(spark)
    purchases = read_table(spark, data_dir, "purchases")
    report = load_routed(purchases, store, options, suffix, PURCHASE_ORDER)

    # An id is stored at most once per index, so each window is bounded by the number of days.
    in_multiple_indices = count("*").over(Window.partitionBy("doc_id")) > 1
    index_stats = (
        store.read()
        .select("index_name", "doc_bytes", in_multiple_indices.alias("is_elsewhere"))
        .groupBy("index_name")
        .agg(
            count("*").alias("stored_docs"),
            F.sum("doc_bytes").alias("stored_bytes"),
            count_if("is_elsewhere").alias("ids_elsewhere"),
        )
    )
    insert_counts = report.receipts.groupBy("index_name").agg(
        count("*").alias("inserted")
    )
    return insert_counts.join(index_stats, "index_name")


def multi_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six warehouse tables concurrently into same-named indices and return their counts."""
    load_plans = []
    for table_name, id_column in _WAREHOUSE_IDS.items():
        df = read_table(spark, data_dir, table_name)
        check_id_column(id_column, df.columns)
        load_plans.append(
            (df, LoadOptions(table_name, id=id_column, columns=df.columns))
        )
    store = empty_store(spark)

    def load_table(plan: tuple[DataFrame, LoadOptions]) -> DataFrame:
        df, options = plan
        non_null_count = sum(
            col(column).isNotNull().cast("int") for column in df.columns
        )
        report = load(
            df.withColumn("n_keys", non_null_count), store, options, keep=["n_keys"]
        )
        stats = report.receipts.agg(
            lit(options.index).alias("index_name"),
            count("*").alias("inserted"),
            sum_or_zero("n_keys").alias("n_keys"),
        )
        return stats.withColumn(
            "stored_docs", store.read(options.index).agg(count("*")).scalar()
        )

    return reduce(DataFrame.union, run_concurrently(spark, load_table, load_plans))
