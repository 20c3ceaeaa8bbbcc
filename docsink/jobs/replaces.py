"""Full-refresh jobs that replace the data behind an alias or a stable table name."""

from __future__ import annotations

import logging
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docsink.errors import LoadRefused
from docsink.jobs.data import (
    PURCHASE_COLUMNS,
    PURCHASE_FIELDS,
    PURCHASE_ORDER,
    RUN_TIME,
    explicit_id,
    read_table,
    restored_store,
)
from docsink.plans.load import load
from docsink.plans.options import LoadOptions
from docsink.plans.reindex import reindex
from docsink.sinks.tables import published_generation, replace_table, table_generations
from docsink.storage import materialize, scratch_folder

log = logging.getLogger(__name__)


def replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the data behind the 'storefront' alias with the purchases and return all indices.

    If the alias or generation name is already an index, the load is rejected and nothing changes.
    """
    options = LoadOptions("storefront", "replace", id="id", columns=PURCHASE_COLUMNS)
    store = restored_store(spark, data_dir)
    purchases = read_table(spark, data_dir, "purchases")
    try:
        report = load(purchases, store, options, PURCHASE_ORDER, run_time=RUN_TIME)
    except LoadRefused as exc:
        log.warning("nothing was replaced: %s", exc)
    else:
        report.save(f"{store.root}/report")
    behind_alias = col("index_name").isin(store.alias_members("storefront"))
    return store.read().select(
        "index_name", behind_alias.alias("behind_alias"), explicit_id(), "doc"
    )


def reindex_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the 'storefront' indices into one generation with UTC times and explicit nulls."""
    options = LoadOptions("storefront", "replace", fill_null_for_empty_column=True)
    store = restored_store(spark, data_dir, alias="storefront")
    reindex(store, options, PURCHASE_FIELDS, RUN_TIME)
    return store.read("storefront").select(
        "doc_id",
        "index_name",
        col("labels.from_index"),
        col("labels.rewritten").cast("boolean").alias("rewritten"),
        "doc",
    )


def table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the accounts under a stable table name, then replace it with its own active rows.

    Each run uses its own temporary database and drops it on exit, so the job can safely be
    rerun.
    """
    base_dir = scratch_folder(spark, "tables")
    database = f"docsink_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :home", {"home": f"{base_dir}/database"}
    )
    try:
        table_name = f"{database}.account_view"
        replace_table(
            read_table(spark, data_dir, "accounts"), table_name, base_dir, RUN_TIME
        )
        active_accounts = spark.table(table_name).where("is_active")
        replace_table(
            active_accounts, table_name, base_dir, RUN_TIME + timedelta(hours=1)
        )
        published = spark.table(table_name).select(
            "account",
            "display_name",
            "credit",
            lit(published_generation(spark, table_name).rpartition(".")[2]).alias(
                "generation"
            ),
            lit(len(table_generations(spark, table_name))).alias("n_generations"),
        )
        return materialize(published, "published")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
