"""Jobs driven by the load configuration table."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime
from functools import partial

import requests
from pyspark.sql import DataFrame, SparkSession

from docsink.jobs.data import (
    PURCHASE_COLUMNS,
    PURCHASE_ORDER,
    RUN_TIME,
    read_table,
    restored_store,
    store_with_index,
)
from docsink.plans.configs import (
    Config,
    build_load_options,
    run_configs,
    with_validation_error,
)
from docsink.plans.load import load
from docsink.plans.names import major_version
from docsink.sinks.client import RetryPolicy
from docsink.sinks.cluster import Connection, SearchCluster
from docsink.sinks.stand_ins import dry_run_session


def load_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each configuration, or null if it is valid."""
    return _read_validated_configs(spark, data_dir).select("config_id", "error")


def configured_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchases with each valid configuration into an isolated copy of its target."""
    purchases = read_table(spark, data_dir, "purchases")
    order = PURCHASE_ORDER.measured(purchases)

    def run_load(config: Config) -> tuple:
        options = build_load_options(config, PURCHASE_COLUMNS)
        store_factory = (
            restored_store if options.mode == "replace" else store_with_index
        )
        server_major = major_version(config["server_version"])
        store = store_factory(spark, data_dir, options.index, server_major=server_major)
        report = load(
            purchases, store, options, order, per_task=True, run_time=RUN_TIME
        )
        (url_path,) = report.paths.values()
        stored_docs = store.read(options.index).count()
        return (
            url_path,
            report.inserted,
            report.doc_bytes,
            report.n_requests,
            stored_docs,
        )

    return run_configs(
        _read_validated_configs(spark, data_dir),
        run_load,
        "url_path STRING, inserted BIGINT, doc_bytes BIGINT, n_requests BIGINT, stored_docs BIGINT",
    )


def live_cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchases into each valid configuration's cluster and report accepted counts.

    ``password_ref`` names the environment variable that holds the password.
    """
    return load_clusters(spark, data_dir, os.environ.get, lambda _: requests.Session)


def cluster_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate :func:`live_cluster_load` without reading secrets or opening connections.

    Every request is built, and responses simulate an empty cluster of the configured version.
    """
    return load_clusters(
        spark,
        data_dir,
        read_secret=lambda _: "",
        sessions_for=lambda config: partial(dry_run_session, config["server_version"]),
        run_time=RUN_TIME,
    )


def load_clusters(
    spark: SparkSession,
    data_dir: str,
    read_secret: Callable[[str], str | None],
    sessions_for: Callable[[Config], Callable[[], requests.Session]],
    run_time: datetime | None = None,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Load the purchases into each configured cluster, reporting failures as ``error`` rows.

    The ``use_ssl`` configuration column is optional. If it is unset, HTTPS is used whenever
    credentials are configured, so that they are never accidentally sent in plaintext.
    """
    purchases = read_table(spark, data_dir, "purchases")

    def run_load(config: Config) -> tuple:
        uses_basic_auth = config.get("auth_method") == "basic"
        connection = Connection(
            config["nodes"],
            use_ssl=config.get("use_ssl", uses_basic_auth),
            auth_method=config.get("auth_method", "none"),
            user=config.get("user_name"),
            password=read_secret(config["password_ref"]) if uses_basic_auth else None,
        )
        cluster = SearchCluster(connection, retry_policy, sessions_for(config))
        options = build_load_options(config, PURCHASE_COLUMNS)
        report = load(purchases, cluster, options, PURCHASE_ORDER, run_time=run_time)
        (url_path,) = report.paths.values()
        return (
            url_path,
            report.inserted,
            report.accepted,
            report.superseded,
            report.doc_bytes,
        )

    return run_configs(
        _read_validated_configs(spark, data_dir),
        run_load,
        "url_path STRING, inserted BIGINT, accepted BIGINT, superseded BIGINT, doc_bytes BIGINT",
    )


def _read_validated_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    configs = read_table(spark, data_dir, "load_configs")
    return with_validation_error(
        configs, read_table(spark, data_dir, "index_catalog"), PURCHASE_COLUMNS
    )
