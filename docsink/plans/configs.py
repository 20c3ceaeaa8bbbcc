"""Validate load configurations stored in a table and run the valid ones."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from docsink.errors import DocsinkError, LoadRefused
from docsink.operators.arrow import Chunks, map_chunks
from docsink.operators.documents import check_id_column
from docsink.plans.names import check_index_name, check_index_type, major_version
from docsink.plans.options import LoadOptions, check_mode, check_time_zone
from docsink.session import collect_control_rows, run_concurrently, create_summary_table
from docsink.sinks.cluster import check_auth, check_nodes

log = logging.getLogger(__name__)

Config = Mapping[str, Any]

# Maps configuration columns to LoadOptions fields.
_COLUMN_TO_OPTION = {
    "index_name": "index",
    "load_mode": "mode",
    "index_type": "index_type",
    "id_column": "id",
    "time_zone": "time_zone",
    "fill_null": "fill_null_for_empty_column",
    "bulk_actions": "bulk_actions",
    "bulk_size": "bulk_size",
}


def with_validation_error(
    configs_df: DataFrame, catalog_df: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Add an ``error`` column with each configuration's first validation error, or null if valid.

    Applies the same checks as a load, assuming an input with the given ``columns`` and a target
    with the indices in ``catalog_df``.
    """

    def validate_partition(chunks: Chunks) -> Chunks:
        for chunk in chunks:
            errors = [
                _first_validation_error(_drop_null_values(config), columns)
                for config in chunk.to_pylist()
            ]
            yield chunk.append_column("error", pa.array(errors, pa.string()))

    validated_df = map_chunks(
        configs_df, validate_partition, f"{configs_df.schema.toDDL()}, error STRING"
    )
    indices_df = catalog_df.select("index_name", lit(True).alias("_is_index"))
    alias_conflict = when(
        (col("load_mode") == "replace") & col("_is_index"), "alias_clash"
    )
    return validated_df.join(indices_df, "index_name", "left").select(
        *configs_df.columns, coalesce("error", alias_conflict).alias("error")
    )


def build_load_options(config: Config, columns: Sequence[str]) -> LoadOptions:
    """Build load options from a valid configuration, using defaults for missing values."""
    overrides = {
        option: config[name]
        for name, option in _COLUMN_TO_OPTION.items()
        if name in config
    }
    return LoadOptions(columns=columns, **overrides)


def run_configs(
    validated_df: DataFrame, run: Callable[[Config], tuple], result_schema: str
) -> DataFrame:
    """Call ``run`` concurrently for each valid row returned by :func:`with_validation_error`.

    ``run`` receives the configuration's non-null columns and returns values matching
    ``result_schema``. An invalid or failed configuration is reported in the ``error`` column and
    does not stop the others.
    """
    spark = validated_df.sparkSession
    null_result = (None,) * len(StructType.fromDDL(result_schema))

    def run_config(config: Config) -> tuple:
        if "error" in config:
            return config["config_id"], config["error"], *null_result
        try:
            return config["config_id"], None, *run(config)
        except DocsinkError as error:
            log.warning("configuration %s failed: %s", config["config_id"], error)
            return config["config_id"], error.fault, *null_result

    configs = [
        _drop_null_values(row.asDict(True))
        for row in collect_control_rows(validated_df, "load configurations")
    ]
    results = run_concurrently(spark, run_config, configs)
    return create_summary_table(
        spark, results, f"config_id BIGINT, error STRING, {result_schema}"
    )


def _drop_null_values(config: Config) -> Config:
    return {name: value for name, value in config.items() if value is not None}


def _first_validation_error(config: Config, columns: Collection[str]) -> str | None:
    mode = config.get("load_mode", "insert")
    try:
        check_mode(mode)
        check_nodes(config.get("nodes"))
        auth_method = config.get("auth_method", "none")
        check_auth(auth_method, config.get("user_name"), config.get("password_ref"))
        server_major = major_version(config.get("server_version"))
        check_index_name(config.get("index_name"), mode)
        check_index_type(config.get("index_type"), server_major)
        check_id_column(config.get("id_column"), columns)
        check_time_zone(config.get("time_zone", "UTC"))
    except LoadRefused as error:
        return error.fault
    return None
