"""Run file loads from a settings file that defines the source ("in") and the target ("out")."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import requests
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsink.errors import LoadRefused
from docsink.operators.documents import check_id_column
from docsink.operators.ordering import RowOrder
from docsink.plans.load import load
from docsink.plans.options import LoadOptions
from docsink.plans.settings import bind_settings, parse_cluster_settings
from docsink.sinks.index_store import IndexStore
from docsink.sinks.stand_ins import dry_run_session
from docsink.sinks.target import Target
from docsink.sources.csv import (
    RECORD_ORDER,
    Dialect,
    parse_csv_lines,
    parse_csv_records,
)
from docsink.sources.fields import Field
from docsink.sources.files import LINE_ORDER, read_inbox, read_lines
from docsink.sources.intake import quarantine_rejects
from docsink.sources.jsonl import parse_json_lines
from docsink.storage import JsonStateStore, read_bytes, scratch_folder

Settings = Mapping[str, Any]

TEXT_FORMATS = ("csv", "jsonl")


@dataclass(frozen=True)
class TableInput:
    """A file source with an embedded schema, plus Spark reader ``options`` and ordering columns."""

    format: str
    path: str
    options: Settings | None = None
    order: Sequence[str] | None = None


@dataclass(frozen=True)
class TextInput:
    """A CSV or JSON Lines source. Each entry in ``fields`` configures a :class:`Field`.

    If ``path_prefix``, ``last_path`` or ``state_folder`` is set, ``path`` is treated as a folder,
    and only files whose relative path starts with ``path_prefix`` and sorts after ``last_path``
    are read. A successful run checkpoints its maximum path in ``state_folder``, and later runs
    also skip files up to and including that path.
    """

    format: str
    path: str
    fields: Sequence[Settings]
    multiline: bool = False
    path_prefix: str | None = None
    last_path: str | None = None
    state_folder: str | None = None

    @property
    def is_inbox(self) -> bool:
        """Whether files are filtered by their path relative to the input folder."""
        return (self.path_prefix, self.last_path, self.state_folder) != (
            None,
            None,
            None,
        )


def load_settings_file(
    spark: SparkSession, path: str, dry_run: bool = False
) -> dict[str, Any]:
    """Run the load defined in a JSON settings file on any filesystem that Spark can read."""
    return load_files(spark, json.loads(read_bytes(spark, path)), dry_run)


def load_files(
    spark: SparkSession, settings: Settings, dry_run: bool = False
) -> dict[str, Any]:
    """Run the load and return its totals. A dry run does not modify the target or checkpoint."""
    target, options = _build_target(spark, dict(settings.get("out", {})), dry_run)
    source_settings = settings.get("in", {})
    if source_settings.get("format") in TEXT_FORMATS:
        return _load_text(
            spark,
            *bind_settings(source_settings, TextInput, Dialect),
            target,
            options,
            dry_run,
        )
    (source,) = bind_settings(source_settings, TableInput)
    df = spark.read.load(source.path, source.format, **(source.options or {}))
    return load(
        df, target, options, RowOrder(*source.order) if source.order else None
    ).totals


def _build_target(
    spark: SparkSession, target_settings: dict, dry_run: bool
) -> tuple[Target, LoadOptions]:
    if "store" in target_settings:
        root = target_settings.pop("store")
        (options,) = bind_settings(target_settings, LoadOptions)
        return (
            IndexStore(spark, scratch_folder(spark, "dry-run") if dry_run else root),
            options,
        )
    if "password_env" in target_settings:
        target_settings["password"] = os.environ.get(
            target_settings.pop("password_env")
        )
    return parse_cluster_settings(
        target_settings, dry_run_session if dry_run else requests.Session
    )


def _load_text(
    spark: SparkSession,
    source: TextInput,
    dialect: Dialect,
    target: Target,
    options: LoadOptions,
    dry_run: bool,
) -> dict[str, Any]:
    fields = [
        bind_settings(field_settings, Field)[0] for field_settings in source.fields
    ]
    check_id_column(options.id, [field.name for field in fields])
    if source.state_folder and options.mode != "insert":
        raise LoadRefused("mode", "a replace would drop the files of earlier runs")
    checkpoint = (
        JsonStateStore(spark, f"{source.state_folder}/last-path")
        if source.state_folder
        else None
    )
    start_after = max(source.last_path or "", checkpoint.read("") if checkpoint else "")
    if source.is_inbox:
        lines_df = read_inbox(spark, source.path, source.path_prefix or "", start_after)
    else:
        lines_df = read_lines(spark, source.path)

    parsed_df, order = _parse(lines_df, source, dialect, fields)
    folder = scratch_folder(spark, "load")
    intake = quarantine_rejects(parsed_df, f"{folder}/intake")
    report = load(intake.good, target, options.for_fields(fields), order)
    report.save(f"{folder}/report")
    results = {**report.totals, "rejected_records": intake.n_rejected}
    results |= {
        "intake_folder": f"{folder}/intake",
        "report_folder": f"{folder}/report",
    }
    if source.is_inbox:
        results["last_path"] = (
            lines_df.agg(F.max("file_path")).first()[0] or start_after
        )
    if checkpoint and not dry_run:
        checkpoint.write(results["last_path"])
    return results


def _parse(
    lines_df: DataFrame, source: TextInput, dialect: Dialect, fields: Sequence[Field]
) -> tuple[DataFrame, RowOrder]:
    if source.format == "jsonl":
        return parse_json_lines(lines_df, fields), LINE_ORDER
    if source.multiline:
        return parse_csv_records(lines_df, fields, dialect), RECORD_ORDER
    return parse_csv_lines(lines_df, fields, dialect), LINE_ORDER
