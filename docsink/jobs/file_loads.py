"""Jobs that load CSV and JSON Lines files and quarantine invalid records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docsink.jobs.data import (
    JSON_PURCHASE_FIELDS,
    PURCHASE_COLUMNS,
    PURCHASE_FIELDS,
    RUN_TIME,
    empty_store,
    explicit_id,
    read_table,
)
from docsink.jobs.inserts import insert_into_existing
from docsink.operators.documents import check_id_column
from docsink.plans.incremental import load_new_files
from docsink.plans.load import load, load_documents
from docsink.plans.options import LoadOptions
from docsink.session import create_summary_table
from docsink.sources.csv import RECORD_ORDER, parse_csv_files, parse_csv_lines
from docsink.sources.files import LINE_ORDER
from docsink.sources.intake import quarantine_rejects
from docsink.sources.jsonl import parse_json_lines, passthrough_documents
from docsink.storage import scratch_folder

# The inbox has one directory per day; the first incremental run only sees days before this one.
_FIRST_RUN_FOLDER = "inbox/csv/2024-10-16"


def csv_insert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid CSV lines by ID, keeping the last line per ID, and return the ledger index."""
    options = LoadOptions("ledger", id="id", columns=PURCHASE_COLUMNS)
    parsed = parse_csv_lines(read_table(spark, data_dir, "csv_lines"), PURCHASE_FIELDS)
    return insert_into_existing(
        _validate_and_quarantine(parsed, options), data_dir, options, LINE_ORDER
    )


def jsonl_insert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid JSON lines by ID, with explicit nulls, and return the ledger index."""
    options = LoadOptions(
        "ledger", id="id", columns=PURCHASE_COLUMNS, fill_null_for_empty_column=True
    )
    parsed = parse_json_lines(
        read_table(spark, data_dir, "json_lines"), JSON_PURCHASE_FIELDS
    )
    return insert_into_existing(
        _validate_and_quarantine(parsed, options), data_dir, options, LINE_ORDER
    )


def jsonl_passthrough_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON lines unchanged, keyed by their own IDs, and report each document's source line."""
    options = LoadOptions("feed")
    parsed = passthrough_documents(read_table(spark, data_dir, "json_lines"))
    store = empty_store(spark)
    load_documents(
        _validate_and_quarantine(parsed, options), store, options, LINE_ORDER
    )
    line_no = col("origin.position").alias("line_no")
    return store.read("feed").select("origin.file_path", line_no, explicit_id(), "doc")


def csv_first_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the multi-line CSV files under a new alias, using generated IDs and Tokyo time."""
    options = LoadOptions(
        "forms", "replace", columns=PURCHASE_COLUMNS, time_zone="Asia/Tokyo"
    )
    parsed = parse_csv_files(read_table(spark, data_dir, "csv_files"), PURCHASE_FIELDS)
    store = empty_store(spark)
    report = load(
        _validate_and_quarantine(parsed, options),
        store,
        options,
        RECORD_ORDER,
        run_time=RUN_TIME,
    )
    report.save(f"{store.root}/report")
    return store.read("forms").select("index_name", "doc")


def incremental_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads over a growing inbox, each processing only new files."""
    options = LoadOptions("inbox", columns=PURCHASE_COLUMNS)
    lines = read_table(spark, data_dir, "csv_lines")
    initial_lines = lines.where(col("file_path") < _FIRST_RUN_FOLDER)
    store = empty_store(spark)
    state_dir = scratch_folder(spark, "incremental")
    parse = partial(parse_csv_lines, fields=PURCHASE_FIELDS)

    def run_load(run_no: int, inbox: DataFrame) -> tuple:
        result = load_new_files(
            spark, lambda _: inbox, parse, store, options, state_dir
        )
        return run_no, *result, store.read("inbox").count()

    return create_summary_table(
        spark,
        [run_load(1, initial_lines), run_load(2, lines), run_load(3, lines)],
        "run_no INT, n_files BIGINT, inserted BIGINT, rejected BIGINT, last_path STRING, "
        "stored_docs BIGINT",
    )


def _validate_and_quarantine(parsed: DataFrame, options: LoadOptions) -> DataFrame:
    """Validate the ID column before any writes, quarantine rejects and return the valid records."""
    check_id_column(options.id, parsed.columns)
    return quarantine_rejects(
        parsed, scratch_folder(parsed.sparkSession, "intake")
    ).good
