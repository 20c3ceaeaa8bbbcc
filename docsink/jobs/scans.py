"""Jobs that parse input into typed rows and report validation errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from docsink.jobs.data import JSON_PURCHASE_FIELDS, PURCHASE_FIELDS, read_table
from docsink.sources.conform import conform
from docsink.sources.csv import Dialect, parse_csv_files, parse_csv_lines
from docsink.sources.intake import build_file_report
from docsink.sources.jsonl import parse_json_lines

_PARSER_OPTIONS = {
    "escape": "\\",
    "trim_if_not_quoted": True,
    "allow_extra_columns": True,
    "allow_optional_columns": True,
}


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the accounts to the loader's types, interpreting naive timestamps as Tokyo time."""
    accounts = conform(read_table(spark, data_dir, "accounts"), ntz_zone="Asia/Tokyo")
    return accounts.select(
        *("account", "tier", "logins", "rating", "credit", "opened_on", "seen_at"),
        col("address").isNotNull().alias("has_address"),
        "address.postcode",
        "address.moved_at",
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV data line into a typed purchase or a reject reason."""
    lines = read_table(spark, data_dir, "csv_lines")
    return parse_csv_lines(lines, PURCHASE_FIELDS).drop("raw_line")


def csv_dialect_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines with each parser option alone and all combined, for comparison."""
    lines = read_table(spark, data_dir, "csv_lines")
    dialects = {
        name: Dialect(**{name: value}) for name, value in _PARSER_OPTIONS.items()
    }
    scans = (
        parse_csv_lines(
            lines.select(lit(name).alias("dialect"), "*"), PURCHASE_FIELDS, dialect
        )
        for name, dialect in (dialects | {"all": Dialect(**_PARSER_OPTIONS)}).items()
    )
    return reduce(DataFrame.union, scans).drop("raw_line")


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse whole CSV files with multiline quoted comments into purchases or reject reasons."""
    files = read_table(spark, data_dir, "csv_files")
    return parse_csv_files(files, PURCHASE_FIELDS).drop("raw_line")


def jsonl_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON line into a typed purchase or a reject reason."""
    lines = read_table(spark, data_dir, "json_lines")
    return parse_json_lines(lines, JSON_PURCHASE_FIELDS).drop("raw_line")


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected lines per CSV and JSON Lines file, and flag duplicate files."""
    csv = read_table(spark, data_dir, "csv_lines").withColumn("file_format", lit("csv"))
    jsonl = read_table(spark, data_dir, "json_lines").withColumn(
        "file_format", lit("jsonl")
    )
    status_columns = ["file_format", "file_path", "line_no", "reject_reason"]
    parsed_csv = parse_csv_lines(csv, PURCHASE_FIELDS).select(*status_columns)
    parsed_jsonl = parse_json_lines(jsonl, JSON_PURCHASE_FIELDS).select(*status_columns)
    return build_file_report(
        csv.union(jsonl), parsed_csv.union(parsed_jsonl), group=["file_format"]
    )
