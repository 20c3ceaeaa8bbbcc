"""Parse JSON Lines against a declared schema, or pass them through as documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, when

from docsink.functions import json_text
from docsink.functions.timestamps import parse_time
from docsink.sources.fields import Field, cast_or_reject
from docsink.sources.files import read_lines

_READERS = {
    "long": json_text.as_long,
    "double": json_text.as_double,
    "boolean": json_text.as_boolean,
    "string": json_text.as_text,
    "json": json_text.as_json,
}


def read_jsonl(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Read the JSON Lines files at ``path`` into typed rows."""
    return parse_json_lines(read_lines(spark, path), fields)


def parse_json_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``raw_line``, adding ``reject_reason`` and a typed column for each field.

    Blank lines are skipped. The reason is 'malformed' unless the line is exactly one object, and
    'bad_value' if a declared field has the wrong type. Keys are case-sensitive, duplicate keys
    use the last value, and integers in string fields are cast to strings.
    """
    object_schema = json_text.object_schema(field.name for field in fields)
    parsed_df = json_text.with_object(
        _drop_blank_lines(lines), "_object", col("raw_line"), object_schema
    )
    raw_columns = {
        field.name: json_text.member(col("_object"), field.name) for field in fields
    }
    typed_columns = {
        field.name: _typed(raw_columns[field.name], field) for field in fields
    }
    parse_error = when(col("_object").isNull(), "malformed")
    return cast_or_reject(
        parsed_df, lines.columns, parse_error, raw_columns, typed_columns
    )


def passthrough_documents(lines: DataFrame, id_key: str = "id") -> DataFrame:
    """Add ``reject_reason``, ``doc_id`` and ``doc``, using each line's text as its document.

    The id is the string or integer under ``id_key``, or null if it is missing. Lines with any
    other id type are rejected as 'bad_id', and lines that are not objects as 'malformed'.
    """
    documents = _drop_blank_lines(lines).withColumn("doc", _trim_raw_line())
    object_schema = json_text.object_schema([id_key])
    parsed_df = json_text.with_object(documents, "_object", col("doc"), object_schema)
    raw_id = json_text.member(col("_object"), id_key)
    doc_id = json_text.as_text(raw_id)
    reject_reason = when(col("_object").isNull(), "malformed").when(
        raw_id.isNotNull() & doc_id.isNull(), "bad_id"
    )
    return parsed_df.select(
        *lines.columns,
        reject_reason.alias("reject_reason"),
        doc_id.alias("doc_id"),
        when(reject_reason.isNull(), col("doc")).alias("doc"),
    )


def _typed(value: Column, field: Field) -> Column:
    if field.type == "timestamp":
        return parse_time(json_text.as_text(value), field.format, field.time_zone)
    return _READERS[field.type](value)


def _trim_raw_line() -> Column:
    return btrim("raw_line", lit(" \t\r"))


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(col("raw_line").rlike(r"[^ \t\r]"))
