"""Deserialize stored documents into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from docsink.functions import json_text
from docsink.functions.timestamps import parse_document_time
from docsink.sources.fields import Field, cast_or_reject

# String encodings of non-finite doubles, which JSON cannot represent as numbers.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def from_documents(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``doc`` into typed columns and a ``readable`` flag; the inverse of ``to_documents``.

    Null policy, time zone, key order, whitespace and extra keys do not affect the result. All
    fields are null if the document is not an object or any field has the wrong type.
    """
    object_schema = json_text.object_schema(field.name for field in fields)
    parsed_df = json_text.with_object(documents, "_object", col("doc"), object_schema)
    raw_columns = {
        field.name: json_text.member(col("_object"), field.name) for field in fields
    }
    typed_columns = {
        field.name: _typed(raw_columns[field.name], field) for field in fields
    }
    parse_error = when(col("_object").isNull(), "malformed")
    return (
        cast_or_reject(
            parsed_df, documents.columns, parse_error, raw_columns, typed_columns
        )
        .withColumn("reject_reason", col("reject_reason").isNull())
        .withColumnRenamed("reject_reason", "readable")
    )


def _typed(value: Column, field: Field) -> Column:
    text = json_text.as_string(value)
    if field.type == "long":
        return json_text.as_long(value)
    if field.type == "double":
        non_finite = when(text.isin(*_NON_FINITE), text.try_cast("double"))
        return coalesce(json_text.as_double(value), non_finite)
    if field.type == "boolean":
        return json_text.as_boolean(value)
    if field.type == "timestamp":
        return parse_document_time(text)
    if field.type == "json":
        return json_text.as_json(value)
    return text
