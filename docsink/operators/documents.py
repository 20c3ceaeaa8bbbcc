"""Convert rows to JSON documents, document ids and bulk action lines in a single projection."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from docsink.errors import LoadRefused
from docsink.functions.columns import column
from docsink.functions.floats import to_json
from docsink.functions.json_text import compact, json_kind
from docsink.functions.nested import map_leaves
from docsink.functions.timestamps import DOCUMENT_TIME_FORMAT, to_instant

# Capture a JSON object's members, and a single-element array's value without brackets or quotes.
_OBJECT_MEMBERS_PATTERN = r"(?s)\A\{(.+)\}\z"
_ARRAY_ELEMENT_PATTERN = r'(?s)\A\[("?)(.*)\1\]\z'


def to_documents(
    df: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    id: str | None = None,
    time_zone: str = "UTC",
    fill_null_for_empty_column: bool = False,
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Serialize each row to JSON, returning the ``keep`` columns, ``doc_id`` and ``doc``.

    ``doc`` is a compact JSON object of ``columns`` (default: all, including those in ``keep``).
    Nulls are omitted unless ``fill_null_for_empty_column`` is set. Timestamps are formatted in
    ``time_zone``, and TIMESTAMP_NTZ values are treated as UTC.

    ``json_columns`` contain JSON strings to embed as raw values. Invalid JSON fails the job, so
    filter it out first with ``json_kind`` if the input may contain any.

    ``doc_id`` is column ``id`` as a string, or null when the target should generate the id.
    """
    if columns is None:
        columns = df.columns
    if missing := sorted({*columns, *json_columns} - set(df.columns)):
        raise LoadRefused("columns", f"the input has no column {missing}")
    validated = df.withColumns({name: _validate_json(name) for name in json_columns})
    fields = [df.schema[name] for name in columns]
    doc = encode_document(fields, time_zone, fill_null_for_empty_column, json_columns)
    doc_id = (
        lit(None).cast("string") if id is None else encode_doc_id(df, id, time_zone)
    )
    return validated.select(
        *map(column, keep), doc_id.alias("doc_id"), doc.alias("doc")
    )


def check_id_column(id_column: str | None, columns: Collection[str]) -> None:
    """Reject an unknown id column, which would otherwise duplicate every row on the next load."""
    if id_column is not None and id_column not in columns:
        raise LoadRefused("id_column", f"the input has no column {id_column!r}")


def encode_document(
    fields: Iterable[StructField],
    time_zone: str = "UTC",
    fill_nulls: bool = False,
    json_columns: Collection[str] = (),
) -> Column:
    """Serialize the given fields as a JSON object. ``json_columns`` must contain valid JSON."""
    if not json_columns:
        return _json_object(tuple(fields), time_zone, fill_nulls)
    members = []
    for is_json, field_group in groupby(
        fields, lambda field: field.name in json_columns
    ):
        if is_json:
            members += [
                _embed_json_member(field.name, fill_nulls) for field in field_group
            ]
        else:
            encoded = _json_object(tuple(field_group), time_zone, fill_nulls)
            members.append(
                get(regexp_extract_all(encoded, lit(_OBJECT_MEMBERS_PATTERN), 1), 0)
            )
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def encode_doc_id(df: DataFrame, id_column: str, time_zone: str = "UTC") -> Column:
    """Encode a column as a document id, using its JSON representation without quotes."""
    check_id_column(id_column, df.columns)
    field = df.schema[id_column]
    value = column(id_column)
    if isinstance(field.dataType, StringType | IntegralType | BooleanType):
        return value.cast("string")
    options = _json_options(time_zone, fill_nulls=False)
    json_array = to_json(array(_ntz_to_utc(field)), ArrayType(field.dataType), options)
    return when(
        value.isNotNull(), regexp_extract(json_array, _ARRAY_ELEMENT_PATTERN, 2)
    )


def action_line(doc_id: Column) -> Column:
    """Build the bulk ``index`` action line that precedes a document, with its id if it has one."""
    encoded = F.to_json(struct(struct(doc_id.alias("_id")).alias("index")))
    # Ids rarely need escaping, and string concatenation is several times faster than encoding.
    concatenated = concat(lit('{"index":{"_id":"'), doc_id, lit('"}}'))
    return (
        when(doc_id.isNull(), '{"index":{}}')
        .when(doc_id.rlike(r'["\\\x00-\x1f]'), encoded)
        .otherwise(concatenated)
    )


def with_action(documents: DataFrame) -> DataFrame:
    """Add ``action_line`` for each document's ``doc_id``."""
    return with_id_column(documents).withColumn(
        "action_line", action_line(col("doc_id"))
    )


def with_id_column(documents: DataFrame) -> DataFrame:
    """Add an all-null ``doc_id`` column if the column is missing."""
    if "doc_id" in documents.columns:
        return documents
    return documents.withColumn("doc_id", lit(None).cast("string"))


def _json_options(time_zone: str, fill_nulls: bool) -> dict[str, str]:
    return {
        "timestampFormat": DOCUMENT_TIME_FORMAT,
        "timeZone": time_zone,
        "ignoreNullFields": str(not fill_nulls).lower(),
    }


# Cached: building this expression takes hundreds of JVM calls, and every micro-batch needs it.
@lru_cache(maxsize=64)
def _json_object(
    fields: tuple[StructField, ...], time_zone: str, fill_nulls: bool
) -> Column:
    values = struct(*[_ntz_to_utc(field).alias(field.name) for field in fields])
    return to_json(
        values, StructType(list(fields)), _json_options(time_zone, fill_nulls)
    )


def _ntz_to_utc(field: StructField) -> Column:
    """Interpret a column's TIMESTAMP_NTZ values as UTC so they are serialized with an offset."""
    return map_leaves(
        column(field.name),
        field.dataType,
        (TimestampNTZType,),
        lambda ts, _: to_instant(ts),
    )


def _embed_json_member(name: str, fill_nulls: bool) -> Column:
    """Embed raw JSON as an object member without re-serializing, to preserve numeric precision."""
    value = compact(column(name))
    key = json.dumps(name, ensure_ascii=False)
    return concat(lit(f"{key}:"), coalesce(value, lit("null")) if fill_nulls else value)


def _validate_json(name: str) -> Column:
    text = column(name)
    error = raise_error(f"column {name} holds text that is not valid JSON")
    return when(json_kind(text) == "invalid", error).otherwise(text)
