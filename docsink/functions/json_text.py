"""Strict JSON parsing with Spark's built-in functions.

On its own ``from_json`` ignores text after the first value, cannot distinguish ``7`` from ``"7"``
and reformats numbers. To avoid this, a regex first *tags* each token: the string ``"abc"`` becomes
``":abc"`` and the number ``7.50`` becomes ``"7.50:"``. A member read as a string then retains its
JSON type and original formatting, and the ``as_*`` functions convert it to a typed value, or null
on a type mismatch. The text is parsed inside an array that ends with an untagged marker. Tagged
text cannot produce the marker, so finding it as the second element guarantees that the input
contained exactly one value.

Spark's parser, like a search server's, supports at most 1,000 levels of nesting and 1,000 digits in
an untagged number. Text exceeding these limits is treated as malformed and quarantined with a
rejection reason.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_from_arrays,
    regexp_replace,
    rtrim,
    substr,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)

from docsink.functions.columns import bind, evaluate_once, quote_identifier

_STRING_CONTENT = r'[^"\\]*(?:\\.[^"\\]*)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Do not tag a number followed by a colon, since quoting would make it a valid key.
_TOKEN = rf'(?s)"({_STRING_CONTENT})"?|({_NUMBER})(?![ \t\r\n]*+:)'
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Maps a value's first character to its JSON type; all other values are numbers.
_KINDS = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def object_schema(members: Iterable[str] | Mapping[str, str]) -> str:
    """Build the DDL schema for a tagged JSON object; member types default to tagged strings."""
    types = (
        members if isinstance(members, Mapping) else dict.fromkeys(members, "STRING")
    )
    fields = [
        f"{quote_identifier(':' + key)}: {member_type}"
        for key, member_type in types.items()
    ]
    return f"STRUCT<{', '.join([*fields, 'marker: BOOLEAN'])}>"


def with_object(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into struct column ``name``; null unless it is exactly one JSON object."""
    # An unterminated string consumes the appended newline, which is illegal in a JSON string.
    tagged = regexp_replace(concat(text, lit("\n")), _TOKEN, '"$2:$1"')
    wrapped = _surround('{"pair":[', tagged, ',{"marker":true}]}')
    parsed = from_json(wrapped, f"pair ARRAY<{schema}>, corrupt STRING", _STRICT)
    pair = col(name)["pair"]
    corrupt = col(name)["corrupt"]
    is_valid = corrupt.isNull() & (array_size(pair) == 2) & get(pair, 1)["marker"]
    return evaluate_once(df, name, parsed).withColumn(
        name, when(is_valid, get(pair, 0))
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value; false for null."""
    valid_in_object, valid_in_array = (
        from_json(wrapped, "marker BOOLEAN, corrupt STRING", _STRICT)[
            "corrupt"
        ].isNull()
        for wrapped in _wrap_in_containers(text)
    )
    return text.isNotNull() & valid_in_object & valid_in_array


def json_kind(text: Column) -> Column:
    """Return the JSON type: 'absent' for null, 'invalid' for malformed text or duplicate keys."""
    in_object, in_array = (
        try_parse_json(wrapped) for wrapped in _wrap_in_containers(text)
    )
    kinds = map_from_arrays(lit(list(_KINDS)), lit(list(_KINDS.values())))
    first_char = substring(ltrim(text, lit(" \t\r\n")), 1, 1)
    return (
        when(text.isNull(), "absent")
        .when(in_object.isNull() | in_array.isNull(), "invalid")
        .otherwise(coalesce(try_element_at(kinds, first_char), lit("number")))
    )


def compact(text: Column) -> Column:
    """Minify valid JSON text by removing whitespace between tokens."""
    return regexp_replace(text, rf'("{_STRING_CONTENT}")|[ \t\r\n]++', "$1")


def member(parsed_object: Column, key: str) -> Column:
    """Return the last value for ``key``, or null if it is missing or JSON null."""
    return parsed_object.getField(":" + key)


def as_object(value: Column, schema: str) -> Column:
    """Parse a nested object into a struct."""
    return from_json(value, schema, _STRICT)


def as_string(value: Column) -> Column:
    """Return the unescaped content of a JSON string."""
    return when(value.startswith(":"), substr(value, lit(2)))


def as_digits(value: Column) -> Column:
    """Return the original text of an integer literal of any size."""
    return when(value.rlike(r"\A-?\d++:\z"), rtrim(value, lit(":")))


def as_text(value: Column) -> Column:
    """Convert a string or integer to text, so that ``7`` and ``"7"`` compare equal."""
    return coalesce(as_string(value), as_digits(value))


def as_long(value: Column) -> Column:
    """Cast an integer literal to a long, or return null if it overflows 64 bits."""
    return as_digits(value).try_cast("long")


def as_double(value: Column) -> Column:
    """Cast any JSON number to a double."""
    is_number = value.endswith(":") & ~value.startswith(":")
    return when(is_number, rtrim(value, lit(":")).try_cast("double"))


def as_json(value: Column) -> Column:
    """Serialize a value to JSON, preserving number formatting; null if it has duplicate keys."""
    is_scalar = value.startswith(":") | value.endswith(":")
    tagged = when(is_scalar, btrim(to_json(array(value)), lit("[]"))).otherwise(value)
    untagged = regexp_replace(
        tagged, rf'(?s)("):({_STRING_CONTENT}")|"([^"]*):"', "$1$2$3"
    )
    return bind(
        compact(untagged), lambda text: when(json_kind(text) != "invalid", text)
    )


def as_boolean(value: Column) -> Column:
    """Convert the literal ``true`` or ``false`` to a boolean."""
    return when(value.isin("true", "false"), value == "true")


def _wrap_in_containers(text: Column) -> tuple[Column, Column]:
    """Wrap ``text`` in an object and in an array; trailing content cannot be valid in both."""
    return _surround('{"value":', text, "}"), _surround('{"value":[', text, "]}")


def _surround(prefix: str, text: Column, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))
