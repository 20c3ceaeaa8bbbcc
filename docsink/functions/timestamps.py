"""Timestamp parsing and time zone conversion."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    substring,
    timestamp_millis,
    timestamp_seconds,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

from docsink.functions.columns import floor_div

# Timestamp format used in documents, e.g. 2024-09-03T07:05:09.120+0000.
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

_DOCUMENT_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-](?:[01]\d|2[0-3])[0-5]\d\z"
)
_FIXED_WIDTH_FIELD = re.compile("yyyy|MM|dd|HH|mm|ss|S+")
_FORMAT_PART = re.compile(r"'[^']+'|([A-Za-z])\1*|.")


def to_instant(local_time: Column, time_zone: str = "UTC") -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to an instant, interpreting it as local time in ``time_zone``."""
    if time_zone != "UTC":
        local_time = convert_timezone(lit(time_zone), lit("UTC"), local_time)
    since_epoch = local_time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def truncate_to_millis(timestamp: Column) -> Column:
    """Truncate a timestamp to milliseconds, the precision stored in documents."""
    return timestamp_millis(unix_millis(timestamp))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_seconds(timestamp), 86_400).cast("int"))


def parse_time(text: Column, pattern: str, time_zone: str = "UTC") -> Column:
    """Parse ``text`` with a Spark datetime pattern, returning null if it is invalid.

    ``time_zone`` applies unless the pattern includes a time zone or offset.
    """
    tokens = [match.group() for match in _FORMAT_PART.finditer(pattern)]
    if any(token[0] in "VzOXxZ" for token in tokens):
        return try_to_timestamp(text, lit(pattern))
    parsed = try_to_timestamp(concat(text, lit(f" {time_zone}")), lit(f"{pattern} VV"))
    regex = _fixed_width_regex(tokens)
    return when(text.rlike(regex), parsed) if regex else parsed


def parse_document_time(text: Column) -> Column:
    """Parse a timestamp in ``DOCUMENT_TIME_FORMAT`` with any UTC offset; null if invalid."""
    local_time = concat(substring(text, 1, 23), lit("Z")).try_cast("timestamp")
    offset_hhmm = substring(text, 24, 5).try_cast("long")
    offset_minutes = (
        call_function("div", offset_hhmm, lit(100)) * 60 + offset_hhmm % 100
    )
    timestamp = timestamp_millis(unix_millis(local_time) - offset_minutes * 60_000)
    return when(text.rlike(_DOCUMENT_TIME), timestamp)


def _fixed_width_regex(tokens: list[str]) -> str | None:
    """Build a regex for a fixed-width numeric pattern, or return None for other patterns.

    The regex rejects signed values and the year 0.
    """
    regex_parts = []
    for token in tokens:
        if _FIXED_WIDTH_FIELD.fullmatch(token):
            regex_parts.append(
                ("(?!0000)" if token == "yyyy" else "") + rf"\d{{{len(token)}}}"
            )
        elif token[0].isalpha() or token in ("[", "]", "'"):
            return None
        else:
            regex_parts.append(re.escape(token.strip("'")))
    return r"\A" + "".join(regex_parts) + r"\z"
