"""Field definitions and the cast-or-reject step shared by all text sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from docsink.errors import LoadRefused
from docsink.functions.columns import column, evaluate_once

FIELD_TYPES = ("long", "double", "boolean", "string", "timestamp", "json")


@dataclass(frozen=True)
class Field:
    """A field in the schema of a text source.

    Timestamps are parsed with the Spark datetime pattern ``format``, as local ``time_zone`` times.
    JSON fields are validated but stay strings; list them in ``json_columns`` to embed them in
    documents.
    """

    name: str
    type: str
    format: str = "yyyy-MM-dd HH:mm:ss"
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES:
            raise LoadRefused(
                "field_type", f"{self.type!r} is not one of {FIELD_TYPES}"
            )


def cast_or_reject(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    parse_error: Column,
    raw_cols: Mapping[str, Column],
    typed_cols: Mapping[str, Column],
) -> DataFrame:
    """Select ``passthrough_cols``, ``reject_reason`` and the typed fields (null if rejected).

    The reason is ``parse_error`` if set, otherwise 'bad_value' if a non-null raw value fails to
    cast. All fields are validated, regardless of which ones the caller selects downstream.
    """
    values = struct(
        *[value.alias(f"_{i}") for i, value in enumerate(typed_cols.values())]
    )
    df = evaluate_once(df, "_typed", when(parse_error.isNull(), values))
    fields = {name: col("_typed")[f"_{i}"] for i, name in enumerate(typed_cols)}
    cast_failed = reduce(
        or_, [raw_cols[name].isNotNull() & fields[name].isNull() for name in typed_cols]
    )
    reason = coalesce(parse_error, when(cast_failed, "bad_value"))
    is_valid = col("reject_reason").isNull()
    return evaluate_once(df, "reject_reason", reason).select(
        *map(column, passthrough_cols),
        "reject_reason",
        *[when(is_valid, value).alias(name) for name, value in fields.items()],
    )
