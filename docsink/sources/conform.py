"""Normalize a DataFrame's column types to those the loader uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    ShortType,
    TimestampNTZType,
)

from docsink.functions.columns import column
from docsink.functions.nested import map_leaves
from docsink.functions.timestamps import to_instant

_CONVERTED_TYPES = (ByteType, ShortType, IntegerType, TimestampNTZType)


def conform(df: DataFrame, ntz_zone: str = "UTC") -> DataFrame:
    """Widen integers to 64 bits and interpret TIMESTAMP_NTZ values as local times in ``ntz_zone``.

    Nested values are converted too. All other types are unchanged; in particular, floats are
    not widened, since that would introduce spurious digits.
    """

    def convert(value: Column, data_type: DataType) -> Column:
        is_timestamp_ntz = isinstance(data_type, TimestampNTZType)
        return to_instant(value, ntz_zone) if is_timestamp_ntz else value.cast("long")

    return df.select(
        *[
            map_leaves(
                column(field.name), field.dataType, _CONVERTED_TYPES, convert
            ).alias(field.name)
            for field in df.schema
        ]
    )
