"""Serialize JSON with the shortest round-trip representation of each float, on any Java version.

Before version 19, Java formats some very large and very small floats with extra digits, such
as 1.9999999999999998E23 for 2.0E23. The rare rows with such magnitudes are serialized with each
float wrapped in a marker object, and the markers are then replaced with shorter representations.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    concat_ws,
    element_at,
    format_string,
    length,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from docsink.functions.nested import any_leaf, contains_type, map_leaves

_FLOATS = (FloatType, DoubleType)
# All Java versions format values between these magnitudes identically.
_SAFE_MIN = 1e-7
_SAFE_MAX = {"float": 2.0**24, "double": 2.0**53}
# Candidate precisions, in significant digits. Trailing zeros are stripped afterwards.
_DIGITS = {"float": (6, 7, 8, 9), "double": (15, 16, 17)}


def to_json(value: Column, data_type: DataType, options: dict[str, str]) -> Column:
    """Serialize like Spark's ``to_json``, using the shortest representation of each float."""
    default_json = F.to_json(value, options)
    if not contains_type(data_type, _FLOATS):
        return default_json
    text = F.to_json(map_leaves(value, data_type, _FLOATS, _wrap), options)
    if field := _single_float_field(data_type):
        pattern = _marker_pattern(field.dataType) + r"[^}]*\}"
        text = regexp_replace(
            text, pattern, _shortest_repr(value[field.name], field.dataType)
        )
    else:
        for float_type in _FLOATS:
            if contains_type(data_type, (float_type,)):
                text = _unwrap_all(text, float_type())
    return when(any_leaf(value, data_type, _FLOATS, _is_extreme), text).otherwise(
        default_json
    )


def _single_float_field(data_type: DataType) -> StructField | None:
    """Return a struct's only float field if it is top-level, otherwise None.

    Such a field can be reformatted without a lambda, which preserves whole-stage codegen.
    """
    fields = data_type if isinstance(data_type, StructType) else ()
    matches = [field for field in fields if contains_type(field.dataType, _FLOATS)]
    return (
        matches[0]
        if len(matches) == 1 and isinstance(matches[0].dataType, _FLOATS)
        else None
    )


def _is_extreme(number: Column, data_type: DataType) -> Column:
    magnitude = F.abs(number)
    is_large = magnitude.between(_SAFE_MAX[data_type.typeName()], sys.float_info.max)
    return is_large | magnitude.between(math.ulp(0), _SAFE_MIN)


def _wrap(number: Column, data_type: DataType) -> Column:
    return when(
        number.isNotNull(), struct(number.alias(f"docsink:{data_type.typeName()}"))
    )


def _marker_pattern(data_type: DataType) -> str:
    return rf'\{{"docsink:{data_type.typeName()}":'


def _unwrap_all(text: Column, data_type: DataType) -> Column:
    """Replace all markers for ``data_type`` in a single expression, so wide schemas compile."""

    def reformat_segment(segment: Column, index: Column) -> Column:
        original = substring_index(segment, "}", 1)
        number = original.try_cast(data_type)
        formatted = when(
            _is_extreme(number, data_type), _shortest_repr(number, data_type)
        )
        suffix = substr(segment, length(original) + 2)
        return when(index == 0, segment).otherwise(
            concat(formatted.otherwise(original), suffix)
        )

    return array_join(
        transform(split(text, _marker_pattern(data_type)), reformat_segment), ""
    )


def _shortest_repr(number: Column, data_type: DataType) -> Column:
    """Format ``number`` at increasing precisions and return the first result that round-trips."""
    *lower_precisions, max_precision = _DIGITS[data_type.typeName()]
    nearest = format_string(
        " ".join(f"%1$.{digits - 1}e" for digits in lower_precisions), number
    )
    longest = format_string(f"%.{max_precision - 1}e", number)
    # At a power of two or near a rounding midpoint, the farther candidate may be the only one
    # that round-trips.
    towards_zero = regexp_replace(longest, r"\de", "e")
    mantissa = regexp_replace(longest, r"\de.*", "9").cast("decimal(17,16)")
    away_from_zero = concat_ws(
        "e", F.round(mantissa, max_precision - 2), substring_index(longest, "e", -1)
    )
    candidates = split(
        concat_ws(" ", nearest, towards_zero, away_from_zero, longest), " "
    )
    match_pos = array_position(candidates.cast(ArrayType(data_type)), number).cast(
        "int"
    )
    return regexp_replace(
        element_at(candidates, match_pos), r"(\.\d+?)0*e\+?(-?)0*", "$1E$2"
    )
