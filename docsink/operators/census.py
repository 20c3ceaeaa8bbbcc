"""Profile JSON field types to find conflicts, since a search server allows one type per field."""

from __future__ import annotations

import json
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace

from docsink.operators.arrow import Chunks, map_chunks

_JSON_KINDS = {
    dict: "object",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "fraction",
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_VALID_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_BRACKET_OR_TEXT = re.compile(
    rf'[\[\]{{}}]|(?:[^\[\]{{}}"]++|{_STRING_PATTERN})++', re.DOTALL
)


def profile_field_types(lines: DataFrame, json_col: str) -> DataFrame:
    """Count the lines containing each field path and type in the JSON objects of ``json_col``.

    Returns ``field_path``, ``json_kind``, ``n_lines`` and ``in_conflict``. Paths are dot-separated
    to any depth, and array elements count under the array's own path. Spark has no function to
    traverse JSON with an unknown schema, so lines are normalized to their shapes and counted,
    and each distinct shape is traversed once in Python.
    """
    shapes = (
        lines.groupBy(_normalize_json_values(col(json_col)).alias("shape"))
        .count()
        .dropna()
    )
    return (
        map_chunks(
            shapes, _count_field_types, "field_path STRING, json_kind STRING, n BIGINT"
        )
        .groupBy("field_path", "json_kind")
        .agg(F.sum("n").alias("n_lines"))
        .withColumn(
            "in_conflict", count("*").over(Window.partitionBy("field_path")) > 1
        )
    )


def _normalize_json_values(text: Column) -> Column:
    """Empty the string values and shorten the numbers in ``text``, keeping valid JSON valid."""
    string_value_pattern = (
        rf'(?s)("){_VALID_CONTENT}(")(?![ \t\r\n]*+:)|({_STRING_PATTERN})'
    )
    digits_pattern = rf'(?s)\G((?:[^"1-9]++|{_STRING_PATTERN})*+)[0-9]++'
    return regexp_replace(
        regexp_replace(text, string_value_pattern, "$1$2$3"), digits_pattern, r"$1\1"
    )


def _count_field_types(chunks: Chunks) -> Chunks:
    for chunk in chunks:
        counts = Counter()
        for shape, n_lines in zip(
            chunk["shape"].to_pylist(), chunk["count"].to_pylist()
        ):
            try:
                root = _decode(shape)
            except ValueError:
                continue
            counts.update(dict.fromkeys(_collect_typed_paths(root), n_lines))
        # An escaped key may contain a lone surrogate, which UTF-8 cannot encode.
        paths = [path.encode(errors="replace") for path, _ in counts]
        yield pa.record_batch(
            {
                "field_path": pa.array(paths, pa.string()),
                "json_kind": pa.array([kind for _, kind in counts], pa.string()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )


def _collect_typed_paths(root: object) -> set[tuple[str, str]]:
    typed_paths = set()
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        if isinstance(value, list):
            stack += [(path, element) for element in value]
        elif value is not None:
            typed_paths.add((path, _JSON_KINDS[type(value)]))
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
    return typed_paths


def _decode(text: str) -> object:
    """Parse JSON of any depth one level at a time, avoiding the decoder's recursion limit."""
    levels: list[tuple[list[str], list]] = [([], [])]
    for token in _BRACKET_OR_TEXT.findall(text):
        if token in ("[", "{"):
            levels.append(([], []))
        levels[-1][0].append(token)
        if token in ("]", "}") and len(levels) > 1:
            value = _decode_level(*levels.pop())
            levels[-1][0].append(" NaN ")
            levels[-1][1].append(value)
    return _decode_level(*levels[-1])


def _decode_level(tokens: list[str], nested_values: list) -> object:
    """Parse one nesting level, replacing ``NaN`` placeholders with ``nested_values`` in order."""
    nested_values.reverse()

    def resolve_placeholder(constant: str) -> object:
        if not nested_values:
            raise ValueError(f"{constant} is not standard JSON")
        return nested_values.pop()

    return json.loads("".join(tokens), parse_constant=resolve_placeholder)
