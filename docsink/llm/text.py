"""Column expressions for words and shingles, and helpers for safely adding result columns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from docsink.functions.columns import evaluate_once

# A run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return coalesce(text, lit(""))


def words_of(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize ``text`` into an array of words; null gives an empty array."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``."""
    return size(words_of(text)).cast("long")


def shingle_starts(words: Column, length: int) -> Column:
    """Return the start index of each ``length``-word shingle, or ``[0]`` for too few words."""
    return sequence(lit(0), greatest(size(words) - length, lit(0)))


def shingle_at(words: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` words beginning at ``start``, padded with nulls past the end.

    Avoids ``slice``, which copies the whole array inside a lambda and is quadratic on long texts.
    """
    return [get(words, start + offset if offset else start) for offset in range(length)]


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    temp_col = temp_column_name()
    evaluated = evaluate_once(df, temp_col, struct_col)
    fields = evaluated.schema[temp_col].dataType.names
    return evaluated.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
