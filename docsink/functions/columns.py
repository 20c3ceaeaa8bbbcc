"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sha2,
    transform,
    unhex,
)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, without treating dots as field access."""
    return col(quote_identifier(name))


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive expression as a column that is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Producing the value with a generator prevents this by acting as an optimization barrier.
    """
    return rows.select("*", explode(array(value)).alias(name))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def utf8_length(text: Column | str) -> Column:
    """Return the size of ``text`` in UTF-8 bytes, as sent in a request."""
    return octet_length(text).cast("long")


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 hash of ``text``, to compare values without shuffling full text."""
    return unhex(sha2(text, 256))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    quotient = call_function("div", dividend, lit(divisor))
    return quotient - (dividend % divisor < 0).cast("long")


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def is_success(status: Column | str) -> Column:
    """Check whether an HTTP or item status code is 2xx."""
    return (col(status) if isinstance(status, str) else status).between(200, 299)
