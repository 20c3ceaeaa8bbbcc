"""Detect hot keys and mitigate join skew with salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 100_000
MAX_SALTS = 65_536
# Broadcasting this many narrow rows takes a few megabytes on each executor.
MAX_BROADCAST_ROWS = 100_000

_MAX_TRACKED_VALUES = 10_000
_SKETCH_GROUPS = 256


def estimate_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``est_rows`` for frequent non-null values.

    All ``columns`` must have the same type. A single pass builds fixed-size sketches, which are
    merged in groups rather than in one task. The estimation error is below 0.05% of the total row
    count, and any omitted value has fewer rows than that.
    """
    top_k = lit(_MAX_TRACKED_VALUES)
    sketches = df.groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("_group")).agg(
        *[
            call_function("approx_top_k", name, top_k, top_k).alias(name)
            for name in columns
        ]
    )
    return (
        sketches.unpivot([], list(columns), "column_name", "top")
        .select("column_name", inline("top"))
        .where(col("item").isNotNull())
        .groupBy("column_name", col("item").alias("value"))
        .agg(F.sum("count").alias("est_rows"))
    )


def find_hot_keys(
    key_counts: DataFrame, key: str, count_col: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the hot keys in ``key_counts`` with ``_salts``, the number of salt buckets for each.

    The result is limited to a broadcastable size. Any key dropped by that limit has at most
    1/100,000 of all rows.
    """
    hot_keys = key_counts.where(col(count_col) > rows_per_salt).orderBy(
        desc(count_col), key
    )
    n_salts = least(ceil(col(count_col) / rows_per_salt), lit(MAX_SALTS)).cast("int")
    return hot_keys.limit(MAX_BROADCAST_ROWS).select(key, n_salts.alias("_salts"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and broadcast it if small; otherwise let Spark plan the join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, row_id_cols: Sequence[str]
) -> DataFrame:
    """Run a left :func:`salted_join`, detecting hot keys from a count of the key column alone."""
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    return salted_join(
        df,
        lookup,
        key,
        find_hot_keys(key_counts, key, "_rows"),
        row_id_cols,
        how="left",
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    row_id_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join on ``key``, salting the keys returned by :func:`find_hot_keys`.

    Rows with a hot key are salted by a hash of ``row_id_cols``, and the key's lookup rows are
    replicated for every salt. Null keys never match and are also salted to avoid skew.
    """
    n_salts = coalesce("_salts", lit(1))
    n_row_salts = when(col(key).isNull(), MAX_SALTS).otherwise(n_salts)
    salted, replicated = (
        side.join(broadcast(hot_keys), key, "left") for side in (df, lookup)
    )
    salted = salted.withColumn("_salt", pmod(F.hash(*row_id_cols), n_row_salts))
    replicated = replicated.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt", "_salts")
