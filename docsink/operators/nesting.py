"""Denormalize tables into nested documents, since a search index cannot join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    row_number,
    sort_array,
    struct,
)

from docsink.operators.skew import join_lookup


def nest_parent(
    df: DataFrame, parents: DataFrame, key: str, name: str, row_id_cols: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of each row's parent as the struct ``name``, or null if unmatched.

    Hot parent keys are salted on ``row_id_cols`` to spread their rows across tasks.
    """
    parent_structs = parents.select(key, _non_key_struct(parents, key).alias(name))
    return join_lookup(df, parent_structs, key, row_id_cols).select(*df.columns, name)


def nest_children(df: DataFrame, children: DataFrame, key: str, name: str) -> DataFrame:
    """Add all of each row's children as the array ``name``, sorted by their columns, nulls first.

    The array is unbounded. Use :func:`nest_latest` if a key can have too many children for one
    document.
    """
    child_arrays = children.groupBy(key).agg(
        sort_array(collect_list(_non_key_struct(children, key))).alias(name)
    )
    return _join_child_arrays(df, child_arrays, key, name)


def nest_latest(
    df: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    how_many: int,
) -> DataFrame:
    """Add the ``columns`` of each row's latest children by ``order_by`` as the array ``name``.

    Spark limits each task to ``how_many`` rows per key before the shuffle, so hot keys do not
    cause skew.
    """
    newest_first = Window.partitionBy(key).orderBy(*map(desc_nulls_last, order_by))
    ranked_child = struct("_rank", struct(*columns).alias("child"))
    child_arrays = (
        children.withColumn("_rank", row_number().over(newest_first))
        .where(col("_rank") <= how_many)
        .groupBy(key)
        .agg(sort_array(collect_list(ranked_child))["child"].alias(name))
    )
    return _join_child_arrays(df, child_arrays, key, name)


def _non_key_struct(df: DataFrame, key: str) -> Column:
    return struct(*[name for name in df.columns if name != key])


def _join_child_arrays(
    df: DataFrame, child_arrays: DataFrame, key: str, name: str
) -> DataFrame:
    joined = df.join(child_arrays, key, "left")
    return joined.select(*df.columns, coalesce(name, array()).alias(name))
