"""Shard and partition input rows across senders."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from docsink.functions.columns import column, floor_div, sum_or_zero
from docsink.operators.batching import assign_batches_by_rank
from docsink.operators.ordering import RowOrder, sum_preceding, with_running_total
from docsink.operators.skew import MAX_BROADCAST_ROWS

# Target uncompressed size of the partition that each task sorts.
PARTITION_BYTES = 64 * 1024**2


def shard_by_id(
    df: DataFrame, id_column: str, order: RowOrder, n_shards: int, bulk_actions: int
) -> DataFrame:
    """Add ``shard``, ``batch_no`` and ``pos`` so that writes to the same id are sent in order.

    Rows are hash-partitioned by id, and rows without one are spread across shards. Each shard
    preserves input order. Ranks are computed per block, since a hot id can make a shard very large.
    """
    doc_id = col(id_column)
    shard_hash = when(doc_id.isNull(), xxhash64(*order.columns)).otherwise(
        xxhash64(doc_id)
    )
    sharded = df.withColumn("shard", pmod(shard_hash, lit(n_shards)).cast("int"))
    ranked = with_running_total(sharded, "_rank", lit(1), ["shard"], order.columns)
    return assign_batches_by_rank(ranked, "_rank", bulk_actions)


def shard_by_bytes(sizes: DataFrame, order: RowOrder, n_shards: int) -> DataFrame:
    """Add ``shard``, splitting the input into contiguous ranges of roughly equal byte size.

    Requires ``doc_bytes``. Rows are assigned by their starting byte offset, so no shard exceeds
    the average size by more than one document.
    """
    offsets = with_running_total(
        sizes, "_offset", col("doc_bytes"), [], order.columns, "_total"
    )
    shard = call_function("div", col("_offset") * n_shards, col("_total"))
    return offsets.select(*sizes.columns, shard.cast("int").alias("shard"))


def partition_by_size(
    df: DataFrame,
    key: str,
    key_sizes: DataFrame,
    split_by: Sequence[Column | str],
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Repartition by ``key`` into partitions of at most roughly ``partition_bytes``.

    ``key_sizes`` holds the total ``n_bytes`` per key and is read twice; keys must not be null.
    Keys get consecutive byte ranges, and the total range is divided into equal partitions, at
    least one per core. Small keys stay in one partition; larger ones are split by a hash of
    ``split_by``. Only the largest keys, up to the broadcast limit, get a range. Any other key has
    at most 1/100,000 of the total bytes and is hash-partitioned.
    """
    total_bytes = key_sizes.agg(sum_or_zero("n_bytes")).first()[0]
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(ceil(total_bytes / partition_bytes), n_cores)

    largest_first = [desc("n_bytes"), key]
    largest_keys = key_sizes.orderBy(*largest_first).limit(MAX_BROADCAST_ROWS)
    byte_range = struct(
        sum_preceding(col("n_bytes"), Window.orderBy(*largest_first)).alias("start"),
        col("n_bytes").alias("length"),
        (
            floor_div(F.sum("n_bytes").over(Window.partitionBy()), n_partitions) + 1
        ).alias("share"),
    )
    key_ranges = largest_keys.select(key, byte_range.alias("_stretch"))

    start, length, partition_width = (
        col(f"_stretch.{name}") for name in ("start", "length", "share")
    )
    hash_offset = pmod(xxhash64(*split_by), length)
    offset = start + when(length > partition_bytes // 4, hash_offset).otherwise(0)
    hash_partition = pmod(xxhash64(key), lit(n_partitions))
    partition = coalesce(
        call_function("div", offset, partition_width), hash_partition
    ).cast("int")
    return (
        df.join(broadcast(key_ranges), key, "left")
        .select(*map(column, df.columns), partition.alias("_partition"))
        .repartitionById(n_partitions, "_partition")
        .drop("_partition")
    )
