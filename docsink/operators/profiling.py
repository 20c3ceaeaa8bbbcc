"""Profile an input's ids, document sizes and batch limits before a large load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from docsink.functions.columns import digest, utf8_length
from docsink.operators.batching import measure_batches
from docsink.operators.cutting import Caps
from docsink.operators.ordering import RowOrder
from docsink.operators.skew import estimate_frequent_values
from docsink.storage import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8% in 12 KB.
_DISTINCT_SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def compare_batch_limits(
    sizes: DataFrame, order: RowOrder, candidates: Sequence[Caps]
) -> DataFrame:
    """Report request counts by flush trigger and maximum request sizes for each set of limits.

    ``sizes`` must have the order's columns and ``doc_bytes``, and is computed only once.
    """
    sizes = materialize(sizes, "sizes")
    order = order.measured(sizes)

    def summarize_batches(caps: Caps) -> DataFrame:
        hit_byte_limit = col("doc_bytes") >= caps.max_bytes
        hit_doc_limit = col("n_docs") >= caps.max_docs
        return measure_batches(sizes, caps, order).agg(
            lit(caps.bulk_actions).alias("bulk_actions"),
            lit(caps.bulk_size).cast("long").alias("bulk_size"),
            count("*").alias("n_requests"),
            count_if(hit_byte_limit).alias("by_bytes"),
            count_if(hit_doc_limit & ~hit_byte_limit).alias("by_count"),
            count_if(~hit_doc_limit & ~hit_byte_limit).alias("by_end"),
            coalesce(F.max("n_docs"), lit(0)).alias("max_docs"),
            coalesce(F.max("doc_bytes"), lit(0)).alias("max_bytes"),
        )

    return reduce(DataFrame.union, map(summarize_batches, candidates))


def get_largest_documents(sizes: DataFrame, order: RowOrder, top_n: int) -> DataFrame:
    """Return the top rows by ``doc_bytes`` with a 1-based ``size_rank``; row order breaks ties."""
    sort_cols = [desc("doc_bytes"), *order.columns]
    largest = sizes.orderBy(*sort_cols).limit(top_n)
    return largest.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("size_rank"), "*"
    )


def find_duplicate_ids(
    documents: DataFrame, id_column: str, order: RowOrder
) -> DataFrame:
    """Return each duplicate id with ``n_rows``, ``n_tasks``, ``n_versions`` and ``contested``.

    ``contested`` flags a write conflict: the id's latest document differs between tasks, so the
    indexed version would depend on which task finishes last.
    """
    versions = (
        documents.where(col(id_column).isNotNull())
        .groupBy(id_column, order.task, digest("doc").alias("version"))
        .agg(count("*").alias("n_rows"), F.max(order.position).alias("last_position"))
    )
    versions = materialize(versions, "id-versions")
    per_task = versions.groupBy(id_column, order.task).agg(
        F.sum("n_rows").alias("n_rows"),
        max_by("version", "last_position").alias("last_word"),
    )
    per_id = per_task.groupBy(id_column).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_tasks"),
        (F.min("last_word") != F.max("last_word")).alias("contested"),
    )
    version_counts = versions.groupBy(id_column).agg(
        count_distinct("version").alias("n_versions")
    )
    return (
        per_id.where("n_rows > 1")
        .join(version_counts, id_column)
        .select(id_column, "n_rows", "n_tasks", "n_versions", "contested")
    )


def estimate_index_sizes(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Estimate the document count after a load for each candidate id column, in a single pass."""
    estimates = []
    for name in id_columns:
        value = col(name)
        if isinstance(df.schema[name].dataType, TimestampType):
            value = unix_millis(value)
        hashed = when(value.isNotNull(), xxhash64(value))
        sketch = hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)
        estimates.append(
            struct(
                lit(name).alias("id_column"),
                count("*").alias("n_rows"),
                count_if(value.isNull()).alias("n_without_id"),
                hll_sketch_estimate(sketch).alias("est_ids"),
            )
        )
    return (
        df.agg(array(*estimates).alias("estimates"))
        .select(inline("estimates"))
        .withColumn("est_docs", col("est_ids") + col("n_without_id"))
    )


def estimate_hot_ids(
    df: DataFrame, id_columns: Sequence[str], share: float
) -> DataFrame:
    """Return ``id_column``, ``doc_id`` and ``est_writes`` for ids in over ``share`` of the rows.

    The error in the estimates, and therefore in the cutoff, is below 0.05% of the row count.
    """
    return (
        estimate_frequent_values(df, id_columns)
        .where(col("est_rows") > share * df.count())
        .select(
            col("column_name").alias("id_column"),
            col("value").cast("string").alias("doc_id"),
            col("est_rows").alias("est_writes"),
        )
    )


def estimate_size_percentiles(
    documents: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``n_docs``, ``max_bytes`` and approximate percentiles like ``p50_bytes`` per index."""
    doc_bytes = utf8_length("doc")
    quantiles = [percent / 100 for percent in percentiles]
    size_stats = documents.groupBy("index_name").agg(
        count("*").alias("n_docs"),
        F.max(doc_bytes).alias("max_bytes"),
        percentile_approx(doc_bytes, quantiles, _PERCENTILE_ACCURACY).alias("sizes"),
    )
    percentile_cols = {
        f"p{percent}_bytes": col("sizes")[i] for i, percent in enumerate(percentiles)
    }
    return size_stats.withColumns(percentile_cols).drop("sizes")
