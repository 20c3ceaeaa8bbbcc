"""Group documents into batches and build bulk requests from them.

With a :class:`RowOrder`, each task's rows are batched in position order. This costs one shuffle
and makes the result independent of how the input is stored or partitioned. Without one, each
Spark partition batches its own rows and is identified by the ``sender`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from docsink.functions.columns import floor_div, utf8_length
from docsink.operators.arrow import Chunks, map_chunks
from docsink.operators.cutting import Caps, split_into_batches, build_request_bodies
from docsink.operators.documents import with_action
from docsink.operators.ordering import RowOrder, with_rank
from docsink.operators.stretches import with_first_batch
from docsink.plans.names import (
    TYPELESS_SINCE_VERSION,
    bulk_path,
    check_index_name,
    check_index_type,
)


def assign_batches(
    documents: DataFrame, caps: Caps = Caps(), order: RowOrder | None = None
) -> DataFrame:
    """Add ``doc_bytes``, ``batch_no`` (zero-based per task) and ``pos`` (zero-based per batch).

    If ``doc_bytes`` is already present, ``doc`` can be omitted to avoid shuffling the text.
    """
    partitioned, task_col = partition_for_batching(documents, caps, order)

    def add_batch_numbers(chunks: Chunks) -> Chunks:
        for batches in split_into_batches(chunks, [task_col], caps):
            yield batches.numbered_rows().drop_columns("first_batch")

    passthrough_ddl = partitioned.drop("first_batch").schema.toDDL()
    return map_chunks(
        partitioned, add_batch_numbers, f"{passthrough_ddl}, batch_no BIGINT, pos INT"
    )


def assign_batches_by_count(
    df: DataFrame, bulk_actions: int, order: RowOrder
) -> DataFrame:
    """Add ``batch_no`` and ``pos`` with no byte limit, so documents need not be encoded."""
    return assign_batches_by_rank(with_rank(df, "_rank", order), "_rank", bulk_actions)


def assign_batches_by_rank(
    ranked: DataFrame, rank_col: str, bulk_actions: int
) -> DataFrame:
    """Replace a gapless rank column with ``batch_no`` and ``pos`` for fixed-size batches."""
    batch_size = Caps(bulk_actions).max_docs
    return ranked.withColumns(
        {
            "batch_no": floor_div(col(rank_col), batch_size),
            "pos": (col(rank_col) % batch_size).cast("int"),
        }
    ).drop(rank_col)


def measure_batches(
    documents: DataFrame, caps: Caps = Caps(), order: RowOrder | None = None
) -> DataFrame:
    """Return one row per batch with its task, ``batch_no``, ``n_docs`` and ``doc_bytes``."""
    sizes = _with_doc_bytes(documents).select(
        *(order.columns if order else []), "doc_bytes"
    )
    partitioned, task_col = partition_for_batching(sizes, caps, order)

    def compute_stats(chunks: Chunks) -> Chunks:
        for batches in split_into_batches(chunks, [task_col], caps):
            yield batches.measures(task_col)

    projected = partitioned.select(task_col, "first_batch", "doc_bytes")
    return map_chunks(
        projected, compute_stats, _batch_stats_schema(partitioned, task_col)
    )


def to_requests(
    documents: DataFrame,
    index: str,
    index_type: str | None = None,
    server_major: int = TYPELESS_SINCE_VERSION,
    caps: Caps = Caps(),
    order: RowOrder | None = None,
    members: Sequence[str] = (),
) -> DataFrame:
    """Build one bulk request row per batch.

    The result has the columns of :func:`measure_batches` plus ``body`` and ``url_path``. For each
    document in order, the body contains its action line, LF, the document and LF. Columns named
    in ``members`` are collected into a ``members`` array column with one struct per document.
    """
    check_index_name(index)
    check_index_type(index_type, server_major)
    partitioned, task_col = partition_for_batching(documents, caps, order)
    input_cols = [task_col, "first_batch", "doc_bytes", "action_line", "doc"]
    schema = f"{_batch_stats_schema(partitioned, task_col)}, body STRING"
    if members:
        input_cols.append(struct(*members).alias("member"))
        schema += (
            f", members ARRAY<{partitioned.select(*members).schema.simpleString()}>"
        )

    def build_requests(chunks: Chunks) -> Chunks:
        for batches in split_into_batches(chunks, [task_col], caps):
            bodies = build_request_bodies(batches.entries(), batches.bounds)
            requests = batches.measures(task_col).append_column("body", bodies)
            if members:
                requests = requests.append_column("members", batches.listed("member"))
            yield requests

    requests = map_chunks(
        with_action(partitioned).select(*input_cols), build_requests, schema
    )
    return requests.withColumn(
        "url_path", lit(bulk_path(index, index_type, server_major))
    )


def partition_for_batching(
    documents: DataFrame, caps: Caps, order: RowOrder | None
) -> tuple[DataFrame, str]:
    """Return documents partitioned and sorted for ``split_into_batches``, and the task column."""
    sized = _with_doc_bytes(documents)
    if order is None:
        sender_cols = {
            "sender": spark_partition_id(),
            "first_batch": lit(0).cast("long"),
        }
        return sized.withColumns(sender_cols), "sender"
    partition_cols = [order.task, "first_batch"]
    partitioned = with_first_batch(sized, order, caps).repartition(*partition_cols)
    return partitioned.sortWithinPartitions(*partition_cols, order.position), order.task


def _with_doc_bytes(documents: DataFrame) -> DataFrame:
    if "doc_bytes" in documents.columns:
        return documents
    return documents.withColumn("doc_bytes", utf8_length("doc"))


def _batch_stats_schema(df: DataFrame, task_col: str) -> str:
    task_ddl = df.select(task_col).schema.toDDL()
    return f"{task_ddl}, batch_no BIGINT, n_docs BIGINT, doc_bytes BIGINT"
