"""Split a large task at batch boundaries so that its batches can be computed in parallel.

Batching is sequential, but skewed input can put a large share of the rows in a single task. The
work can still be parallelized because a block of rows has few possible entry offsets: the batch
left open by the previous block closes within the first batch's worth of rows. The steps are:

1. Summarize all blocks in parallel, computing the end state for each possible entry offset.
2. Scan these small summaries once per task to resolve each block's actual entry offset.
3. Tag each row with the number of the first batch in its *stretch*, defined as the whole batches
   that start in the same block.

Stretches can be processed independently and produce exactly the same batches as a sequential pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from docsink.functions.columns import floor_div
from docsink.operators.arrow import Chunks, map_chunks
from docsink.operators.cutting import Caps, find_batch_ends, cumulative_bytes
from docsink.operators.ordering import RowOrder
from docsink.storage import materialize

# Per entry offset: the position of the preceding row, the cumulative bytes before the offset, the
# number of batches closed in the rest of the block, and the open batch's document and byte counts.
_BLOCK_SUMMARY_COLUMNS = (
    "last_position",
    "bytes_before",
    "n_closed",
    "open_docs",
    "open_bytes",
)
_BOUNDARY_COLUMNS = ("last_carried", "carried_to", "own_first_batch")

_MIN_WIDENING_FACTOR = 4
_MAX_BLOCK_WIDTH = 2**62


def with_first_batch(df: DataFrame, order: RowOrder, limits: Caps) -> DataFrame:
    """Add a ``first_batch`` column that, together with the task, identifies each row's stretch.

    ``df`` must have a ``doc_bytes`` column. A task that fits in one block forms a single stretch
    and needs no extra work.
    """
    order = order.measured(df)
    max_task_rows = order.long_tasks.most_rows
    if not max_task_rows:
        return df.withColumn("first_batch", lit(0).cast("long"))

    # Larger blocks mean fewer summaries; the square root balances the cost of steps 1 and 2.
    block_rows = max(
        order.block_rows,
        math.isqrt(max_task_rows * min(limits.max_docs, max_task_rows)) // 8,
    )
    sizes_df = order.in_long_tasks(df.select(*order.columns, "doc_bytes"))
    block_id = floor_div(col(order.position), _block_width(sizes_df, order, block_rows))
    summaries_df = _summarize_blocks(
        sizes_df.withColumn("_block", block_id), order, limits
    )
    boundaries_df = materialize(
        _resolve_block_boundaries(summaries_df, order.task, limits), "stretch-borders"
    )

    is_carried_over = col(order.position) <= col("last_carried")
    first_batch = when(is_carried_over, col("carried_to")).otherwise(
        col("own_first_batch")
    )
    return (
        df.withColumn("_block", block_id)
        .join(boundaries_df, [order.task, "_block"], "left")
        .select(*df.columns, coalesce(first_batch, lit(0)).alias("first_batch"))
    )


def _block_width(df: DataFrame, order: RowOrder, block_rows: int) -> int:
    """Return the number of positions per block, widened beyond ``block_rows`` if they are sparse.

    The widening factor is bounded by the largest block's row count, so no merged block can exceed
    ``block_rows`` rows.
    """
    if order.long_tasks.density * _MIN_WIDENING_FACTOR > 1:
        return block_rows
    width = block_rows
    while width < _MAX_BLOCK_WIDTH:
        counts_df = df.groupBy(
            order.task, floor_div(col(order.position), width)
        ).count()
        widening_factor = block_rows // (
            counts_df.agg(F.max("count")).first()[0] or block_rows
        )
        if widening_factor < _MIN_WIDENING_FACTOR:
            break
        width = min(width * widening_factor, _MAX_BLOCK_WIDTH)
    return width


def _summarize_blocks(sizes_df: DataFrame, order: RowOrder, limits: Caps) -> DataFrame:
    keys = [order.task, "_block"]
    position_col = order.position

    def summarize(block: pa.Table) -> pa.Table:
        block = block.sort_by(position_col)
        summary = block.select(keys).slice(0, 1)
        offset_stats = summarize_block(
            block[position_col].to_numpy(), block["doc_bytes"].to_numpy(), limits
        )
        for name in _BLOCK_SUMMARY_COLUMNS:
            summary = summary.append_column(
                name, pa.array([offset_stats[name]], pa.list_(pa.int64()))
            )
        return summary

    summary_ddl = ", ".join(f"{name} ARRAY<BIGINT>" for name in _BLOCK_SUMMARY_COLUMNS)
    schema = f"{sizes_df.select(*keys).schema.toDDL()}, {summary_ddl}"
    return sizes_df.groupBy(*keys).applyInArrow(summarize, schema)


def summarize_block(
    positions: np.ndarray, doc_bytes: np.ndarray, limits: Caps
) -> dict[str, np.ndarray]:
    """Compute a sorted block's end state for each possible entry offset.

    The entry offset is the number of leading rows that belong to an earlier batch.
    """
    n_rows = len(doc_bytes)
    bytes_before = cumulative_bytes(doc_bytes)
    batch_ends = find_batch_ends(bytes_before, limits)
    is_closed = batch_ends <= n_rows
    # Use pointer jumping to follow each chain of batches to the final, open batch.
    open_start = np.where(is_closed, batch_ends, np.arange(n_rows + 1))
    n_closed = is_closed.astype(np.int64)
    while is_closed[open_start].any():
        open_start, n_closed = open_start[open_start], n_closed + n_closed[open_start]
    entry_offsets = np.arange(min(batch_ends[0], n_rows) + 1)
    return {
        "last_position": positions[entry_offsets - 1].astype(np.int64),
        "bytes_before": bytes_before[entry_offsets],
        "n_closed": n_closed[entry_offsets],
        "open_docs": n_rows - open_start[entry_offsets],
        "open_bytes": bytes_before[-1] - bytes_before[open_start[entry_offsets]],
    }


@dataclass
class TaskProgress:
    """A task's batching state between consecutive blocks."""

    batch_no: int = 0
    open_docs: int = 0
    open_bytes: int = 0
    first_batch: int = 0

    def cross(
        self, summary: dict[str, np.ndarray], limits: Caps
    ) -> tuple[int | None, int, int]:
        """Advance the state by one block and return that block's boundary.

        The tuple holds the position of the last row assigned to an earlier stretch (or None), the
        first batch of that stretch, and the first batch of the remaining rows' stretch.
        """
        prev_first_batch = self.first_batch
        entry_offset = 0
        if self.open_docs:
            bytes_before = summary["bytes_before"]
            byte_limit_offset = np.searchsorted(
                bytes_before, limits.max_bytes - self.open_bytes
            )
            entry_offset = int(min(limits.max_docs - self.open_docs, byte_limit_offset))
            if entry_offset >= len(bytes_before):
                self.open_docs += len(bytes_before) - 1
                self.open_bytes += int(bytes_before[-1])
                return (
                    int(summary["last_position"][-1]),
                    prev_first_batch,
                    prev_first_batch,
                )
            self.batch_no += 1
        self.first_batch = self.batch_no
        self.batch_no += int(summary["n_closed"][entry_offset])
        self.open_docs = int(summary["open_docs"][entry_offset])
        self.open_bytes = int(summary["open_bytes"][entry_offset])
        last_carried = (
            int(summary["last_position"][entry_offset]) if entry_offset else None
        )
        return last_carried, prev_first_batch, self.first_batch


def _resolve_block_boundaries(
    summaries_df: DataFrame, task_col: str, limits: Caps
) -> DataFrame:
    keys = [task_col, "_block"]

    def resolve_partition(chunks: Chunks) -> Chunks:
        current_task, progress = None, TaskProgress()
        for chunk in chunks:
            boundaries = []
            for row_idx, row_task in enumerate(chunk[task_col].to_pylist()):
                if row_task != current_task:
                    current_task, progress = row_task, TaskProgress()
                summary = {
                    name: chunk[name][row_idx].values.to_numpy()
                    for name in _BLOCK_SUMMARY_COLUMNS
                }
                boundaries.append(progress.cross(summary, limits))
            result = chunk.select(keys)
            for name, values in zip(_BOUNDARY_COLUMNS, zip(*boundaries)):
                result = result.append_column(name, pa.array(values, pa.int64()))
            yield result

    boundary_ddl = ", ".join(f"{name} BIGINT" for name in _BOUNDARY_COLUMNS)
    schema = f"{summaries_df.select(*keys).schema.toDDL()}, {boundary_ddl}"
    return map_chunks(
        summaries_df.repartition(task_col).sortWithinPartitions(*keys),
        resolve_partition,
        schema,
    )
