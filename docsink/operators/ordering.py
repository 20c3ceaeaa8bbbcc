"""Row ordering, and running totals that avoid shuffling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, spark_partition_id
from pyspark.sql.types import IntegralType, StringType

from docsink.functions.columns import floor_div
from docsink.operators.skew import broadcast_if_small
from docsink.storage import materialize

# Tasks with more rows than this are split into blocks; the rest are processed whole.
BLOCK_ROWS = 32_768
# Up to this many long tasks are selected with an IN filter, so the scan can skip the other tasks.
_MAX_NAMED_TASKS = 1_000


@dataclass(frozen=True)
class LongTasks:
    """Names and statistics of the tasks that exceed one block.

    ``names`` stays a DataFrame if there are too many to collect. ``most_rows`` is the row count of
    the longest task. ``density`` is the highest known ratio of a task's row count to its position
    span.
    """

    names: tuple | DataFrame = ()
    most_rows: int = 0
    density: float = 0.0


@dataclass(frozen=True)
class RowOrder:
    """The two columns that uniquely identify input rows and define their order.

    ``task`` identifies a row's input split, such as a task number or a file path, and ``position``
    is an integer that is unique within the task. Neither may be null. ``longest`` is an upper
    bound on the rows per task. It and ``long_tasks`` are computed on demand if not given.
    Steps over the same rows can reuse the result of :meth:`measured`.
    """

    task: str
    position: str
    longest: int | None = None
    block_rows: int = BLOCK_ROWS
    long_tasks: LongTasks | None = None

    @property
    def columns(self) -> list[str]:
        """The sort columns: task, then position."""
        return [self.task, self.position]

    def block(self) -> Column:
        """Return each row's block number. A block holds at most ``block_rows`` rows of a task."""
        return floor_div(col(self.position), self.block_rows)

    def measured(self, df: DataFrame) -> RowOrder:
        """Return this order with ``longest`` and ``long_tasks`` set from a scan of its columns."""
        if self.long_tasks is not None:
            return self
        if self.longest is not None and self.longest <= self.block_rows:
            return replace(self, long_tasks=LongTasks())
        stats = df.rollup(self.task).agg(
            (grouping(self.task) == 1).alias("is_total"),
            count("*").alias("n_rows"),
            F.min(self.position).alias("lowest"),
            F.max(self.position).alias("highest"),
        )
        stats = stats.toDF("name", *stats.columns[1:])
        stats = stats.where(col("is_total") | (col("n_rows") > self.block_rows))
        # Take two extra rows: the grand total, which sorts first, and one to detect too many tasks.
        top_stats = stats.orderBy("is_total", "n_rows", ascending=False).take(
            _MAX_NAMED_TASKS + 2
        )
        longest = _position_span(top_stats[0]) if top_stats else 0
        tasks = top_stats[1:]
        if longest <= self.block_rows or not tasks:
            return replace(self, longest=longest, long_tasks=LongTasks())

        is_simple_type = isinstance(
            stats.schema["name"].dataType, IntegralType | StringType
        )
        if is_simple_type and len(tasks) <= _MAX_NAMED_TASKS:
            names = tuple(task.name for task in tasks if task.name is not None)
        else:
            names = stats.where(~col("is_total")).select(col("name").alias(self.task))
            names = broadcast_if_small(materialize(names, "long-tasks"))
        density = max(task.n_rows / max(_position_span(task), 1) for task in tasks)
        return replace(
            self, longest=longest, long_tasks=LongTasks(names, tasks[0].n_rows, density)
        )

    def in_long_tasks(self, df: DataFrame) -> DataFrame:
        """Return the rows of tasks that exceed one block."""
        names = self.measured(df).long_tasks.names
        if isinstance(names, DataFrame):
            return df.join(names, self.task, "left_semi")
        return df.where(col(self.task).isin(*names))

    def in_short_tasks(self, df: DataFrame) -> DataFrame:
        """Return the rows of tasks that fit in one block."""
        names = self.measured(df).long_tasks.names
        non_null_df = df.where(col(self.task).isNotNull())
        if isinstance(names, DataFrame):
            return non_null_df.join(names, self.task, "left_anti")
        return non_null_df.where(~col(self.task).isin(*names))


def _position_span(stats: Row) -> int:
    """Return the number of positions from ``lowest`` to ``highest``, inclusive."""
    return 0 if stats.lowest is None else stats.highest - stats.lowest + 1


def with_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_by: Sequence[str],
    block_col: str,
    order_by: Sequence[str],
    total_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the sum of ``weight`` over preceding rows in the ``group_by`` group.

    Rows are ordered by ``block_col``, then ``order_by``; group and block columns must not be null.
    Each block is summed independently and only block totals are accumulated across the group, so
    the largest unit of work is one block. If given, ``total_col`` holds the group's total weight.
    """
    keys = [*group_by, block_col]
    group_window = Window.partitionBy(*group_by).orderBy(block_col)
    block_offsets = (
        df.groupBy(*keys)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_start", sum_preceding(col("_weight"), group_window))
    )
    if total_col:
        block_offsets = block_offsets.withColumn(
            total_col, F.sum("_weight").over(Window.partitionBy(*group_by))
        )
    offset = col("_start") + sum_preceding(
        weight, Window.partitionBy(*keys).orderBy(*order_by)
    )
    return (
        df.join(block_offsets.drop("_weight"), keys)
        .withColumn(output_col, offset)
        .drop("_start")
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    total_col: str | None = None,
) -> DataFrame:
    """Add a running total like :func:`with_offset`, for any distribution of ``order_by`` values.

    The blocks are Spark range partitions, which have roughly equal row counts. Their boundaries
    are sampled, so the partitions are materialized to keep them consistent in later steps.
    """
    ranges = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(ranges, "ranges")
    return with_offset(
        ranges, output_col, weight, group_by, "_range", order_by, total_col
    ).drop("_range")


def sum_preceding(weight: Column, window: WindowSpec) -> Column:
    """Return the running sum of ``weight`` over an ordered window, excluding the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(running_window) - weight


def with_rank(
    df: DataFrame, output_col: str, order: RowOrder, total_col: str | None = None
) -> DataFrame:
    """Add ``output_col``: a zero-based, consecutive row number within each task.

    If given, ``total_col`` holds the task's row count. Tasks that fit in one block use a plain
    window with a single shuffle. Only longer tasks are range-partitioned and materialized.
    """
    order = order.measured(df)
    if order.longest <= order.block_rows:
        return _with_window_rank(df, output_col, order, total_col)
    short_df = _with_window_rank(order.in_short_tasks(df), output_col, order, total_col)
    if not order.long_tasks.most_rows:
        return short_df
    long_df = order.in_long_tasks(df)
    long_df = with_running_total(
        long_df, output_col, lit(1), [order.task], [order.position], total_col
    )
    return long_df.unionByName(short_df)


def _with_window_rank(
    df: DataFrame, output_col: str, order: RowOrder, total_col: str | None
) -> DataFrame:
    task_window = Window.partitionBy(order.task).orderBy(order.position)
    ranked = df.withColumn(output_col, sum_preceding(lit(1), task_window))
    full_window = task_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ranked.withColumn(total_col, count("*").over(full_window))
        if total_col
        else ranked
    )
