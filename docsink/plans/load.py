"""Core load pipeline: validate, encode, send, check responses, publish and report.

Delivery to a cluster is at-least-once, because Spark retries a task when its executor is lost.
Writes with a document id are idempotent, but documents without one are duplicated on retry. An
index store commits only one attempt per task, so it provides exactly-once delivery.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, spark_partition_id

from docsink.errors import LoadFailed, LoadRefused, LoadStopped
from docsink.functions.columns import utf8_length
from docsink.operators.documents import to_documents
from docsink.operators.merge import get_latest_writes
from docsink.operators.ordering import RowOrder
from docsink.operators.sharding import partition_by_size
from docsink.plans.names import (
    bulk_path,
    check_index_name,
    check_index_type,
    is_valid_name,
)
from docsink.plans.options import LoadOptions
from docsink.plans.replace import new_generation
from docsink.plans.report import LoadReport
from docsink.sinks.delivery import RECEIPT_COLUMNS, send_documents
from docsink.sinks.target import Target, WriteMetadata
from docsink.storage import scratch_folder

log = logging.getLogger(__name__)

_RESERVED_COLUMNS = {
    *RECEIPT_COLUMNS,
    *("index_name", "sender", "stop", "n_superseded", "generated", "origin"),
}
# Approximate per-row overhead in a sort, excluding the document: the keys and the receipt.
_ROW_OVERHEAD_BYTES = 256


def load(
    df: DataFrame,
    target: Target,
    options: LoadOptions,
    order: RowOrder | None = None,
    *,
    keep: Sequence[str] = (),
    per_task: bool = False,
    run_time: datetime | None = None,
    stop_when: Column | None = None,
    report_folder: str | None = None,
) -> LoadReport:
    """Load a DataFrame with any schema into ``target``.

    Args:
        order: Row ordering used to resolve duplicate ids (last write wins). For an index store,
            the report is grouped by this ordering's tasks.
        keep: Additional columns to pass through to the receipts.
        per_task: If True, each task in ``order`` sends its own rows in position order, making
            requests deterministic. Otherwise each Spark partition sends its rows without a shuffle.
        run_time: Timestamp for the new generation in replace mode. Defaults to the current time.
        stop_when: A predicate on the ``order`` and ``keep`` columns. A task stops at the first
            matching row as if it had been aborted, without sending its partially filled request.
        report_folder: A new folder for the report. Per-task counts are written there eagerly, so
            reading them or saving the report does not rescan the receipts.

    Raises:
        LoadRefused: Validation failed and nothing was written.
        LoadFailed: Some documents were not accepted. Insert mode keeps the accepted ones; replace
            mode leaves the alias unchanged. Raised as ``LoadStopped`` if entire requests failed.
        SnapshotTimeout: A replace published its generation but could not drop the old ones.
    """
    documents_df = encode(df, options, [*(order.columns if order else ()), *keep])
    return load_documents(
        documents_df,
        target,
        options,
        order,
        per_task=per_task,
        run_time=run_time,
        stop_when=stop_when,
        report_folder=report_folder,
    )


def encode(df: DataFrame, options: LoadOptions, keep: Sequence[str] = ()) -> DataFrame:
    """Encode rows as ``doc``, with the ``keep`` columns and ``doc_id`` if ``options.id`` is set."""
    documents_df = to_documents(
        df,
        columns=options.columns,
        keep=keep,
        id=options.id,
        time_zone=options.time_zone,
        fill_null_for_empty_column=options.fill_null_for_empty_column,
        json_columns=options.json_columns,
    )
    return documents_df.drop("doc_id") if options.id is None else documents_df


def load_documents(
    documents_df: DataFrame,
    target: Target,
    options: LoadOptions,
    order: RowOrder | None = None,
    *,
    per_task: bool = False,
    run_time: datetime | None = None,
    stop_when: Column | None = None,
    report_folder: str | None = None,
) -> LoadReport:
    """Load pre-encoded rows with a single-line ``doc`` and optional ``doc_id``; see :func:`load`.

    Other columns are passed through to the receipts. An index store also persists a ``labels`` map
    column with each document and uses a numeric ``version`` column to resolve conflicting writes
    to the same id.
    """
    if conflicting_columns := sorted(
        _RESERVED_COLUMNS.intersection(documents_df.columns)
    ):
        raise LoadRefused(
            "columns",
            f"receipts have columns {conflicting_columns} of their own; rename these",
        )
    run = _LoadRun(target, options, order, per_task, report_folder)
    if stop_when is not None:
        documents_df = documents_df.withColumn("stop", stop_when)
    if options.mode == "insert":
        return run.send_to(documents_df, _resolve_write_index(target, options.index))
    with new_generation(
        target, options.index, run_time, options.max_snapshot_waiting_secs
    ) as generation:
        return run.send_to(documents_df, generation)


def load_routed(
    df: DataFrame,
    target: Target,
    options: LoadOptions,
    suffix: Column,
    order: RowOrder | None = None,
) -> LoadReport:
    """Insert each row into the index named by appending its ``suffix`` to ``options.index``.

    Each request targets a single index, and ids are unique only within an index. An initial pass
    validates the index names and computes their sizes, so that a larger load uses more tasks
    rather than larger ones.
    """
    if options.mode != "insert":
        raise LoadRefused("mode", "a load into several indices can only insert")
    run = _LoadRun(target, options, order)
    options = replace(options, columns=options.columns or df.columns)
    routed_df = df.withColumn("_index", concat(lit(options.index), suffix))
    documents_df = encode(
        routed_df, options, [*(order.columns if order else ()), "_index"]
    )
    documents_df = documents_df.withColumnRenamed("_index", "index_name")
    n_bytes = F.sum(utf8_length("doc") + _ROW_OVERHEAD_BYTES).alias("n_bytes")
    sizes_df = documents_df.groupBy("index_name").agg(n_bytes).persist()
    try:
        for index, _ in sizes_df.where(~is_valid_name(col("index_name"))).take(1):
            check_index_name(index)
        return run.send(documents_df, None, sizes_df)
    finally:
        sizes_df.unpersist()


def _resolve_write_index(target: Target, name: str) -> str:
    """Return the index to insert into: ``name`` itself, or its single index if it is an alias."""
    indices = target.resolve(name) or [name]
    if len(indices) > 1:
        raise LoadRefused(
            "index_name", f"{name!r} is an alias of several indices: {indices}"
        )
    return indices[0]


class _LoadRun:
    """A single load whose options have been validated against the target's server version."""

    def __init__(
        self,
        target: Target,
        options: LoadOptions,
        order: RowOrder | None,
        per_task: bool = False,
        report_folder: str | None = None,
    ):
        if per_task and order is None:
            raise LoadRefused("order", "sending per task needs a row order")
        self.target = target
        self.options = options
        self.order = order
        self.per_task = per_task
        self.report_folder = report_folder
        self.server_major = target.major_version()
        check_index_type(options.index_type, self.server_major)

    def send_to(self, documents_df: DataFrame, index: str) -> LoadReport:
        """Send all documents to one index."""
        return self.send(documents_df.withColumn("index_name", lit(index)), index)

    def send(
        self,
        documents_df: DataFrame,
        single_index: str | None,
        sizes_df: DataFrame | None = None,
    ) -> LoadReport:
        """Send each document to its ``index_name``, raising an error unless all are accepted.

        Multi-index loads require ``sizes_df``, which holds the ``n_bytes`` of each index.
        """
        target = self.target
        options = self.options
        order = self.order
        metadata = WriteMetadata(
            single_index, order, "doc_id" in documents_df.columns, options.unique_ids
        )
        build_path = partial(
            bulk_path, index_type=options.index_type, server_major=self.server_major
        )
        receipts = send_documents(
            self._arranged(documents_df, metadata, sizes_df),
            target.endpoint,
            build_path,
            options.caps,
            order if self.per_task else None,
            keep_going=options.keep_going,
            per_document=target.keeps_receipts,
        )
        paths = {single_index: build_path(single_index)} if single_index else {}
        task_col = (
            order.task
            if order and (self.per_task or target.keeps_receipts)
            else "sender"
        )
        report = LoadReport.of(
            target.record(receipts, metadata), paths, task_col, self.report_folder
        )
        log.info("loaded %s: %s", options.index, report.totals)
        if report.failed:
            folder = scratch_folder(documents_df.sparkSession, "dead-letters")
            report.receipts.where(~col("accepted")).write.parquet(folder)
            error_class = LoadStopped if report.has_stopped else LoadFailed
            raise error_class(replace(report, dead_letter_folder=folder))
        return report

    def _arranged(
        self,
        documents_df: DataFrame,
        metadata: WriteMetadata,
        sizes_df: DataFrame | None,
    ) -> DataFrame:
        may_have_duplicate_ids = metadata.has_ids and not metadata.unique_ids
        if may_have_duplicate_ids and self.order and not self.target.keeps_receipts:
            # Concurrent writes to a cluster can race, so deduplicate to the latest write per id.
            latest_df = get_latest_writes(
                documents_df, self.order.columns, ["index_name"]
            )
            documents_df = latest_df.withColumn(
                "n_superseded", col("n_writes") - 1
            ).drop("n_writes")
        if metadata.index is None:
            # Co-locate each index's rows so that bulk requests fill up. Spark would size the tasks
            # by compressed bytes, which greatly underestimates the size of the sorted documents.
            partitioned_df = partition_by_size(
                documents_df, "index_name", sizes_df, self._split_by(metadata)
            )
            documents_df = partitioned_df.sortWithinPartitions("index_name")
        return documents_df

    def _split_by(self, metadata: WriteMetadata) -> Sequence[Column | str]:
        """Return the keys used to split an index's rows across partitions.

        Without a row order, writes with the same id and input partition go to the same sender.
        """
        if self.order:
            return self.order.columns
        return [
            spark_partition_id(),
            coalesce("doc_id", "doc") if metadata.has_ids else "doc",
        ]
