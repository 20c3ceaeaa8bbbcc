"""Send documents as bulk requests from the executors and return delivery receipts.

Tasks never raise on a failed request, because Spark would retry the task and resend all its
earlier requests. Instead, the task stops sending and records the failure in its receipts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docsink.operators.arrow import Chunks, map_chunks
from docsink.operators.batching import partition_for_batching
from docsink.operators.cutting import (
    Batches,
    Caps,
    split_into_batches,
    build_request_bodies,
)
from docsink.operators.documents import with_action, with_id_column
from docsink.operators.ordering import RowOrder
from docsink.sinks.client import THROTTLED, Client, Delivery, Endpoint, Request

RECEIPT_COLUMNS = {
    "batch_no": "BIGINT",
    "pos": "INT",
    "outcome": "STRING",
    "attempts": "INT",
    "waited_ms": "BIGINT",
    "error": "STRING",
    "n_docs": "BIGINT",
    "n_resent": "BIGINT",
    "item_status": "INT",
    "error_type": "STRING",
    "accepted": "BOOLEAN",
}
UNSENT = "unsent"

_SUMMED_COLUMNS = ("n_docs", "n_resent", "n_superseded", "doc_bytes")
_REQUEST_COLUMNS = (
    "index_name",
    "batch_no",
    "pos",
    "outcome",
    "attempts",
    "waited_ms",
    "error",
)


def send_documents(
    documents_df: DataFrame,
    endpoint: Endpoint,
    get_bulk_path: Callable[[str], str],
    limits: Caps = Caps(),
    order: RowOrder | None = None,
    keep_going: bool = False,
    per_document: bool = True,
) -> DataFrame:
    """POST each ``doc`` to the bulk path for its ``index_name`` and append receipt columns.

    A receipt has request-level ``batch_no``, ``outcome``, ``attempts``, ``waited_ms`` and
    ``error``, and document-level ``pos``, ``item_status``, ``error_type`` and ``accepted``.
    If ``per_document`` is False, each request's accepted documents are aggregated into one row,
    with counts in ``n_docs`` and ``n_resent``; only the other rows keep document-level values.

    Throttled documents are retried; rejected ones are not. After a failed request, the task's
    remaining batches are marked 'unsent' unless ``keep_going`` is set. If a row's ``stop`` column
    is true, its batch and all later batches in the task are also marked 'unsent'.

    Every action on the result sends the documents, so materialize it once and read that back. A
    task holds one Arrow batch and has one request in flight. There is no shuffle without ``order``.
    """
    partitioned_df, task_col = partition_for_batching(
        with_id_column(documents_df), limits, order
    )

    def send_partition(chunks: Chunks) -> Chunks:
        with Client(endpoint) as client:
            sender = BulkSender(client, get_bulk_path, task_col, keep_going)
            for batches in split_into_batches(chunks, [task_col, "index_name"], limits):
                receipts = sender.send(batches).drop_columns(
                    ["first_batch", "action_line"]
                )
                yield (
                    receipts
                    if per_document
                    else _aggregate_by_request(receipts, batches.bounds, task_col)
                )

    passthrough_ddl = partitioned_df.drop("first_batch").schema.toNullable().toDDL()
    receipt_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in RECEIPT_COLUMNS.items()
    )
    return map_chunks(
        with_action(partitioned_df), send_partition, f"{passthrough_ddl}, {receipt_ddl}"
    )


class _BulkItems:
    """Bulk entries for a group of batches, with each document's send count and latest status."""

    def __init__(self, batches: Batches):
        n_rows = batches.rows.num_rows
        self.entries = batches.entries()
        self.doc_ids = batches.rows["doc_id"]
        self.has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self.sends = np.zeros(n_rows, np.int32)
        self.status = np.zeros(n_rows, np.int32)
        self.error_type = np.full(n_rows, None, object)

    def body(self, row_indices: np.ndarray) -> bytes:
        return (
            build_request_bodies(self.entries.take(row_indices), [0, len(row_indices)])[
                0
            ]
            .as_buffer()
            .to_pybytes()
        )

    def note(self, row_indices: np.ndarray, reply: object) -> bool:
        """Record a bulk response's item results. Return whether each document had a valid item."""
        try:
            results = [item["index"] for item in reply["items"]]
            status = np.array([result["status"] for result in results], np.int32)
        except (KeyError, TypeError, ValueError):
            return False
        if len(status) != len(row_indices):
            return False
        self.status[row_indices] = status
        self.error_type[row_indices] = None
        for i in np.flatnonzero(status >= 300):
            error = results[i].get("error")
            self.error_type[row_indices[i]] = (
                error.get("type") if isinstance(error, dict) else error
            )
        return True

    def throttled(self, row_indices: np.ndarray) -> np.ndarray:
        """Return row indices to retry: throttled rows and later accepted writes to the same IDs.

        Replaying the later writes prevents a retried document from overwriting a newer version.
        """
        throttled_mask = self.status[row_indices] == THROTTLED
        if not throttled_mask.any():
            return row_indices[:0]
        retry_indices, throttled_ids = [], set()
        for i, doc_id, is_throttled in zip(
            row_indices, self.doc_ids.take(row_indices).to_pylist(), throttled_mask
        ):
            if is_throttled or (doc_id in throttled_ids and self.status[i] < 300):
                retry_indices.append(i)
            if is_throttled and doc_id is not None:
                throttled_ids.add(doc_id)
        return np.array(retry_indices)


@dataclass
class BulkSender:
    """Sends one Spark task's batches and checks every item in each bulk response."""

    client: Client
    path_of: Callable[[str], str]
    task: str
    keep_going: bool = False
    _stopped_tasks: set = field(default_factory=set)

    def send(self, batches: Batches) -> pa.RecordBatch:
        """Send each batch as one request and return the rows with receipt columns appended."""
        items = _BulkItems(batches)
        deliveries = []
        errors = []
        first_rows = batches.first_rows([self.task, "index_name"]).to_pylist()
        for first_row, batch_no, start, stop in zip(
            first_rows, batches.numbers, batches.bounds, batches.bounds[1:]
        ):
            task_id = first_row[self.task]
            if (
                "stop" in batches.rows.column_names
                and batches.rows["stop"][start:stop].true_count
            ):
                self._stopped_tasks.add(task_id)
            delivery = Delivery(UNSENT, 0, 0, None, None)
            error = None
            if task_id not in self._stopped_tasks:
                request = Request(
                    "POST",
                    self.path_of(first_row["index_name"]),
                    b"",
                    f"{task_id}/{batch_no}",
                )
                delivery = self._send_batch(request, items, np.arange(start, stop))
                error = (
                    None
                    if delivery.outcome == "delivered"
                    else delivery.describe(request)
                )
            if error and not self.keep_going:
                self._stopped_tasks.add(task_id)
            deliveries.append(delivery._replace(reply=None))
            errors.append(error)

        row_to_batch = np.repeat(np.arange(len(deliveries)), batches.n_docs)
        outcomes, attempts, waited_ms, _, _ = zip(*deliveries)
        receipt_columns = {
            "outcome": pa.array(outcomes, pa.string()).take(row_to_batch),
            "attempts": pa.array(attempts, pa.int32()).take(row_to_batch),
            "waited_ms": pa.array(waited_ms, pa.int64()).take(row_to_batch),
            "error": pa.array(errors, pa.string()).take(row_to_batch),
            "n_docs": pa.array(np.ones(len(row_to_batch), np.int64)),
            "n_resent": pa.array((items.sends > 1).astype(np.int64)),
            "item_status": pa.array(items.status, mask=items.status == 0),
            "error_type": pa.array(items.error_type, pa.string()),
            "accepted": pa.array(items.status // 100 == 2),
        }
        rows = batches.numbered_rows()
        for name, values in receipt_columns.items():
            rows = rows.append_column(name, values)
        return rows

    def _send_batch(
        self, request: Request, items: _BulkItems, row_indices: np.ndarray
    ) -> Delivery:
        """Send one batch, retrying throttled documents with backoff up to the retry limit."""
        delays = self.client.endpoint.retry.waits_ms()
        attempts = waited_ms = 0
        while True:
            is_idempotent = items.has_id[row_indices].all()
            delivery = self.client.call(
                request._replace(body=items.body(row_indices)), is_idempotent
            )
            items.sends[row_indices] += 1
            attempts = attempts + delivery.attempts
            waited_ms = waited_ms + delivery.waited_ms
            cumulative_delivery = delivery._replace(
                attempts=attempts, waited_ms=waited_ms
            )
            if delivery.outcome != "delivered":
                return cumulative_delivery
            if not items.note(row_indices, delivery.reply):
                return cumulative_delivery._replace(outcome="bad_reply")
            row_indices = items.throttled(row_indices)
            if len(row_indices) == 0:
                return cumulative_delivery
            delay_ms = next(delays, None)
            if delay_ms is None:
                return cumulative_delivery._replace(
                    outcome="exhausted", status=THROTTLED, reply=None
                )
            self.client.endpoint.sleep(delay_ms / 1000)
            waited_ms += delay_ms


def _aggregate_by_request(
    receipts: pa.RecordBatch, bounds: np.ndarray, task_col: str
) -> pa.RecordBatch:
    """Aggregate each request's accepted rows into its first accepted row, keeping other rows."""
    row_indices = np.arange(receipts.num_rows)
    accepted = receipts["accepted"].to_numpy(zero_copy_only=False)
    first_accepted = np.minimum.reduceat(
        np.where(accepted, row_indices, len(row_indices)), bounds[:-1]
    )
    group_indices = np.where(
        accepted, np.repeat(first_accepted, np.diff(bounds)), row_indices
    )
    output_indices = np.flatnonzero(group_indices == row_indices)
    masked_indices = pa.array(output_indices, mask=accepted[output_indices])

    def aggregate_column(name: str) -> pa.Array:
        if name in _SUMMED_COLUMNS:
            return pa.array(
                np.bincount(group_indices, receipts[name])[output_indices],
                receipts[name].type,
            )
        is_group_column = name in (task_col, "accepted", *_REQUEST_COLUMNS)
        return receipts[name].take(
            output_indices if is_group_column else masked_indices
        )

    return pa.record_batch(
        {name: aggregate_column(name) for name in receipts.column_names}
    )
