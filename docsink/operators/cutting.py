"""Split the Arrow record batches streaming through one Spark task into bulk request batches.

Each row is appended to the open batch before the limits are checked. If either is reached, the
batch closes and both counters reset. Each batch's start depends on the previous batch's end,
which a window function cannot express.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_BULK_ACTIONS = 1000
DEFAULT_BULK_SIZE = 5_242_880

_UNLIMITED_CAP = 2**62


@dataclass(frozen=True)
class Caps:
    """Batch limits: ``bulk_actions`` documents or ``bulk_size`` document bytes.

    A batch closes when it reaches either limit. The byte limit is soft: documents are never split
    or rejected. Set ``bulk_size`` to ``None`` to disable it.
    """

    bulk_actions: int = DEFAULT_BULK_ACTIONS
    bulk_size: int | None = DEFAULT_BULK_SIZE

    @property
    def max_docs(self) -> int:
        """The effective document limit; a batch holds at least one document."""
        return min(max(self.bulk_actions, 1), _UNLIMITED_CAP)

    @property
    def max_bytes(self) -> int:
        """The effective byte limit."""
        return (
            _UNLIMITED_CAP
            if self.bulk_size is None
            else min(max(self.bulk_size, 1), _UNLIMITED_CAP)
        )


@dataclass(frozen=True)
class Batches:
    """Consecutive complete batches: batch ``numbers[i]`` is ``rows[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    bounds: np.ndarray
    numbers: np.ndarray

    @property
    def n_docs(self) -> np.ndarray:
        """The number of rows in each batch."""
        return np.diff(self.bounds)

    def first_rows(self, columns: Sequence[str]) -> pa.RecordBatch:
        """Return the given columns of each batch's first row."""
        return self.rows.select(columns).take(self.bounds[:-1])

    def measures(self, task_col: str) -> pa.RecordBatch:
        """Return per-batch metrics: ``task_col``, ``batch_no``, ``n_docs`` and ``doc_bytes``."""
        doc_bytes = np.add.reduceat(self.rows["doc_bytes"].to_numpy(), self.bounds[:-1])
        columns = [
            self.first_rows([task_col])[task_col],
            self.numbers,
            self.n_docs,
            doc_bytes,
        ]
        return pa.record_batch(
            columns, names=[task_col, "batch_no", "n_docs", "doc_bytes"]
        )

    def listed(self, column: str) -> pa.Array:
        """Collect a column's values into one list per batch."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.rows[column]
        )

    def numbered_rows(self) -> pa.RecordBatch:
        """Return the rows with ``batch_no`` and ``pos``, the position within the batch."""
        positions = np.arange(self.rows.num_rows) - np.repeat(
            self.bounds[:-1], self.n_docs
        )
        return self.rows.append_column(
            "batch_no", pa.array(np.repeat(self.numbers, self.n_docs))
        ).append_column("pos", pa.array(positions, pa.int32()))

    def entries(self) -> pa.Array:
        """Return each row's bulk request entry: action line, LF, document, LF."""
        doc = self.rows["doc"]
        empty = pa.scalar("", doc.type)
        line_feed = pa.scalar("\n", doc.type)
        return pc.binary_join_element_wise(
            self.rows["action_line"], doc, empty, line_feed
        )


def build_request_bodies(entries: pa.Array, bounds: Sequence[int]) -> pa.Array:
    """Concatenate the entries between each pair of adjacent bounds into one request body."""
    groups = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries)
    return pc.binary_join(groups, pa.scalar("", entries.type))


def cumulative_bytes(doc_bytes: np.ndarray) -> np.ndarray:
    """Return each row's starting byte offset, followed by the total byte count."""
    return np.concatenate(([0], np.cumsum(doc_bytes)))


def find_batch_ends(byte_offsets: np.ndarray, caps: Caps) -> np.ndarray:
    """Return the exclusive end of a batch starting at each index of :func:`cumulative_bytes`.

    An end greater than the row count means the input ends before either limit is reached.
    """
    ends_by_count = np.arange(len(byte_offsets)) + caps.max_docs
    return np.minimum(
        ends_by_count, np.searchsorted(byte_offsets, byte_offsets + caps.max_bytes)
    )


def split_into_batches(
    chunks: Iterable[pa.RecordBatch], keys: Sequence[str], caps: Caps
) -> Iterator[Batches]:
    """Regroup ordered rows into complete batches, buffering only the last batch between chunks.

    Requires ``doc_bytes`` and ``first_batch`` columns. A batch also ends when ``keys`` or
    ``first_batch`` change, and numbering then restarts from ``first_batch``.
    """
    pending_rows, pending_batch_no = None, None
    for chunk in chunks:
        if chunk.num_rows == 0:
            continue
        rows = (
            chunk if pending_rows is None else pa.concat_batches([pending_rows, chunk])
        )
        starts, batch_numbers = _find_batch_starts(rows, keys, caps, pending_batch_no)
        if len(starts) > 1:
            yield Batches(
                rows.slice(0, starts[-1]),
                np.array(starts),
                np.array(batch_numbers[:-1]),
            )
        pending_rows = rows.slice(starts[-1])
        pending_batch_no = batch_numbers[-1]
    if pending_rows is not None:
        yield Batches(
            pending_rows,
            np.array([0, pending_rows.num_rows]),
            np.array([pending_batch_no]),
        )


def _find_batch_starts(
    rows: pa.RecordBatch, keys: Sequence[str], caps: Caps, pending_batch_no: int | None
) -> tuple[list[int], list[int]]:
    key_changed = np.zeros(rows.num_rows - 1, dtype=bool)
    for name in (*keys, "first_batch"):
        key_changed |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    ends = find_batch_ends(cumulative_bytes(rows["doc_bytes"].to_numpy()), caps)
    first_batch = rows["first_batch"].to_numpy()

    starts, batch_numbers, start = [], [], 0
    for group_end in [*(np.flatnonzero(key_changed) + 1), rows.num_rows]:
        is_resumed = start == 0 and pending_batch_no is not None
        batch_no = pending_batch_no if is_resumed else int(first_batch[start])
        while start < group_end:
            starts.append(start)
            batch_numbers.append(batch_no)
            start = int(min(ends[start], group_end))
            batch_no = batch_no + 1
    return starts, batch_numbers
