"""Apply a Python function to each partition's Arrow batches."""

from __future__ import annotations

import threading
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Chunks = Iterator[pa.RecordBatch]

_STALL_SECS = 0.5
_MAX_PREFETCH_CHUNKS = 8


def map_chunks(
    df: DataFrame, transform: Callable[[Chunks], Chunks], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` without deadlocking when the output is about as large as the input."""
    return df.mapInArrow(partial(transform_with_prefetch, transform), schema)


def transform_with_prefetch(
    transform: Callable[[Chunks], Chunks], chunks: Chunks
) -> Chunks:
    """Yield the output of ``transform``, prefetching input whenever writing a batch stalls.

    A Python worker has one socket to its JVM and does not read while it writes. When the buffers
    in both directions are full, some Linux kernels drop the ACKs the write is waiting for until
    the worker reads again, which would deadlock the task. The JVM only sends input while it
    waits for output, so prefetching a few batches is enough.
    """
    prefetched: deque[pa.RecordBatch | None] = deque()

    def iter_input() -> Chunks:
        while (
            chunk := prefetched.popleft() if prefetched else next(chunks, None)
        ) is not None:
            yield chunk

    def prefetch_until(write_done: threading.Event) -> None:
        while len(prefetched) < _MAX_PREFETCH_CHUNKS and not write_done.wait(
            _STALL_SECS
        ):
            prefetched.append(next(chunks, None))

    with ThreadPoolExecutor(1) as pool:
        for result in transform(iter_input()):
            write_done = threading.Event()
            prefetch_future = pool.submit(prefetch_until, write_done)
            try:
                yield result
            finally:
                write_done.set()
            prefetch_future.result()
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool also trims the C heap, where NumPy allocates its arrays.
    pa.system_memory_pool().release_unused()
