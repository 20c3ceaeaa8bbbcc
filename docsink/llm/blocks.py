"""Dictionary-encoded text blocks that pre-aggregate words before a shuffle.

A block stores its distinct words and a dictionary index (*slot*) for every token. Each word is
therefore shuffled once per block regardless of frequency, and tokens compress to about 11 bits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docsink.operators.arrow import Chunks, map_chunks

GroupFunction = Callable[[pa.Table], Chunks]

# Per-row overhead, in tokens, added to the block size so that empty texts cannot exhaust memory.
ROW_POSITIONS = 16
# Characters counted as one token when sizing texts with very long words.
_POSITION_CHARS = 16
_MAX_WORDS = 500_000


@dataclass(frozen=True)
class Block:
    """Concatenated texts: ``slots`` indexes into ``words``, sorted by descending frequency.

    Each text has one entry in ``kept`` and in ``lengths``. ``number`` is unique within a stage,
    but the assignment of texts to blocks is nondeterministic, so blocks must be materialized.
    """

    number: int
    kept: pa.Array
    lengths: np.ndarray
    words: pa.Array
    slots: np.ndarray


def iter_blocks(
    chunks: Chunks, tokenize: Callable[[str], list[str]], size: int
) -> Iterator[Block]:
    """Group ``kept`` and ``text`` rows into blocks, flushing each once it reaches ``size``."""
    block_ids = block_numbers()
    builder = _BlockBuilder()
    for chunk in chunks:
        start = 0
        for end, text in enumerate(chunk["text"], 1):
            builder.add(text.as_py() or "", tokenize)
            is_full = builder.is_full(size)
            if is_full or end == chunk.num_rows:
                # Copy the values, since a slice would keep the chunk's texts in memory.
                builder.kept.append(chunk["kept"].take(np.arange(start, end)))
                start = end
            if is_full:
                yield builder.finish(next(block_ids))
                builder = _BlockBuilder()
    if builder.kept:
        yield builder.finish(next(block_ids))


def block_numbers() -> Iterator[int]:
    """Generate block ids that are unique across all tasks in the stage."""
    return count(TaskContext.get().partitionId() << 32)


def sort_by_frequency(
    words: pa.Array, word_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Sort words by descending frequency and remap their ids, since small ids compress best."""
    frequency = np.zeros(len(words), np.int64)
    np.add.at(frequency, word_ids, 1)
    sort_keys = [("n", "descending"), ("word", "ascending")]
    sort_order = pc.sort_indices(pa.table({"n": frequency, "word": words}), sort_keys)
    return (
        words.take(sort_order),
        np.argsort(sort_order.to_numpy()).astype(np.int32)[word_ids],
    )


class _BlockBuilder:
    def __init__(self) -> None:
        self.kept: list[pa.Array] = []
        self._slot_of: dict[str, int] = defaultdict(count().__next__)
        self._slots: list[np.ndarray] = []
        self._size = 0

    def add(self, text: str, tokenize: Callable[[str], list[str]]) -> None:
        words = tokenize(text)
        self._slots.append(
            np.fromiter(map(self._slot_of.__getitem__, words), np.int32, len(words))
        )
        self._size += max(len(words), len(text) // _POSITION_CHARS) + ROW_POSITIONS

    def is_full(self, size: int) -> bool:
        return self._size >= size or len(self._slot_of) >= _MAX_WORDS

    def finish(self, block_id: int) -> Block:
        words = pa.array(list(self._slot_of), pa.string())
        self._slot_of.clear()
        lengths = np.array(list(map(len, self._slots)))
        word_ids = np.concatenate(self._slots)
        self._slots.clear()
        return Block(
            block_id,
            pa.concat_arrays(self.kept),
            lengths,
            *sort_by_frequency(words, word_ids),
        )


def map_groups(
    df: DataFrame, key: str, function: GroupFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``function`` to each group, like ``groupBy(key).applyInArrow``.

    Requires an integer key and groups of bounded size. Results can be large, so they are
    streamed through :func:`map_chunks`.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_chunks(grouped, partial(_apply_per_group, key, function), schema)


def map_blocks(
    df: DataFrame, function: GroupFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``function`` per ``block``, like :func:`map_groups`, for input that is cheap to rescan.

    Blocks are few and large, so they are range-partitioned; hash partitioning would cause skew.
    """
    grouped = df.repartitionByRange("block").sortWithinPartitions("block")
    return map_chunks(grouped, partial(_apply_per_group, "block", function), schema)


def _apply_per_group(key: str, function: GroupFunction, chunks: Chunks) -> Chunks:
    runs = (
        chunk[start:end]
        for chunk in chunks
        for start, end in equal_runs(chunk[key].to_numpy())
    )
    for _, group in groupby(runs, lambda run: run[key][0].as_py()):
        yield from function(pa.Table.from_batches(list(group)))


def equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` offsets of each run of equal values."""
    return pairwise(run_bounds(values))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def as_lists(
    values: pa.Array | np.ndarray, offsets: np.ndarray | None = None
) -> pa.Array:
    """Split ``values`` into a list array at ``offsets``, defaulting to a single list."""
    offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, skipping null lists."""
    return pc.list_flatten(lists).to_numpy()


def pack(values: np.ndarray) -> bytes:
    """Encode mostly small integers as varints, with one zstd frame per 7-bit plane, low first."""
    frames = []
    while not frames or len(values):
        has_more = values > 127
        plane = (values & 127).astype(np.uint8) | has_more.view(np.uint8) << 7
        frames.append(pa.compress(plane, "zstd", asbytes=True))
        values = values[has_more] >> 7
    return b"".join(frames)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode the integers encoded by :func:`pack`."""
    planes = np.frombuffer(pa.input_stream(packed.as_buffer(), "zstd").read(), np.uint8)
    n_values = np.count_nonzero(planes <= 127)
    values = (planes[:n_values] & 127).astype(np.int32)
    pending = np.flatnonzero(planes[:n_values] > 127)
    planes = planes[n_values:]
    shift = 7
    while len(pending):
        plane = planes[: len(pending)]
        planes = planes[len(pending) :]
        values[pending] |= (plane & 127).astype(np.int32) << shift
        pending, shift = pending[plane > 127], shift + 7
    return values
