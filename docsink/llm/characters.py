"""Represent texts as code point arrays for vectorized feature hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from docsink.operators.arrow import release_memory

# Intermediate arrays use up to about 100 bytes per character in a batch.
CHARS_PER_BATCH = 200_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Characters:
    """A batch of texts concatenated into one code point array, with newlines around each text."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n" + "\n".join(texts) + "\n"
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.starts = np.cumsum([1, *(len(text) + 1 for text in texts)])[:-1]
        self._present = np.flatnonzero(np.bincount(self.points))

    def map(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``function`` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._present[-1] + 1, dtype)
        lookup[self._present] = [
            function(chr(code_point)) for code_point in self._present
        ]
        return lookup[self.points]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def lowercase_code_point(character: str) -> int:
    """Lowercase a character to a single code point, so that offsets are preserved."""
    return ord(character.lower()[0])


def is_mark(character: str) -> bool:
    """Return whether a character is a combining mark, such as an accent or vowel sign."""
    return unicodedata.category(character)[0] == "M"


def extend_hash(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Update each 64-bit string hash with one more code point. Use the top bits of the result."""
    return (hashes + code_points) * _MULTIPLIER


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the top bits of each hash as an index into a table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def batch_texts(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Batch consecutive texts by character count, treating nulls as empty strings."""
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text or "")
        n_chars += len(batch[-1]) + 1
        if n_chars >= CHARS_PER_BATCH:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def predict_in_batches(
    predict: Callable[[list[str]], pa.Array],
    return_type: pa.DataType,
    text: Column | str,
) -> Column:
    """Apply ``predict`` to a text column in batches, using an Arrow UDF."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        batches = batch_texts(text.as_py() for text in texts)
        predictions = pa.concat_arrays(
            [pa.array([], return_type), *map(predict, batches)]
        )
        release_memory()
        return predictions

    return arrow_udf(predict_batch, from_arrow_type(return_type))(text)
