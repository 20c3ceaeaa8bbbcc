"""Compact document fingerprints for estimating the Jaccard similarity of two texts.

This is one-permutation MinHash (Li, Owen and Zhang, 2012): every shingle is hashed once, the
top bits of the hash select a bin, and each bin keeps its minimum hash. Empty bins are filled by
optimal densification (Shrivastava, 2017), and only the low bits of each bin are stored (Li and
König, 2010). Everything is a per-row column expression, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docsink.functions.columns import bind
from docsink.llm.text import shingle_at, shingle_starts, with_fields, words_of

# Random probes per empty bin. If all miss, few bins are occupied, so ranking them is cheap.
_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins`` values of ``bits`` bits each from lowercased word shingles.

    The defaults use 128 bytes and estimate similarity with a standard error of about 0.03.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bits must be 1, 2, 4, 8, 16 or 32")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two, and fill at least 64 bits")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of ``text``, packed into an array of 64-bit integers."""
        hashes = bind(words_of(lower(text)), self._sorted_hashes)
        return bind(bind(hashes, self._minima), self._packed)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints.

        Bins with different minima still collide with probability ``1 / 2 ** bits``. The estimate
        corrects for this bias, so unrelated texts score near 0. It is null if either input is null.
        """
        n_different = aggregate(
            zip_with(left, right, self._count_different), lit(0), lambda acc, n: acc + n
        )
        collision_prob = 2.0**-self.bits
        estimate = 1 - n_different / (self.bins * (1 - collision_prob))
        return bind(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _sorted_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = shingle_at(words, start, self.shingle_words)
            return shiftrightunsigned(xxhash64(*shingle), 1)

        return sort_array(
            transform(shingle_starts(words, self.shingle_words), hash_shingle)
        )

    def _bin(self, value: Column) -> Column:
        return shiftright(value, 64 - self.bins.bit_length()).cast("int")

    def _bins_since_previous(
        self, hashes: Column, value: Column, index: Column
    ) -> Column:
        return self._bin(value) - coalesce(self._bin(get(hashes, index - 1)), lit(-1))

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin, in bin order."""
        return F.filter(
            hashes, lambda value, i: self._bins_since_previous(hashes, value, i) > 0
        )

    def _by_bin(self, minima: Column) -> Column:
        """Return the minima as an array indexed by bin, filling the gaps with nulls."""

        def pad_with_nulls(value: Column, index: Column) -> Column:
            n_empty = self._bins_since_previous(minima, value, index) - 1
            return concat(array_repeat(lit(None).cast("long"), n_empty), array(value))

        return flatten(transform(minima, pad_with_nulls))

    def _densified(self, minima: Column, by_bin: Column, index: Column) -> Column:
        """Return a bin's minimum, or that of the first non-empty bin in its random probe sequence.

        A fallback value is rehashed with the empty bin's index. Otherwise, chance collisions would
        be correlated across all bins of a short text.
        """
        probes = [
            get(by_bin, F.hash(index, lit(attempt)).bitwiseAND(self.bins - 1))
            for attempt in range(_PROBES)
        ]
        ranked = transform(
            minima,
            lambda value: struct(
                xxhash64(index, self._bin(value)), value.alias("hash")
            ),
        )
        fallback = coalesce(*probes, array_min(ranked)["hash"])
        return coalesce(get(by_bin, index), xxhash64(fallback, index))

    def _packed(self, minima: Column) -> Column:
        n_lanes = 64 // self.bits

        def pack_bins(by_bin: Column, start: Column) -> Column:
            def append_bin(acc: Column, index: Column) -> Column:
                low_bits = self._densified(minima, by_bin, index).bitwiseAND(
                    2**self.bits - 1
                )
                return shiftleft(acc, self.bits).bitwiseOR(low_bits)

            return aggregate(
                sequence(start, start + n_lanes - 1), lit(0).cast("long"), append_bin
            )

        starts = sequence(lit(0), lit(self.bins - 1), lit(n_lanes))
        return bind(
            self._by_bin(minima),
            lambda by_bin: transform(starts, lambda i: pack_bins(by_bin, i)),
        )

    def _count_different(self, left: Column, right: Column) -> Column:
        difference = left.bitwiseXOR(right)
        if self.bits == 1:
            return bit_count(difference)
        shifted = (shiftrightunsigned(difference, shift) for shift in range(self.bits))
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        return bit_count(reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask))


def with_fingerprint(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``.

    A text shorter than the shingle size is treated as one shingle. Null, empty and blank texts
    share a fingerprint that differs from that of any other text. Rows are processed independently,
    so duplicates are preserved and empty input gives empty output. Other columns pass through,
    including nulls, but one named ``fingerprint`` is replaced.
    """
    return with_fields(
        docs, struct(fingerprinter.fingerprint("text").alias("fingerprint"))
    )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))
