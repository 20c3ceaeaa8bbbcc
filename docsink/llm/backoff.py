"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

The model is a set of count tables, one per order, partitioned by the hash of the n-gram. Scoring
explodes the documents into n-grams, joins them to those tables partition by partition, and sums
the log scores per document. A task holds at most one partition of the model at a time.

N-grams are pre-aggregated per block (see :mod:`~docsink.llm.blocks`) before the shuffle, so
frequent ones do not become hot keys. Each block emits one row of arrays per target partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh64_intdigest

from docsink.functions.columns import sum_or_zero
from docsink.llm.blocks import (
    as_lists,
    block_numbers,
    equal_runs,
    flatten_lists,
    sort_by_frequency,
    map_blocks,
    map_groups,
    pack,
    run_bounds,
    unpack,
)
from docsink.llm.text import or_empty
from docsink.operators.arrow import Chunks, map_chunks
from docsink.storage import ScratchTables, materialize

# End-of-text token, also the context for a text's first word. No lowercased word can equal it.
BOUNDARY = "END"

_BLOCK_SCHEMA = (
    "block BIGINT, n_tokens BIGINT, lengths BINARY, words ARRAY<BIGINT>, slots BINARY"
)
_COUNTS_SCHEMA = "partition BIGINT, ngrams ARRAY<BIGINT>, counts ARRAY<BIGINT>"
_LOOKUP_SCHEMA = "block BIGINT, partition BIGINT, counts ARRAY<BIGINT>"
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Backoff:
    """Settings for n-grams of up to ``order`` lowercased words, with backoff factor ``alpha``.

    The other fields do not affect scores. A task holds ``block_bytes`` of text or about
    ``partition_ngrams`` n-grams at a time. Partitions are shuffled in ``waves`` sequential
    passes, which reduces the scratch space the executors need by that factor.
    """

    order: int = 3
    alpha: float = 0.4
    block_bytes: int = 10_000_000
    partition_ngrams: int = 1_000_000
    waves: int = 4

    def __post_init__(self) -> None:
        sizes = (self.order, self.block_bytes, self.partition_ngrams, self.waves)
        if min(sizes) < 1 or not 0 < self.alpha <= 1:
            raise ValueError(
                "alpha must be above 0 and at most 1, and all else positive"
            )


def backoff_scores(
    docs: DataFrame, corpus: DataFrame | None = None, backoff: Backoff = Backoff()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_score``, ``perplexity`` and ``n_backoffs`` per row.

    A token's score is the relative frequency of the longest known n-gram ending in it, multiplied
    by ``alpha`` for each longer unseen n-gram. Unigrams score (count + 1) / (total tokens + 1).
    Each ``text`` is tokenized into its words plus one end-of-text token, so a null or blank text
    has one token. Scores use the natural logarithm.

    Counts come from the ``text`` column of ``corpus``. If it is omitted, leave-one-out counts from
    ``docs`` are used; otherwise every n-gram would match itself and never back off.

    Every row is counted and produces one output row, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        doc_blocks = corpus_blocks = scratch.table(_tokenize(docs, backoff), "tokens")
        if corpus is not None:
            texts = corpus.select(lit(0).alias("doc_id"), "text")
            corpus_blocks = scratch.table(_tokenize(texts, backoff), "tokens")
        n_tokens = {
            df: df.agg(sum_or_zero("n_tokens")).first()[0]
            for df in {corpus_blocks, doc_blocks}
        }
        n_partitions = math.ceil(max(*n_tokens.values(), 1) / backoff.partition_ngrams)
        model = _Model(
            backoff, n_tokens[corpus_blocks], int(corpus is None), n_partitions
        )

        lookups = []
        for wave in range(min(backoff.waves, n_partitions)):
            counts = map_groups(
                model.explode(corpus_blocks, wave),
                "partition",
                model.count,
                _COUNTS_SCHEMA,
            )
            counts = scratch.table(counts, "ngram-counts")
            doc_ngrams = model.explode(doc_blocks, wave).drop("counts")
            combined = doc_ngrams.unionByName(counts, allowMissingColumns=True)
            lookups.append(
                scratch.table(
                    map_groups(
                        combined, "partition", _join_ngram_counts, _LOOKUP_SCHEMA
                    ),
                    "found",
                )
            )
            scratch.drop(counts)

        combined = doc_blocks.unionByName(
            reduce(DataFrame.union, lookups), allowMissingColumns=True
        )
        score_schema = StructType.fromDDL(
            "n_tokens BIGINT, log_score DOUBLE, n_backoffs BIGINT"
        )
        score_schema.add("doc_id", docs.select("doc_id").schema[0].dataType)
        scores = map_blocks(combined, model.sum_per_document, score_schema)
        perplexity = exp(-col("log_score") / col("n_tokens")).alias("perplexity")
        scores = scores.select(
            "doc_id", "n_tokens", "log_score", perplexity, "n_backoffs"
        )
        return materialize(scores, "backoff-scores")


def _tokenize(docs: DataFrame, backoff: Backoff) -> DataFrame:
    """Tokenize documents into one row per block, with its hashed ``words`` and ``doc_ids``."""

    def tokenize_chunks(chunks: Chunks) -> Chunks:
        block_ids = block_numbers()
        for chunk in chunks:
            cumulative_bytes = pc.binary_length(chunk["text"]).to_numpy().cumsum()
            for start, end in equal_runs(cumulative_bytes // backoff.block_bytes):
                yield _block_row(next(block_ids), chunk[start:end])

    texts = docs.select("doc_id", or_empty("text").alias("text"))
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "doc_ids", ArrayType(texts.schema[0].dataType)
    )
    return map_chunks(texts, tokenize_chunks, schema)


def _block_row(block_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(docs["text"].cast("string")), BOUNDARY, " "
    )
    tokens = pc.utf8_split_whitespace(pc.utf8_ltrim_whitespace(terminated))
    encoded = tokens.flatten().dictionary_encode()
    words, word_ids = sort_by_frequency(encoded.dictionary, encoded.indices.to_numpy())
    hashes = np.fromiter(
        map(xxh64_intdigest, np.asarray(words.cast(pa.binary()))), np.uint64
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "n_tokens": [len(word_ids)],
            "lengths": [pack(tokens.value_lengths().to_numpy())],
            "words": as_lists(hashes.view(np.int64)),
            "slots": [pack(word_ids)],
            "doc_ids": as_lists(docs["doc_id"]),
        }
    )


class _Tokens:
    """The decoded token sequence of one stored block."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.lengths = unpack(row["lengths"][0])
        self.starts = self.lengths.cumsum() - self.lengths
        self._hashes = (
            row["words"][0].values.to_numpy().view(np.uint64)[unpack(row["slots"][0])]
        )

    def ngrams(self, max_order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each order, a mask of the tokens that end such an n-gram, and the n-gram hashes."""
        hashes = self._hashes
        has_ngram = np.ones(len(self._hashes), bool)
        for order in range(1, max_order + 1):
            if order > 1:
                hashes = np.roll(hashes, 1)
                hashes ^= hashes >> np.uint64(29)
                hashes *= _HASH_MULTIPLIER
                hashes += self._hashes
            if order > 2:
                has_ngram = np.roll(has_ngram, 1)
                has_ngram[self.starts] = False
            yield order, has_ngram, hashes[has_ngram] if order > 2 else hashes


@dataclass(frozen=True)
class _Model:
    """An n-gram model over ``n_tokens`` tokens, with ``n_partitions`` partitions per order.

    ``left_out`` is subtracted from every count: 1 for leave-one-out scoring, otherwise 0.
    """

    backoff: Backoff
    n_tokens: int
    left_out: int
    n_partitions: int

    def explode(self, blocks: DataFrame, wave: int) -> DataFrame:
        """Return each block's distinct ``ngrams`` and ``counts`` for the partitions in ``wave``."""
        return map_chunks(
            blocks, partial(self._explode, wave), f"block BIGINT, {_COUNTS_SCHEMA}"
        )

    def _explode(self, wave: int, chunks: Chunks) -> Chunks:
        for row in (
            chunk[i : i + 1] for chunk in chunks for i in range(chunk.num_rows)
        ):
            for order, _, hashes in _Tokens(row).ngrams(self.backoff.order):
                hashes = np.sort(
                    hashes[self._range_of(hashes) % self.backoff.waves == wave]
                )
                ngram_offsets = run_bounds(hashes)
                ngrams = hashes[ngram_offsets[:-1]]
                partitions = self._range_of(ngrams) + order * self.n_partitions
                partition_offsets = run_bounds(partitions)
                yield pa.record_batch(
                    {
                        "block": pa.repeat(row["block"][0], len(partition_offsets) - 1),
                        "partition": partitions[partition_offsets[:-1]],
                        "ngrams": as_lists(ngrams.view(np.int64), partition_offsets),
                        "counts": as_lists(np.diff(ngram_offsets), partition_offsets),
                    }
                )

    def _range_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition the hashes, so a block's sorted n-grams are also in partition order."""
        shift = np.uint64(32)
        return ((hashes >> shift) * np.uint64(self.n_partitions) >> shift).view(
            np.int64
        )

    def count(self, partition: pa.Table) -> Chunks:
        """Sum one partition's n-gram counts, subtract ``left_out``, and drop zero counts."""
        ngrams = flatten_lists(partition["ngrams"])
        sort_order = ngrams.argsort(kind="stable")
        ngrams = ngrams[sort_order]
        starts = run_bounds(ngrams)[:-1]
        counts = (
            np.add.reduceat(flatten_lists(partition["counts"])[sort_order], starts)
            - self.left_out
        )
        yield pa.record_batch(
            {
                "partition": [partition["partition"][0].as_py()],
                "ngrams": as_lists(ngrams[starts[counts > 0]]),
                "counts": as_lists(counts[counts > 0]),
            }
        )

    def sum_per_document(self, block: pa.Table) -> Chunks:
        """Score a block's tokens from its joined counts, unigrams first, and sum per document."""
        row = block.slice(pc.index(block["slots"].is_valid(), True).as_py(), 1)
        lookups = block.select(["partition", "counts"]).drop_null()
        ngram_orders = lookups["partition"].to_numpy() // self.n_partitions
        tokens, lower_order_counts = _Tokens(row), None
        for order, has_ngram, hashes in tokens.ngrams(self.backoff.order):
            ngram_counts = flatten_lists(
                lookups.filter(ngram_orders == order).sort_by("partition")["counts"]
            )
            counts = np.zeros(len(has_ngram))
            counts[has_ngram] = ngram_counts[np.unique(hashes, return_inverse=True)[1]]
            if lower_order_counts is None:
                scores = (counts + 1) / (self.n_tokens - self.left_out + 1)
                backoffs = np.zeros(len(has_ngram), np.int16)
            else:
                np.divide(
                    counts, np.roll(lower_order_counts, 1), out=scores, where=counts > 0
                )
                backoffs = np.where(counts > 0, 0, backoffs + has_ngram)
            lower_order_counts = counts
        n_backoffs = np.add.reduceat(backoffs, tokens.starts, dtype=np.int64)
        log_score = np.add.reduceat(np.log(scores), tokens.starts)
        yield pa.record_batch(
            {
                "n_tokens": tokens.lengths.astype(np.int64),
                "log_score": log_score + n_backoffs * math.log(self.backoff.alpha),
                "n_backoffs": n_backoffs,
                "doc_id": row["doc_ids"][0].values,
            }
        )


def _join_ngram_counts(partition: pa.Table) -> Chunks:
    """Left-join one partition's n-grams to its count table (the row with a null ``block``)."""
    is_probe = partition["block"].is_valid()
    probe_rows = partition.filter(is_probe)
    count_table = partition.filter(pc.invert(is_probe))
    keys, counts = (
        np.append(flatten_lists(count_table[name]), 0) for name in ("ngrams", "counts")
    )
    for batch in probe_rows.to_batches():
        ngrams = batch["ngrams"].flatten().to_numpy()
        offsets = batch["ngrams"].offsets.to_numpy()
        indices = np.searchsorted(keys[:-1], ngrams)
        joined = as_lists(
            np.where(keys[indices] == ngrams, counts[indices], 0), offsets - offsets[0]
        )
        yield batch.select(["block", "partition"]).append_column("counts", joined)
