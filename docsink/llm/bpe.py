"""Byte-level BPE tokenization of a corpus, encoding each distinct word only once.

Encoding explodes the texts into words with positions, deduplicates the words with a shuffle,
encodes them, joins the token ids back and reassembles each text by position. Words and positions
are pre-aggregated in :mod:`~docsink.llm.blocks`, so frequent words do not become hot keys.
Decoding joins the ids to a lookup table of token bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from docsink.errors import DocsinkError
from docsink.functions.columns import column, evaluate_once
from docsink.llm.blocks import (
    ROW_POSITIONS,
    Block,
    as_lists,
    iter_blocks,
    equal_runs,
    flatten_lists,
    map_blocks,
    pack,
    unpack,
)
from docsink.llm.vocabulary import Vocabulary
from docsink.operators.arrow import Chunks, map_chunks
from docsink.storage import ScratchTables, materialize

BLOCK_POSITIONS = 8_000_000

# A block's words and text positions are split across several rows to keep each row small.
_WORDS_PER_PIECE = 8_192
_POSITIONS_PER_PIECE = 131_072
_PIECE_SCHEMA = (
    "block BIGINT, first INT, words ARRAY<STRING>, lengths BINARY, slots BINARY"
)
_LEXICON_SCHEMA = "word STRING, ids ARRAY<INT>"
_BLOCK_IDS_SCHEMA = "block BIGINT, n_ids BINARY, ids BINARY"
# Consecutive tokens looked up per row when decoding, to reduce the number of rows to concatenate.
_TOKENS_PER_ROW = 8


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    block_positions: int = BLOCK_POSITIONS,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns plus the token ``ids``.

    No special tokens are used. Null or empty text produces no ids. The output has one row per
    input row, including duplicates and rows with null ``keep`` columns, so empty input gives empty
    output. Other columns are ignored, and a kept column named ``ids`` (case-insensitive) is
    replaced.
    """
    keep = [name for name in keep if name.lower() != "ids"]
    texts = docs.select(_pack_columns(keep).alias("kept"), "text")
    passthrough_type = texts.schema["kept"].dataType
    schema = StructType.fromDDL(_PIECE_SCHEMA).add("kept", ArrayType(passthrough_type))
    split_fn = partial(
        _split_into_blocks, vocabulary, block_positions, to_arrow_schema(schema)
    )
    blocks = materialize(map_chunks(texts, split_fn, schema), "word-blocks")

    slots = blocks.select("block", "first", posexplode("words").alias("offset", "word"))
    slots = slots.select("block", (col("first") + col("offset")).alias("slot"), "word")
    with ScratchTables(docs.sparkSession) as scratch:
        distinct_words = slots.select("word").distinct()
        merge_fn = partial(_merge_words, vocabulary)
        lexicon = scratch.table(
            map_chunks(distinct_words, merge_fn, _LEXICON_SCHEMA), "lexicon"
        )
        slot_ids = scratch.table(slots.join(lexicon, "word").drop("word"), "slot-ids")
        scratch.drop(lexicon)
        block_ids = materialize(
            map_blocks(slot_ids, _pack_ids, _BLOCK_IDS_SCHEMA), "block-ids"
        )

    positions = blocks.where(col("slots").isNotNull()).drop("first", "words")
    positions_and_ids = positions.unionByName(block_ids, allowMissingColumns=True)
    output_schema = (
        StructType().add("kept", passthrough_type).add("ids", ArrayType(IntegerType()))
    )
    return _unpack_columns(
        map_blocks(positions_and_ids, _reassemble, output_schema), keep, "ids"
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's token ``ids`` with their bytes in a ``decoded`` column.

    The bytes may not be valid UTF-8, since the ids can end mid-character. The result is empty for
    a null or empty list, and null if any id is null or out of vocabulary. The output has one row
    per input row. Other columns pass through, but one named ``decoded`` (case-insensitive) is
    replaced.

    The token table is broadcast, so the join keeps each row's tokens contiguous and in order, and
    they can be concatenated without a shuffle.
    """
    keep = [name for name in tokens.columns if name.lower() not in ("ids", "decoded")]
    ids = coalesce("ids", array().cast("array<int>")).alias("ids")
    packed = tokens.select(_pack_columns(keep).alias("given"), ids)
    start, n_ids = col("start"), size("ids")
    starts = sequence(lit(0), greatest(n_ids - 1, lit(0)), lit(_TOKENS_PER_ROW))
    joined = evaluate_once(packed, "kept", array("given")).withColumn(
        "start", explode(starts)
    )

    lookup = broadcast(token_table(tokens.sparkSession, vocabulary))
    token_bytes = []
    for offset in range(_TOKENS_PER_ROW):
        name = f"token_{offset}"
        join_condition = get("ids", start + offset) == col(f"{name}.id")
        joined = joined.join(lookup.alias(name), join_condition, "left")
        token_bytes.append(
            when(start + offset < n_ids, col(f"{name}.bytes")).otherwise(lit(b""))
        )
    segments = joined.select(
        start,
        concat(*token_bytes).alias("bytes"),
        when(start == 0, col("kept")).alias("kept"),
    )
    output_schema = (
        StructType()
        .add("kept", packed.schema["given"].dataType)
        .add("decoded", BinaryType())
    )
    return _unpack_columns(
        map_chunks(segments, _concatenate, output_schema), keep, "decoded"
    )


def token_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Materialize a lookup table with the ``id`` and ``bytes`` of every token."""
    ids = pa.array(vocabulary.ranks.values(), pa.int32())
    lookup = spark.createDataFrame(
        pa.table({"id": ids, "bytes": list(vocabulary.ranks)})
    )
    return materialize(lookup, "token-bytes")


def _pack_columns(names: Sequence[str]) -> Column:
    """Pack passthrough columns into a non-empty struct, numbering fields to avoid collisions."""
    fields = [column(name).alias(f"_{index}") for index, name in enumerate(names)]
    return struct(*fields or [lit(0).alias("_none")])


def _unpack_columns(df: DataFrame, names: Sequence[str], output_col: str) -> DataFrame:
    fields = [col("kept")[f"_{index}"].alias(name) for index, name in enumerate(names)]
    return df.select(*fields, output_col)


def _split_into_blocks(
    vocabulary: Vocabulary, block_positions: int, schema: pa.Schema, chunks: Chunks
) -> Chunks:
    for block in iter_blocks(chunks, vocabulary.split, block_positions):
        defaults = dict.fromkeys(schema.names, [None]) | {"block": [block.number]}
        for piece in _split_block(block):
            yield pa.record_batch(defaults | piece, schema)


def _split_block(block: Block) -> Iterator[dict]:
    for offset in range(0, len(block.words), _WORDS_PER_PIECE):
        yield {
            "first": [offset],
            "words": as_lists(block.words[offset : offset + _WORDS_PER_PIECE]),
        }
    text_offsets = np.append(0, block.lengths.cumsum())
    for start, end in equal_runs(
        (block.lengths + ROW_POSITIONS).cumsum() // _POSITIONS_PER_PIECE
    ):
        yield {
            "lengths": [pack(block.lengths[start:end])],
            "slots": [pack(block.slots[text_offsets[start] : text_offsets[end]])],
            "kept": as_lists(block.kept[start:end]),
        }


def _merge_words(vocabulary: Vocabulary, chunks: Chunks) -> Chunks:
    for chunk in chunks:
        ids = map(vocabulary.merge, chunk["word"].cast(pa.binary()).to_pylist())
        yield chunk.append_column("ids", pa.array(ids, pa.list_(pa.int32())))


def _pack_ids(slots: pa.Table) -> Chunks:
    """Pack a block's token ids into a single row, ordered by slot."""
    ids = slots["ids"].take(pc.sort_indices(slots["slot"]))
    n_ids = pc.list_value_length(ids).to_numpy()
    row = {"block": [slots["block"][0].as_py()], "n_ids": [pack(n_ids)]}
    yield pa.record_batch(row | {"ids": [pack(flatten_lists(ids))]})


def _reassemble(block: pa.Table) -> Chunks:
    """Rebuild the token ids of each text in a block by looking up the slot at each position."""
    slot_ids = pa.array([], pa.list_(pa.int32()))
    for n_ids, ids in zip(block["n_ids"].drop_null(), block["ids"].drop_null()):
        slot_ids = as_lists(unpack(ids), np.append(0, unpack(n_ids).cumsum()))
    for lengths, slots, passthrough in zip(
        block["lengths"], block["slots"], block["kept"]
    ):
        if slots.is_valid:
            ids_by_position = slot_ids.take(unpack(slots))
            offsets = ids_by_position.offsets.to_numpy()[
                np.append(0, unpack(lengths).cumsum())
            ]
            ids_by_text = as_lists(ids_by_position.values, offsets)
            yield pa.record_batch({"kept": passthrough.values, "ids": ids_by_text})


def _concatenate(chunks: Chunks) -> Chunks:
    """Concatenate the bytes of each run of rows. A run begins at ``start`` 0 and may span chunks."""
    buffer: list[pa.RecordBatch] = []
    for chunk in chunks:
        run_starts = np.flatnonzero(chunk["start"].to_numpy() == 0)
        if len(run_starts) and (buffer or run_starts[-1]):
            yield _concatenate_runs(
                pa.concat_batches([*buffer, chunk[: run_starts[-1]]])
            )
            buffer, chunk = [], chunk[run_starts[-1] :]
        buffer.append(chunk)
    if buffer:
        yield _concatenate_runs(pa.concat_batches(buffer))


def _concatenate_runs(segments: pa.RecordBatch) -> pa.RecordBatch:
    starts = segments["start"].to_numpy()
    if not ((starts == 0) | (np.diff(starts, prepend=-1) == _TOKENS_PER_ROW)).all():
        raise DocsinkError(
            "tokens arrived out of order; the token table must be broadcast"
        )
    runs = as_lists(
        segments["bytes"], np.append(np.flatnonzero(starts == 0), len(starts))
    )
    decoded = pc.binary_join(runs, pa.scalar(b"", segments["bytes"].type))
    return pa.record_batch({"kept": segments["kept"].flatten(), "decoded": decoded})
