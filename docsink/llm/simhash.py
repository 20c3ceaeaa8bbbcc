"""Near-duplicate detection by SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints that differ in at most ``d`` bits differ in at most ``d`` of any set of disjoint bit
blocks. Candidate pairs are therefore found by self-joining the distinct fingerprints on each
combination of all but ``d`` blocks, then verified by Hamming distance. Oversized buckets are
split the same way on their unused bits before joining, which bounds the bucket size without
losing any matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    translate,
    when,
    xxhash64,
)

from docsink.llm.components import connected_components
from docsink.llm.text import shingle_at, temp_column_name, words_of
from docsink.operators.skew import find_hot_keys, salted_join
from docsink.storage import ScratchTables, materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This mask lets one 64-bit sum count two bit positions, in its low and high 32 bits.
_BOTH_HALVES = 1 << 32 | 1


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash fingerprinting and matching.

    Fingerprints are built from shingles of ``shingle_words`` words and match when their Hamming
    distance is at most ``max_distance``. Each join key uses ``key_blocks`` out of
    ``max_distance + key_blocks`` blocks. The defaults give ten keys of about 38 bits, so
    collisions are rare even among tens of billions of unrelated texts. Buckets with more than
    ``bucket_size`` distinct fingerprints are split further.
    """

    shingle_words: int = 3
    max_distance: int = 2
    key_blocks: int = 3
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.key_blocks) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles and keys cannot be empty, nor the distance negative"
            )
        if self.bucket_size < 2 ** (self.max_distance + self.key_blocks - 1):
            raise ValueError(
                "bucket_size is too small for a crowded bucket to fill every block"
            )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per integer ``doc_id``, with its ``fingerprint`` and ``component_id`` (the
    smallest id in its component). Rows with the same id contribute to a single fingerprint, so
    repeating a row has no effect. Rows with a null id are dropped, other columns are ignored,
    and empty input gives empty output.

    Only A to Z are lowercased. A text shorter than one shingle is treated as a single shingle.
    Null or blank texts have fingerprint 0 and are matched like any other. Tied bit votes resolve
    to 0. Identical fingerprints are deduplicated before candidate pairs are generated.
    """
    fingerprints = materialize(
        simhash_fingerprints(docs, simhash.shingle_words), "fingerprints"
    )
    with ScratchTables(docs.sparkSession) as scratch:
        nodes = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
        nodes = scratch.table(nodes, "distinct-fingerprints")
        edges = scratch.table(
            _find_similar_pairs(nodes.drop("copies"), simhash, scratch), "links"
        )
        groups = nodes.join(connected_components(edges), "node", "left")
        groups = groups.where(col("component").isNotNull() | (col("copies") > 1))
        groups = groups.withColumn("component", coalesce("component", "node")).drop(
            "node"
        )
        groups = materialize(groups, "classes")
    hot_keys = find_hot_keys(groups, "fingerprint", "copies")
    labelled = salted_join(
        fingerprints, groups, "fingerprint", hot_keys, ["doc_id"], "left"
    )
    component = coalesce("component", "doc_id").alias("component_id")
    return labelled.select("doc_id", "fingerprint", component)


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`near_duplicate_groups`.

    If several rows share that id, keep one with the smallest ``text``.
    """
    groups = near_duplicate_groups(docs, simhash)
    canonical_ids = groups.where(col("doc_id") == col("component_id")).select("doc_id")
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy("text")
    unique_docs = docs.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) == 1
    )
    return unique_docs.join(canonical_ids, "doc_id", "left_semi").select(docs["*"])


def simhash_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute a ``fingerprint`` per ``doc_id``: the bitwise majority of its XXH64 shingle hashes.

    Bit votes are aggregated map-side, so only one narrow row per document is shuffled.
    """
    words, start = col("words"), col("start")
    lowercased = translate("text", _UPPER, _UPPER.lower())
    shingle = concat_ws(" ", *shingle_at(words, start, shingle_words))
    hashes = (
        docs.where(col("doc_id").isNotNull())
        .select("doc_id", words_of(lowercased).alias("words"))
        .select("*", posexplode_outer(words).alias("start", "word"))
        .where(start.isNull() | (start == 0) | (start + shingle_words <= size(words)))
        .select(
            "doc_id", when(start.isNull(), 0).otherwise(xxhash64(shingle)).alias("hash")
        )
    )
    sums_sql = ", ".join(
        f"sum(shiftright(hash, {bit}) & {_BOTH_HALVES})" for bit in range(32)
    )
    votes = hashes.groupBy("doc_id").agg(
        expr(f"array({sums_sql}) AS votes"), count("*").alias("n")
    )

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        packed_counts = col("votes")[bit % 32]
        n_set = when(bit < 32, packed_counts.bitwiseAND(2**32 - 1)).otherwise(
            shiftright(packed_counts, 32)
        )
        return shiftleft(acc, 1).bitwiseOR((2 * n_set > col("n")).cast("long"))

    fingerprint = aggregate(
        sequence(lit(63), lit(0)), lit(0).cast("long"), append_majority_bit
    )
    return votes.select("doc_id", fingerprint.alias("fingerprint"))


def _find_similar_pairs(
    nodes: DataFrame, simhash: SimHash, scratch: ScratchTables
) -> DataFrame:
    """Return all node pairs (``a``, ``b``) within ``max_distance``, possibly with duplicates."""
    all_bits = lit(-1).cast("long")
    members = _assign_buckets(nodes, lit(0), all_bits, lit(_first_masks(simhash)))
    edge_dfs = []
    while True:
        sizes = members.groupBy("bucket").agg(count("*").alias("size"))
        sizes = scratch.table(sizes.where(col("size") > 1), "bucket-sizes")
        candidates = salted_join(
            members, sizes, "bucket", find_hot_keys(sizes, "bucket", "size"), ["node"]
        )
        candidates = scratch.table(candidates, "shared-buckets")
        is_oversized = col("size") > simhash.bucket_size
        edge_dfs.append(
            _close_pairs(candidates.where(~is_oversized), simhash.max_distance)
        )
        if sizes.where(is_oversized).isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        masks = _next_masks(col("unused"), simhash)
        members = _assign_buckets(
            candidates.where(is_oversized), col("bucket"), col("unused"), masks
        )


def _assign_buckets(
    members: DataFrame, parent_bucket: Column, unused_bits: Column, masks: Column
) -> DataFrame:
    """Assign each fingerprint to one bucket per mask, keyed by its masked bits."""
    mask = col("mask")
    return members.withColumn("mask", explode(masks)).select(
        "node",
        "fingerprint",
        xxhash64(parent_bucket, mask, mask.bitwiseAND(col("fingerprint"))).alias(
            "bucket"
        ),
        unused_bits.bitwiseXOR(mask).alias("unused"),
    )


def _key_block_combinations(simhash: SimHash) -> tuple[int, list[tuple[int, ...]]]:
    n_blocks = simhash.max_distance + simhash.key_blocks
    return n_blocks, list(combinations(range(n_blocks), simhash.key_blocks))


def _first_masks(simhash: SimHash) -> list[int]:
    """Return a signed 64-bit mask for each join key, assigning bits to blocks round-robin."""
    n_blocks, block_combinations = _key_block_combinations(simhash)
    masks = [
        sum(1 << bit for bit in range(64) if bit % n_blocks in blocks)
        for blocks in block_combinations
    ]
    return [mask - (mask >> 63 << 64) for mask in masks]


def _next_masks(unused_bits: Column, simhash: SimHash) -> Column:
    """Build masks like :func:`_first_masks` from the bits a row's bucket has not yet used."""
    n_blocks, block_combinations = _key_block_combinations(simhash)
    single_bits = expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    available_bits = F.filter(single_bits, lambda bit: unused_bits.bitwiseAND(bit) != 0)

    def build_mask(blocks: tuple[int, ...]) -> Column:
        key_bits = F.filter(
            available_bits, lambda _, rank: (rank % n_blocks).isin(*blocks)
        )
        return aggregate(
            key_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return array(*map(build_mask, block_combinations))


def _close_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        members.select("bucket", "node", "fingerprint").toDF(
            "bucket", side, f"{side}_bits"
        )
        for side in "ab"
    )
    is_match = bit_count(col("a_bits").bitwiseXOR(col("b_bits"))) <= max_distance
    return (
        left.join(right, "bucket")
        .where((col("a") < col("b")) & is_match)
        .select("a", "b")
    )
