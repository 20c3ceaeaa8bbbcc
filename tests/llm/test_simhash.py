"""Tests for SimHash groups and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from docsink.llm import (
    SimHash,
    drop_near_duplicates,
    jobs,
    near_duplicate_groups,
    simhash,
)
from docsink.llm.components import connected_components
from docsink.session import create_summary_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import make_documents_df, generate_prose


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in members.items()}


def reference_groups(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, fingerprints[doc_id], component)
        for doc_id, component in reference_components(fingerprints, edges).items()
    ]


def collect_unsigned_groups(groups_df):
    return [
        (doc_id, bits % 2**64, component)
        for doc_id, bits, component in collect_rows(groups_df)
    ]


def test_fingerprints_and_groups_match_reference_on_edge_case_texts(odd_docs, odd_rows):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in odd_rows
        if doc_id is not None
    }
    assert_same_rows(
        collect_unsigned_groups(near_duplicate_groups(odd_docs)),
        reference_groups(fingerprints),
    )


def test_splits_oversized_buckets_without_losing_edges(spark, monkeypatch):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 23)]
    flips = (rng.sample(variable_bits, rng.randint(3, 7)) for _ in range(900))
    fingerprints = dict(
        enumerate(base_fingerprint ^ sum(1 << bit for bit in bits) for bits in flips)
    )
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    fingerprints_df = create_summary_table(
        spark, signed_rows, "doc_id BIGINT, fingerprint BIGINT"
    )
    max_bucket_sizes = []
    original_close_pairs = simhash._close_pairs

    def spy_close_pairs(members, max_distance):
        max_bucket_sizes.append(
            max(collect_rows(members.groupBy("bucket").count().select("count")))[0]
        )
        return original_close_pairs(members, max_distance)

    monkeypatch.setattr(simhash, "simhash_fingerprints", lambda *_: fingerprints_df)
    monkeypatch.setattr(simhash, "_close_pairs", spy_close_pairs)
    expected = reference_groups(fingerprints)
    assert 100 < len({component for *_, component in expected}) < 800
    groups_df = near_duplicate_groups(
        fingerprints_df, SimHash(key_blocks=2, bucket_size=16)
    )
    assert_same_rows(collect_unsigned_groups(groups_df), expected)
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 16


def test_contracts_chain_and_star_graphs_in_small_partitions(spark):
    shuffled = random.Random(1).sample(range(1_000, 1_400), 400)
    star_edges = [(2**62, leaf) for leaf in range(-400, -100)]
    edges = [
        *pairwise(range(400)),
        *pairwise(shuffled),
        *star_edges,
        (5_000, 5_000),
        (0, 1),
    ]
    components_df = connected_components(
        create_summary_table(spark, edges, "a BIGINT, b BIGINT"), 100
    )
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        collect_rows(components_df), reference_components(nodes, edges).items()
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_prose(3, 4_000)
    rows = [
        (9, text.upper()),
        (4, text),
        (4, text),
        (6, text + " extra"),
        (7, generate_prose(4, 99)),
    ]
    docs_df = make_documents_df(spark, [*rows, (1, None), (2, " "), (None, "lost")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert sorted(collect_rows(deduplicated_df.select("doc_id"))) == [(1,), (4,), (7,)]


def test_handles_empty_input_and_rejects_invalid_bucket_size(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimHash(bucket_size=2)


def test_job_matches_brute_force_reference(spark, corpus, corpus_dir):
    texts = collect_rows(corpus.select("doc_id", "text"))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = [
        (doc_id, f"{bits:016x}", component)
        for doc_id, bits, component in reference_groups(fingerprints)
    ]
    assert_same_rows(collect_rows(jobs.near_duplicates(spark, corpus_dir)), expected)
