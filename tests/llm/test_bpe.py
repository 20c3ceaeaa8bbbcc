"""Test byte-level BPE for parity with tiktoken and lossless encode/decode round trips."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark import TaskContext

from docsink.llm import decode, encode, jobs, read_vocabulary
from docsink.llm.blocks import pack, unpack
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import make_documents_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@trials(max_examples=300, deadline=None)
@given(st.text() | st.text("aet's \n\t1é𝒳!\x1c　"))
def test_split_and_merge_match_tiktoken(vocabulary, expected_ids, text):
    ids = [
        token
        for word in vocabulary.split(text)
        for token in vocabulary.merge(word.encode())
    ]
    assert ids == expected_ids(text)


@trials(deadline=None)
@given(st.lists(st.integers(0, 2**31 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pa.scalar(pack(np.array(numbers, np.int64)))).tolist() == numbers


@pytest.mark.parametrize("block_positions", [50, 1_000_000])
def test_edge_case_texts_round_trip(
    vocabulary, expected_ids, odd_docs, odd_rows, settings, block_positions
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    tokens = encode(
        odd_docs, vocabulary, ["doc_id", "start", "ids", "odd.`name"], block_positions
    )
    decoded = decode(tokens.selectExpr("*", "ids AS copy"), vocabulary)
    assert decoded.columns == ["doc_id", "start", "odd.`name", "copy", "decoded"]
    assert_same_rows(
        collect_rows(decoded),
        [
            (key, None, 1, expected_ids(text), (text or "").encode())
            for key, text in odd_rows
        ],
    )


def test_output_columns_replace_input_columns_case_insensitively(spark, vocabulary):
    docs = spark.sql("SELECT 'a b' AS text, 5 AS IDS, 6 AS Decoded")
    decoded = decode(encode(docs, vocabulary, ["IDS", "Decoded"]), vocabulary)
    assert (decoded.columns, collect_rows(decoded)) == (["decoded"], [(b"a b",)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_preserves_rows(spark, vocabulary, rows):
    decoded = decode(encode(make_documents_df(spark, rows), vocabulary), vocabulary)
    assert_same_rows(collect_rows(decoded), [(doc_id, b"") for doc_id, _ in rows])


def test_task_retry_with_reordered_input_gives_same_result(spark, vocabulary):
    def crash_once_then_reorder(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        yield from (batch if is_first_attempt else batch[::-1] for batch in batches)
        if is_first_attempt:
            os._exit(1)

    docs = spark.range(0, 200, 1, 2).selectExpr(
        "id AS doc_id", "repeat(id || ' w', id) AS text"
    )
    tokens = encode(
        docs.mapInArrow(crash_once_then_reorder, docs.schema),
        vocabulary,
        block_positions=2_000,
    )
    decoded = decode(tokens, vocabulary).selectExpr("doc_id", "string(decoded)")
    assert_same_rows(collect_rows(decoded), collect_rows(docs))


def test_decode_avoids_shuffle_and_returns_null_for_unknown_ids(spark, vocabulary):
    utf8_lead_byte_id = vocabulary.ranks[b"\xc3"]
    cases = [None, [], [utf8_lead_byte_id], [0] * 20 + [99_999], [0, None], [-1]]
    decoded = decode(
        spark.createDataFrame([(ids,) for ids in cases], "ids ARRAY<INT>"), vocabulary
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(decoded)
    assert collect_rows(decoded) == [
        (b"",),
        (b"",),
        (b"\xc3",),
        (None,),
        (None,),
        (None,),
    ]


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_vocabulary(str(tmp_path / "ranks"))


def test_round_trip_job_hashes_ids_and_decoded_bytes(
    spark, corpus, corpus_dir, expected_ids
):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = [
        make_expected_row(*row) for row in collect_rows(corpus.select("doc_id", "text"))
    ]
    assert_same_rows(collect_rows(jobs.token_round_trip(spark, corpus_dir)), expected)
