"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from docsink.llm import Backoff, backoff_scores, jobs
from tests.helpers import collect_rows
from tests.llm.texts import make_documents_df, make_numbered_documents, generate_prose


def padded(text):
    return (" ", *(text or "").lower().split(), " ")


def reference_scores(rows, corpus=None, order=3, alpha=0.4):
    leave_one_out = int(corpus is None)
    counts = Counter(
        tokens[start : end + 1]
        for tokens in map(
            padded, [text for _, text in rows] if corpus is None else corpus
        )
        for end in range(1, len(tokens))
        for start in range(max(end - order + 1, 0), end + 1)
    )
    n_tokens = (
        sum(count for ngram, count in counts.items() if len(ngram) == 1) - leave_one_out
    )

    def score(ngram):
        freq = counts[ngram] - leave_one_out
        if len(ngram) == 1:
            return (freq + 1) / (n_tokens + 1)
        return (
            freq / (counts[ngram[:-1]] - leave_one_out)
            if freq
            else alpha * score(ngram[1:])
        )

    for doc_id, text in rows:
        tokens = padded(text)
        ngrams = [
            tokens[max(end - order + 1, 0) : end + 1] for end in range(1, len(tokens))
        ]
        yield doc_id, len(ngrams), sum(math.log(score(ngram)) for ngram in ngrams)


def assert_scores(scores_df, expected):
    actual_rows, expected_rows = (
        sorted(rows, key=lambda r: str(r[0]))
        for rows in (collect_rows(scores_df), expected)
    )
    for row, (*key, log_score) in zip(actual_rows, expected_rows, strict=True):
        assert list(row[:2]) == key
        assert row[2:4] == pytest.approx((log_score, math.exp(-log_score / row[1])))


@pytest.mark.parametrize(
    "backoff",
    [
        Backoff(order=1),
        Backoff(5, alpha=0.7, block_bytes=900, partition_ngrams=4_000, waves=2),
    ],
)
def test_edge_case_scores_match_reference_regardless_of_partitioning(
    odd_docs, odd_rows, backoff
):
    expected = reference_scores(odd_rows, None, backoff.order, backoff.alpha)
    assert_scores(backoff_scores(odd_docs, backoff=backoff), expected)


@pytest.mark.parametrize("known", [[], [generate_prose(1, 120), "a b c a b", None]])
def test_separate_corpus_disables_leave_one_out(spark, odd_docs, odd_rows, known):
    assert_scores(
        backoff_scores(odd_docs, make_numbered_documents(spark, known)),
        reference_scores(odd_rows, known),
    )


def test_empty_input_returns_no_scores(spark):
    assert backoff_scores(make_documents_df(spark, [])).isEmpty()


def test_perplexity_job_matches_reference_on_full_corpus(spark, corpus, corpus_dir):
    expected = reference_scores(collect_rows(corpus.select("doc_id", "text")))
    assert_scores(jobs.document_perplexity(spark, corpus_dir), expected)
