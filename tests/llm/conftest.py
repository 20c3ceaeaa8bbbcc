"""Small corpus fixtures for testing the corpus operators."""

import os

import pytest

from docsink.jobs.data import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session")
def corpus_dir():
    """Return a directory of sample tables with enough labels for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge-case ``(doc_id, text)`` rows, including one duplicate and one null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, rows[6], (None, "a text without any id at all")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return make_documents_df(spark, odd_rows)
