"""Tests for each stage of the corpus pipeline, with synthetic documents injected into the input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from docsink.llm import decode, read_vocabulary
from docsink.storage import materialize
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df

COLUMNS = ["doc_id", "text", "lang", "source"]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
JUNK, DIGITS, COPY, NEAR_COPY = range(10_000, 10_004)


def collect_pipeline_outputs(spark, docs_df, data_dir):
    outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = materialize(stage(spark, docs_df, data_dir), name)
    return outputs


@pytest.fixture(scope="module")
def outputs(spark, corpus, corpus_dir):
    rows = collect_rows(corpus.select(*COLUMNS))
    labelled_df = corpus.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    original = max(
        collect_rows(labelled_df.where("quality = 1").select(*COLUMNS)),
        key=lambda r: len(r[1]),
    )
    text = original[1]
    injected_rows = [
        original,
        (JUNK, text.replace(" ", " ### "), "en", "src1"),
        (DIGITS, " ".join(map(str, range(1_000, 1_200))), "en", "src1"),
        (COPY, text, None, None),
        (NEAR_COPY, f"{text} more", None, None),
        *[
            (20_000 + i, edge_case, None, None)
            for i, edge_case in enumerate(EDGE_CASE_TEXTS)
        ],
        (None, None, None, None),
    ]
    return collect_pipeline_outputs(
        spark, make_documents_df(spark, rows + injected_rows, SCHEMA), corpus_dir
    )


def count_doc_ids(table):
    return Counter(doc_id for (doc_id,) in collect_rows(table.select("doc_id")))


def test_each_filter_drops_its_injected_documents_and_retains_most_rows(outputs):
    raw, after_quality, after_language, after_dedup, _, _ = map(
        count_doc_ids, outputs.values()
    )
    assert (
        JUNK not in after_quality
        and 20_000 not in after_quality
        and len(after_quality) > 0.75 * len(raw)
    )
    assert DIGITS in after_quality - after_language and len(
        after_language
    ) > 0.98 * len(after_quality)
    assert {COPY, NEAR_COPY} < set(after_language - after_dedup) and len(
        after_dedup
    ) > 0.85 * len(after_language)
    assert max(after_language.values()) == 2 and max(after_dedup.values()) == 1


def test_all_but_last_stage_return_subset_of_input_rows(outputs):
    stage_dfs = list(outputs.values())[:-1]
    for before, after in zip(stage_dfs, stage_dfs[1:]):
        assert after.dtypes == before.dtypes and set(collect_rows(after)) < set(
            collect_rows(before)
        )


def test_mixing_upsamples_documents_and_every_copy_is_tokenized(outputs):
    assert 1 < max(count_doc_ids(outputs["source_mixing"]).values()) <= 3
    decoded_df = decode(outputs["byte_bpe"].where("lossless"), read_vocabulary())
    assert_same_rows(
        collect_rows(
            decoded_df.selectExpr("doc_id", "string(decoded)", "lang", "source")
        ),
        collect_rows(outputs["source_mixing"].select(*COLUMNS)),
    )


def test_tokenize_uses_single_arrow_pass_and_preserves_configured_batch_size(
    spark, odd_docs, settings
):
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings(batch_bytes_key, "64k")
    extra_columns = {
        name: lit(name) for name in ("lang", "source", "expected", "tokens", "lossless")
    }
    tokens_df = corpus_pipeline.tokenize(spark, odd_docs.withColumns(extra_columns), "")
    assert get_physical_plan(tokens_df).count("MapInArrow") == 1
    assert tokens_df.where("lossless").count() == odd_docs.count()
    assert spark.conf.get(batch_bytes_key) == "64k"


def test_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{corpus_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.columns[:5] == ["doc_id", "lang", "source", "ids", "n_tokens"]
    assert tokens_df.isEmpty()
