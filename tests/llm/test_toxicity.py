"""Tests for toxicity scoring on held-out documents, using made-up words as insults."""

import os

import pytest
from pyspark.sql.functions import avg

from docsink.llm import fit_toxicity, jobs, with_toxicity
from docsink.llm.samples import fetch_examples, labelled_sample
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.texts import make_numbered_documents, generate_prose

INSULTS = ("Blorgface", "snarfwit", "GRIBBLER")


@pytest.fixture(scope="module")
def training(spark):
    """Return training documents and labels. Every fourth document has one toxic sentence."""
    texts = [
        f"{generate_prose(n, 40)} {INSULTS[n % 3] if n % 4 == 0 else 'kalo'} {generate_prose(-n, 48)}"
        for n in range(240)
    ]
    labels_df = spark.range(240).selectExpr(
        "id doc_id", "nullif(int(id % 4 = 0), id % 50) toxic"
    )
    return make_numbered_documents(spark, texts), labels_df


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_locates_toxic_sentences_anywhere_in_long_text(spark, model):
    insults = ["😀 kalo blorgface nupe!", "rati Snarfwit"]
    text = f"{generate_prose(7, 16_000)}\n  {insults[0]} {generate_prose(8, 8_000)} {insults[1]}"
    scored_df = with_toxicity(
        make_numbered_documents(spark, [text, generate_prose(7, 24_000)]), model
    )
    toxic, clean = sorted(
        collect_rows(scored_df.select("doc_id", "predicted", "offending"))
    )
    assert clean == (1, 0, []) and toxic[1] == 1
    assert [text[span["start"] : span["end"]] for span in toxic[2]] == insults
    assert [span["text"] for span in toxic[2]] == insults


def test_combines_sentence_scores_with_noisy_or(model):
    sentences = ["kalo gribble.", "nupe rati.", "snarf soze."]
    *scores, combined_score = (
        model.predict([*sentences, " ".join(sentences)]).field("score").to_pylist()
    )
    assert 1 - combined_score == pytest.approx(
        (1 - scores[0]) * (1 - scores[1]) * (1 - scores[2])
    )


def test_edge_case_texts_are_non_toxic_and_blank_texts_score_zero(
    model, odd_docs, odd_rows
):
    scored_df = with_toxicity(odd_docs, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = collect_rows(scored_df.select("text", "score", "predicted"))
    assert len(rows) == len(odd_rows)
    assert all(0 <= score < 0.5 and predicted == 0 for _, score, predicted in rows)
    assert {score for text, score, _ in rows if not (text or "").strip()} == {0}
    assert with_toxicity(odd_docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("condition", ["false", "toxic = 0", "toxic = 1"])
def test_scores_zero_unless_trained_on_both_classes(training, condition):
    docs_df, labels_df = training
    trivial_model = fit_toxicity(docs_df, labels_df.where(condition))
    assert trivial_model.predict([INSULTS[0], ""]).field("score").to_pylist() == [0, 0]


def test_sample_is_bounded_balanced_and_deterministic(training):
    docs_df, labels_df = training
    texts, labels = fetch_examples(
        labelled_sample(docs_df, labels_df, "toxic", 60), 10**9
    )
    assert len(texts) == 60 and 20 <= sum(labels) <= 40
    duplicated_dfs = (df.union(df).repartition(5) for df in training)
    assert fetch_examples(labelled_sample(*duplicated_dfs, "toxic", 60), 10**9) == (
        texts,
        labels,
    )
    capped_texts, _ = fetch_examples(
        labelled_sample(docs_df, labels_df, "toxic", 60), 5_000
    )
    assert 4_000 < sum(map(len, capped_texts)) <= 5_000 and set(capped_texts) < set(
        texts
    )


def test_job_is_accurate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        jobs.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        collect_rows(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
