"""Tests for language identification on held-out documents, using synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from docsink.llm import fit_languages, jobs, with_language
from docsink.llm.language import make_codewords
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.texts import make_documents_df, generate_prose

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LANGUAGES = [f"l{i}" for i in range(8)]


def generate_language_text(language, seed, n_words=60):
    """Generate text in a synthetic language. Languages share an alphabet but differ in syllables."""
    syllables = [
        consonant + vowel for consonant in "bdgklmnprstж" for vowel in "aeiouä"
    ]
    return generate_prose(seed, n_words, random.Random(language).sample(syllables, 12))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_language_text(LANGUAGES[n % 8], n), LANGUAGES[n % 8])
        for n in range(160)
    ]
    edge_cases = [
        (200, None, "l0"),
        (201, "12 34", "digits"),
        (202, "kalo", None),
        (None, "kalo", "l1"),
    ]
    return make_documents_df(spark, [*rows, rows[0], *edge_cases], LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def test_identifies_language_of_short_unseen_texts(model):
    assert model.languages == tuple(LANGUAGES)
    predictions = model.predict(
        [generate_language_text(language, "new", 12) for language in LANGUAGES]
    ).to_pylist()
    assert [
        row["lang_pred"] for row in predictions if not row["ambiguous"]
    ] == LANGUAGES


def test_uses_full_text_and_flags_even_mixes_as_ambiguous(model):
    mixed_texts = [
        f"{generate_language_text('l2', 0, n)} {generate_language_text('l5', 0, 400 - n)}"
        for n in range(0, 401, 10)
    ]
    predictions = model.predict(mixed_texts).to_pylist()
    ambiguous = [row for row in predictions if row["ambiguous"]]
    assert ambiguous and all(
        {row["lang_pred"], row["runner_up"]} == {"l2", "l5"} for row in ambiguous
    )
    assert not any(row["ambiguous"] for row in predictions[:10] + predictions[-10:])
    long_mixed_text = f"{generate_language_text('l2', 0, 20_000)} {generate_language_text('l5', 0, 80_000)}"
    assert model.predict([long_mixed_text]).field("lang_pred").to_pylist() == ["l5"]


def test_decoding_corrects_flipped_bits(model):
    margins = 3.0 * model.codewords
    margins[:, :4] *= -1
    assert model.distances(margins).argmin(axis=1).tolist() == list(range(8))


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 40])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codewords = make_codewords(n_languages)
    distances = (codewords[:, None] != codewords).mean(axis=2) + np.eye(n_languages)
    assert distances.min() >= 0.25 and (abs(codewords.sum(axis=0)) < n_languages).all()


def test_language_is_undetermined_iff_text_has_no_letters(model, odd_docs, odd_rows):
    predictions_df = with_language(odd_docs, model)
    assert "Exchange" not in get_physical_plan(predictions_df)
    rows = collect_rows(predictions_df.select("text", "lang_pred", "score"))
    assert len(rows) == len(odd_rows)
    for text, language, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (language in LANGUAGES, 0 < score <= 1) == (has_letter, has_letter)
    assert with_language(odd_docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "expected"), [("none", ("und", 0)), ("l3", ("l3", 1))]
)
def test_handles_fewer_than_two_training_languages(training, known, expected):
    trivial_model = fit_languages(training.where(col("lang") == known))
    predictions = trivial_model.predict(["kalo", "1"]).to_pylist()
    assert [(row["lang_pred"], row["score"]) for row in predictions] == [
        expected,
        ("und", 0),
    ]


def test_job_is_accurate_on_held_out_documents(spark, corpus, corpus_dir):
    held_out_df = (
        jobs.document_languages(spark, corpus_dir)
        .where("held_out")
        .join(corpus, "doc_id")
    )
    ((accuracy, n_docs),) = collect_rows(
        held_out_df.selectExpr("avg(int(lang = lang_pred))", "count(*)")
    )
    assert accuracy > 0.99 and n_docs > 200
