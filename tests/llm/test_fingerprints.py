"""Test fingerprint similarity estimates against exact Jaccard similarity."""

from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import lit

from docsink.llm import Fingerprinter, with_fingerprint
from docsink.llm.fingerprints import to_hex
from docsink.session import create_summary_table
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.texts import generate_prose, words


def jaccard(*texts):
    shingles_a, shingles_b = (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in map(words, texts)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimates(spark, pairs, sketch):
    df = create_summary_table(spark, pairs, "a STRING, b STRING").repartition(4)
    return collect_rows(
        df.select("a", "b", sketch.similarity(*map(sketch.fingerprint, "ab")))
    )


@pytest.mark.parametrize("sketch", [Fingerprinter(), Fingerprinter(bins=1024, bits=1)])
def test_estimates_are_accurate_and_unbiased_for_short_and_long_texts(spark, sketch):
    pairs = [
        tuple(
            f"{generate_prose(seed, overlap)} {generate_prose(f'{side}{seed}', length - overlap)}"
            for side in "ab"
        )
        for length in (8, 24, 200, 2_000)
        for overlap in (length // 2, length * 3 // 4, length - 1)
        for seed in range(length, length + 10)
    ]
    errors = [
        estimate - jaccard(a, b) for a, b, estimate in estimates(spark, pairs, sketch)
    ]
    assert (
        pstdev(errors) < 0.04
        and abs(fmean(errors)) < 0.012
        and max(map(abs, errors)) < 0.2
    )


def test_unrelated_single_shingle_texts_do_not_collide_in_all_bins(spark):
    pairs = [(f"left{i}", f"right{i}") for i in range(100)]
    assert max(row[-1] for row in estimates(spark, pairs, Fingerprinter())) < 0.08


def test_fingerprints_match_iff_word_sequences_match(odd_docs, odd_rows):
    fingerprinted_df = with_fingerprint(odd_docs)
    assert fingerprinted_df.columns == odd_docs.columns
    rows = collect_rows(fingerprinted_df.select("text", to_hex("fingerprint")))
    assert len(rows) == len(odd_rows) and {len(fp_hex) for _, fp_hex in rows} == {256}
    distinct = {(tuple(words(text)), fp_hex) for text, fp_hex in rows}
    assert (
        len(distinct) == len(dict(distinct)) == len({fp_hex for _, fp_hex in distinct})
    )


def test_empty_input_stays_empty_and_null_fingerprint_gives_null_similarity(odd_docs):
    assert with_fingerprint(odd_docs.limit(0)).isEmpty()
    similarity = Fingerprinter().similarity(
        "fingerprint", lit(None).cast("array<bigint>")
    )
    assert collect_rows(with_fingerprint(odd_docs.limit(1)).select(similarity)) == [
        (None,)
    ]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(corpus):
    plan = get_physical_plan(with_fingerprint(corpus))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize("options", [{"bits": 3}, {"bins": 100}, {"shingle_words": 0}])
def test_rejects_invalid_sizes(options):
    with pytest.raises(ValueError):
        Fingerprinter(**options)
