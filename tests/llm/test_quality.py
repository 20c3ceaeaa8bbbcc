"""Tests for text statistics against a Python reference, and learned rules on held-out examples."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from docsink.llm import QualityRules, fit_quality_rules, jobs, with_quality
from docsink.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import make_documents_df, words

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    n_repeated = len({start + offset for start in starts for offset in range(3)})
    lines = list(filter(words, (text or "").split("\n")))
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 50 or 2 * n_repeated > len(tokens),
    )


def test_statistics_match_reference_on_edge_case_and_random_texts(spark, odd_rows):
    rng = random.Random(0)
    texts = (
        "".join(rng.choices("ab#😀  \n\r", k=length)) for length in range(0, 600, 3)
    )
    rows = [*odd_rows, *enumerate(texts, 100)]
    quality_df = with_quality(make_documents_df(spark, rows), QualityRules())
    assert_same_rows(
        collect_rows(
            quality_df.where("kept != base_failed").select("doc_id", *BASE_COLUMNS)
        ),
        [(doc_id, *reference_statistics(text)) for doc_id, text in rows],
    )


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    training, held_out = (
        {name: rng.random(4_000) for name in "abcd"} for _ in range(2)
    )

    def should_reject(x):
        return (x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] > 0.9)

    decision_list = learn_decision_list(
        training, should_reject(training) == (rng.random(4_000) < 0.02)
    )
    rejected = np.any([rule.covers(held_out) for rule in decision_list.rules], axis=0)
    assert (rejected == should_reject(held_out)).mean() > 0.99
    assert sum(len(rule.conditions) for rule in decision_list.rules) <= 6


def test_learns_no_rules_from_random_or_constant_features():
    rng = np.random.default_rng(1)
    labels = rng.random(2_000) < 0.9
    assert not learn_decision_list(
        {name: rng.random(2_000) for name in "abc"}, labels
    ).rules
    assert not learn_decision_list({"a": np.ones(2_000)}, labels).rules


def test_first_matching_rule_takes_precedence(spark):
    rules = (
        Rule((Condition("n", True, 1),), True),
        Rule((Condition("n", True, 0),), False),
    )
    decisions_df = spark.range(3).select(
        DecisionList(rules).decide({"n": col("id")}).alias("d")
    )
    assert collect_rows(decisions_df.select("d.*")) == [
        (True, None),
        (False, "n > 0"),
        (True, "n > 1"),
    ]


def test_falls_back_to_base_rules_without_training_examples(spark, odd_docs):
    labels_df = spark.createDataFrame(
        [(6, None), (None, 0), (0, 0)], "doc_id BIGINT, quality INT"
    )
    assert fit_quality_rules(odd_docs, labels_df) == QualityRules()
    empty_df = odd_docs.limit(0)
    assert with_quality(
        empty_df, fit_quality_rules(empty_df, labels_df.limit(0))
    ).isEmpty()


def test_rules_generalize_and_run_without_python_udfs_or_shuffle(
    spark, corpus, corpus_dir
):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    quality_df = with_quality(
        corpus, fit_quality_rules(corpus, labels_df.where("doc_id % 2 = 0"))
    )
    plan = get_physical_plan(quality_df.where("kept"))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    held_out_df = quality_df.where("NOT base_failed").join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_job_computes_statistics_for_every_document(spark, corpus, corpus_dir):
    quality_df = jobs.quality_verdicts(spark, corpus_dir)
    consistent_df = quality_df.where("kept = (NOT base_failed AND rule IS NULL)")
    assert_same_rows(
        collect_rows(consistent_df.select("doc_id", *BASE_COLUMNS)),
        [
            (doc_id, *reference_statistics(text))
            for doc_id, text in collect_rows(corpus.select("doc_id", "text"))
        ],
    )
