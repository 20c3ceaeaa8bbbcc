"""Tests for source mixing against exact targets and a full sort of every stratum."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from docsink.llm import Mix, jobs, mix_sources, mixing, repeat_copies
from docsink.llm.text import uniform
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import make_documents_df, words

SIZED_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets, remaining = {}, sum(sizes.values())
    while True:
        shares = {
            name: Fraction(remaining * w, sum(weights.values()))
            for name, w in weights.items()
        }
        capped = [name for name, share in shares.items() if share > 3 * sizes[name]]
        if not capped:
            return targets | shares
        for name in capped:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def run_mix(docs_df, mix=Mix()):
    return mix_sources(docs_df, mixing.assign_cyclic_weights(docs_df, [1, 2, 3]), mix)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "￿", "😀", "", None], [50, 1, 20, 8, 10, 12], k=4_000
    )
    rows = [
        (n, source, int(rng.lognormvariate(5, 1))) for n, source in enumerate(sources)
    ]
    return make_documents_df(
        spark,
        [*rows, (-1, "blank", 0), (-2, "hot", None), (None, "Z", 9)],
        SIZED_SCHEMA,
    )


@pytest.fixture(scope="module")
def drawn(skewed):
    mixed_df = run_mix(skewed)
    assert mixed_df.columns == [*skewed.columns, "source_size"]
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    uniform_draw = uniform("doc_id", lit(0))
    return collect_rows(
        mixed_df.fillna(0, "size").select(
            "source", "size", "target", "copies", uniform_draw
        )
    )


def test_targets_are_capped_redistributed_and_met_within_tolerance(drawn):
    sizes, sampled_sizes = Counter(), Counter()
    for source, size, _, copies, _ in drawn:
        sizes[source] += size
        sampled_sizes[source] += size * copies
    targets = reference_targets(sizes)
    assert targets["Z"] == 3 * sizes["Z"] == sampled_sizes["Z"]
    assert all(
        target == pytest.approx(targets[source]) for source, _, target, *_ in drawn
    )
    assert all(
        sampled_sizes[source] == pytest.approx(targets[source], rel=0.02)
        for source in sizes
    )


def test_samples_lowest_pareto_ranks_in_each_stratum(drawn):
    strata = defaultdict(list)
    for source, size, _, copies, uniform_draw in drawn:
        if size:
            strata[source, math.floor(2 * math.log2(size))].append(
                (size, copies, uniform_draw)
            )
    for docs in strata.values():
        base_copies = min(copies for _, copies, _ in docs)
        n_sampled = sum(copies - base_copies for _, copies, _ in docs)
        rate_per_word = n_sampled / sum(size for size, *_ in docs)
        if n_sampled:
            ranked = sorted(
                (
                    draw / (1 - draw) * (1 / min(rate_per_word * size, 1) - 1),
                    draw,
                    copies - base_copies,
                )
                for size, copies, draw in docs
            )
            assert [row[-1] for row in ranked] == [1] * n_sampled + [0] * (
                len(docs) - n_sampled
            )


def test_result_is_unchanged_when_repartitioned_without_broadcast(
    skewed, drawn, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    rerun_df = run_mix(skewed.repartition(7)).select(
        "copies", uniform("doc_id", lit(0))
    )
    assert_same_rows(collect_rows(rerun_df), [row[-2:] for row in drawn])


def test_samples_by_priority_and_excludes_sources_without_weight(spark):
    docs_df = spark.range(8_000).selectExpr(
        "id AS doc_id",
        "IF(id < 6000, 'a', 'b') AS source",
        "10 AS size",
        "1 + id % 2 * 2 AS merit",
    )
    weights_df = spark.createDataFrame(
        [("a", 0.5), ("absent", 9.0)], "source STRING, weight DOUBLE"
    )
    sample_df = repeat_copies(
        mix_sources(docs_df, weights_df, Mix(share=0.3, priority="merit", seed=5))
    )
    (*low, n_low), (*high, n_high) = sorted(
        collect_rows(sample_df.groupBy("source", "merit").count())
    )
    assert (low, high, n_low + n_high) == (["a", 1], ["a", 3], 2_400) and abs(
        n_low - 600
    ) < 60


def test_clamps_extreme_and_invalid_priorities_and_weights(spark):
    priorities = [math.inf, 1e300, math.nan, None, -1.0, 0.0]
    rows = [(n, "abc"[n // 30], 10, priorities[n % 6]) for n in range(90)]
    docs_df = make_documents_df(spark, rows, f"{SIZED_SCHEMA}, merit DOUBLE")
    weight_rows = [("a", math.inf), ("b", math.nan), ("c", -1.0)]
    weights_df = spark.createDataFrame(weight_rows, "source STRING, weight DOUBLE")
    sample_df = repeat_copies(
        mix_sources(docs_df, weights_df, Mix(share=1 / 9, priority="merit"))
    )
    assert_same_rows(
        collect_rows(sample_df.select("doc_id")), [(n,) for n in range(30) if n % 6 < 2]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 5), (1, "a", 5), (2, "a", 5)]])
def test_empty_or_single_source_input_is_unchanged(spark, rows):
    sample_df = repeat_copies(run_mix(make_documents_df(spark, rows, SIZED_SCHEMA)))
    assert_same_rows(collect_rows(sample_df.select("doc_id", "source", "size")), rows)


def test_job_meets_every_target_within_tolerance(spark, corpus, corpus_dir):
    n_words = {
        doc_id: len(words(text))
        for doc_id, text in collect_rows(corpus.select("doc_id", "text"))
    }
    rows = collect_rows(jobs.source_mix(spark, corpus_dir))
    assert_same_rows([row[:2] for row in rows], n_words.items())
    sizes, sampled_sizes = Counter(), Counter()
    for _, size, _, _, sampled_size, source, _ in rows:
        assert 0 <= sampled_size <= 3 * size
        sizes[source] += size
        sampled_sizes[source] += sampled_size
    targets = reference_targets(sizes)
    for _, _, source_size, target, _, source, _ in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_sizes[source] == pytest.approx(target, rel=0.08)
