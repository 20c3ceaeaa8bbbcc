"""Document quality filtering with interpretable rules over text statistics.

Two fixed base rules are applied first, followed by a decision list learned from labelled
documents. Statistics and rules are row-level column expressions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docsink.functions.columns import bind
from docsink.llm.decision_lists import DecisionList, learn_decision_list
from docsink.llm.samples import labelled_sample
from docsink.llm.text import (
    WORD,
    or_empty,
    shingle_at,
    shingle_starts,
    with_fields,
    words_of,
)

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_START_BITS = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds, and a learned decision list for the documents that pass them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    learned: DecisionList = DecisionList()

    def fails_base(self, stats: Column) -> Column:
        """Return whether a text is too short or too repetitive."""
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base: QualityRules = QualityRules(),
    max_docs: int = 10_000,
) -> QualityRules:
    """Return a copy of ``base`` with a decision list learned from ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); null labels are ignored. Up to ``max_docs``
    labelled documents are sampled, and those that pass the base rules are used for training. No
    rules are learned unless both classes are present.
    """
    sample = labelled_sample(docs, labels, "quality", max_docs)
    stats_df = sample.select(
        "label", explode(array(text_statistics("text"))).alias("of")
    )
    features = _features(col("of"))
    examples = stats_df.where(~base.fails_base(col("of"))).select(
        "label", *features.values()
    )
    matrix = np.array(sorted(examples.collect()), dtype=float).reshape(
        -1, len(features) + 1
    )
    label, *values = matrix.T
    return replace(
        base, learned=learn_decision_list(dict(zip(features, values)), label != 0)
    )


def with_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the :func:`text_statistics` of ``text``, plus ``base_failed``, ``kept`` and ``rule``.

    ``rule`` describes the learned rule that determined the result, or is null if none did. Null or
    blank texts have no words and fail the base rules. Rows are processed independently: duplicates
    are preserved and empty input gives empty output. Other columns, including nulls, pass through
    unless an output has the same name.
    """

    def apply_rules(stats: Column) -> Column:
        base_failed = rules.fails_base(stats)
        decision = rules.learned.decide(_features(stats))
        return (
            stats.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & decision["verdict"])
            .withField("rule", when(~base_failed, decision["rule"]))
        )

    return with_fields(docs, bind(text_statistics("text"), apply_rules))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated three-word shingles, including the first occurrence.
    """
    text = or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return bind(
        words_of(text),
        lambda words: bind(lines, lambda lines: build_stats(words, lines)),
    )


def _features(stats: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return stats[numerator] / greatest(stats[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": stats["n_words"],
    }


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated shingles.

    An integer sort finds the shingles that share a hash, and only those are compared as strings.
    """

    def get_shingle(start: Column) -> list[Column]:
        return shingle_at(words, start, _WINDOW_WORDS)

    def pack_hash_and_start(start: Column) -> Column:
        return xxhash64(*get_shingle(start)).bitwiseAND(~_START_BITS).bitwiseOR(start)

    def unpack(entry: Column) -> Column:
        start = entry.bitwiseAND(_START_BITS).cast("int")
        return struct(
            concat_ws(" ", *get_shingle(start)).alias("text"), start.alias("start")
        )

    def get_word_positions(entry: Column) -> Column:
        return array(*[entry["start"] + offset for offset in range(_WINDOW_WORDS)])

    entries = transform(shingle_starts(words, _WINDOW_WORDS), pack_hash_and_start)
    candidates = _filter_duplicate_keys(
        entries, lambda entry: entry.bitwiseAND(~_START_BITS)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack), lambda entry: entry["text"]
    )
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep entries whose ``key`` occurs more than once. Entries must sort by that key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            ),
        )

    return bind(sort_array(entries), keep_adjacent_duplicates)
