"""Fuzzy matching of license notices anywhere in a text.

Texts and templates are split into overlapping windows of two-word shingles, and MinHash LSH bands
are computed for each window. A band collision identifies a candidate template and its approximate
start position. The excerpt at that position is then verified by exact comparison. The band table
is broadcast, so only these short excerpts are shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docsink.functions.columns import bind, evaluate_once
from docsink.llm.license_templates import TEMPLATES, Template
from docsink.llm.text import shingle_at, shingle_starts, words_of

# Case and punctuation are irrelevant to license matching.
_WORD = r"[\p{L}\p{N}]+"
_SHINGLE_WORDS = 2
# Window sizes in shingles. Windows overlap by one, so every consecutive pair is in some window.
_TEXT_WINDOW = 4
_TEMPLATE_WINDOW = 2
# Limit the size of the band table because it is broadcast.
MAX_BAND_ROWS = 2_000_000


@dataclass(frozen=True)
class LicenseScan:
    """Configuration for license detection.

    A passage matches if it contains at least ``min_containment`` of a template's shingles.

    A notice may have up to ``4 + 2 * (length // 5)`` inserted words across one or more gaps, where
    ``length`` is the template's word count. For example, "Released under the MIT License" allows 6.
    Fragments that are further apart are not guaranteed to match as a single notice.

    Each band has ``band_rows`` hashes. The number of bands is chosen so that the false negative
    probability is at most ``max_miss``.
    """

    templates: Sequence[Template] = TEMPLATES
    min_containment: float = 0.8
    band_rows: int = 2
    max_miss: float = 1e-3

    def __post_init__(self) -> None:
        if not (
            0.7 <= self.min_containment <= 1
            and 0 < self.max_miss < 1
            and self.band_rows > 0
        ):
            raise ValueError(
                "containment must be from 0.7 to 1, and max_miss between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed at a match's worst-case window similarity.

        An edited notice that retains over two thirds of its shingles retains a consecutive pair.
        That pair forms a full template window and at least half of a text window.
        """
        similarity = _TEMPLATE_WINDOW / _TEXT_WINDOW
        return math.ceil(
            math.log(self.max_miss) / math.log(1 - similarity**self.band_rows)
        )


def scan_licenses(docs: DataFrame, config: LicenseScan = LicenseScan()) -> DataFrame:
    """Return ``doc_id``, its sorted ``licenses`` and the best passage for each in ``matches``.

    Each match has ``license``, ``containment``, ``first_word`` (0-based) and ``excerpt``. When
    passages from different templates overlap, the one with the strongest evidence is kept, along
    with any ties. Texts that are null, empty or contain no notice get empty arrays.

    The output has one row per ``doc_id``, including null, combining the matches of all rows with
    that ID. Other columns are ignored, and empty input gives empty output.
    """
    match = struct("license", "containment", "first_word", "excerpt")
    rank_key = struct(
        "containment", "evidence", (-col("first_word")).alias("early"), "excerpt"
    )
    best_matches = (
        _resolve_overlaps(_find_verified_matches(docs, config))
        .groupBy("doc_id", "license")
        .agg(max_by(match, rank_key).alias("match"))
    )
    return (
        docs.select("doc_id")
        .unionByName(best_matches.drop("license"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(sort_array(collect_list("match")).alias("matches"))
        .select("doc_id", col("matches.license").alias("licenses"), "matches")
    )


def _words(text_col: str) -> Column:
    return words_of(lower(text_col), _WORD).alias("words")


def _map_shingles(words: Column, func: Callable[..., Column]) -> Column:
    starts = shingle_starts(words, _SHINGLE_WORDS)
    return transform(
        starts, lambda start: func(*shingle_at(words, start, _SHINGLE_WORDS))
    )


def _shingle_texts(words: Column) -> Column:
    return _map_shingles(words, partial(concat_ws, " "))


def _template_table(spark: SparkSession, config: LicenseScan) -> DataFrame:
    """Validate template lengths and return ``template`` (an index), ``license`` and ``words``."""
    templates = from_json(lit(json.dumps(config.templates)), "ARRAY<ARRAY<STRING>>")
    df = spark.range(0, 1, 1, 1).select(posexplode(templates).alias("template", "pair"))
    df = df.selectExpr("template", "pair[0] AS license", "pair[1] AS text")
    lengths = [len(re.findall(r"[^\W_]+", text)) for _, text in config.templates]
    if (
        min(lengths, default=0) <= _SHINGLE_WORDS
        or sum(lengths) * config.bands > MAX_BAND_ROWS
    ):
        max_words = MAX_BAND_ROWS // config.bands
        raise ValueError(
            f"templates need three words each, and at most {max_words} in all"
        )
    return df.select("template", "license", _words("text"))


def _lsh_bands(texts: DataFrame, config: LicenseScan, width: int) -> DataFrame:
    """Explode texts to one row per window and band, with ``start`` and ``band_key``.

    Each window spans ``width`` shingle ``hashes``. No lambda expressions follow the first
    generator, so Spark compiles these steps and the subsequent join into a single loop that never
    copies a text's arrays.
    """
    hashes = col("hashes")
    start = col("start")
    band = col("band")
    starts = sequence(lit(0), greatest(size(hashes) - 2, lit(0)), lit(width - 1))

    def min_hash(row: int) -> Column:
        seed = F.hash(band * config.band_rows + row)
        positions = (least(start + offset, size(hashes) - 1) for offset in range(width))
        return least(*[F.hash(hashes[pos].bitwiseXOR(seed)) for pos in positions])

    return (
        evaluate_once(texts, "hashes", _map_shingles(col("words"), F.hash))
        .withColumn("start", explode(starts))
        .withColumn("band", explode(sequence(lit(0), lit(config.bands - 1))))
        .withColumn("band_key", xxhash64(*map(min_hash, range(config.band_rows))))
    )


def _find_candidates(
    docs: DataFrame, templates: DataFrame, config: LicenseScan
) -> DataFrame:
    """Return ``doc_id``, ``template``, the excerpt ``near`` a collision and its offset ``from``.

    A single common shingle such as "of the" can cause a band collision, so an excerpt is only
    extracted when both shingles of the template window occur in the text window.
    """

    def hash_pair(start: Column) -> Column:
        return xxhash64(*shingle_at(col("hashes"), start, _TEMPLATE_WINDOW))

    start, length = col("start"), col("length")
    band_index = _lsh_bands(templates, config, _TEMPLATE_WINDOW).select(
        "band_key",
        "template",
        start.alias("offset"),
        hash_pair(start).alias("pair"),
        size("words").alias("length"),
    )
    positions = (start + shift for shift in range(_TEXT_WINDOW - _TEMPLATE_WINDOW + 1))
    match_pos = coalesce(
        *[when(hash_pair(pos) == col("pair"), pos) for pos in positions]
    )
    # Pad the excerpt because inserted or deleted words shift the rest of a match.
    padding = 4 + 2 * floor(length / 5).cast("int")
    excerpt_start = greatest(match_pos - col("offset") - padding, lit(0))
    excerpt = array_join(F.slice("words", excerpt_start + 1, length + 2 * padding), " ")
    return (
        _lsh_bands(docs.select("doc_id", _words("text")), config, _TEXT_WINDOW)
        .join(broadcast(band_index), "band_key")
        .where(match_pos.isNotNull())
        .select(
            "doc_id", "template", excerpt_start.alias("from"), excerpt.alias("near")
        )
        .distinct()
    )


def _find_verified_matches(docs: DataFrame, config: LicenseScan) -> DataFrame:
    """Return the best passage of each candidate excerpt that meets the containment threshold."""
    templates = _template_table(docs.sparkSession, config)
    expected = array_distinct(_shingle_texts(col("words"))).alias("wanted")
    hits = transform(
        "shingles", lambda text, i: when(array_contains("found", text), i + 1)
    )
    first = col("passage.first")
    n_words = col("passage.n_words")
    return (
        _find_candidates(docs, templates, config)
        .join(broadcast(templates.select("template", "license", expected)), "template")
        .transform(evaluate_once, "words", split("near", " "))
        .transform(evaluate_once, "shingles", _shingle_texts(col("words")))
        .transform(evaluate_once, "found", array_intersect("shingles", "wanted"))
        .where(size("found") / size("wanted") >= config.min_containment)
        .transform(evaluate_once, "hits", array_compact(hits))
        .transform(evaluate_once, "passage", _best_passage(config))
        .select(
            "doc_id",
            "license",
            "passage.containment",
            "passage.evidence",
            (col("from") + first - 1).alias("first_word"),
            n_words,
            array_join(F.slice("words", first, n_words), " ").alias("excerpt"),
        )
    )


def _best_passage(config: LicenseScan) -> Column:
    """Select the matching span of ``shingles`` with the strongest ``evidence``.

    ``hits`` holds the positions of the shingles that occur in the template.

    An excerpt can extend into the next notice, and a span that uses shingles from that notice must
    not outrank it. Spans are therefore ranked first by whether their first and last matched
    shingles agree with template order, then by matched shingles minus missing and extra ones.
    """
    hits, n_expected = col("hits"), size("wanted")
    run_starts = array_except(hits, transform(hits, lambda pos: pos + 1))
    run_ends = array_except(hits, transform(hits, lambda pos: pos - 1))

    def get_endpoints(matched: Column) -> Column:
        return array(element_at(matched, 1), element_at(matched, -1))

    def score_passage(first: Column, last: Column, matched: Column) -> Column:
        n_matched = size(matched)
        n_extra = (
            last - first - (array_position(hits, last) - array_position(hits, first))
        )
        in_order = get_endpoints(matched) == bind(
            array_intersect("wanted", matched), get_endpoints
        )
        score = 2 * n_matched - n_expected - n_extra
        passage = struct(
            struct(in_order.alias("in_order"), score.alias("score")).alias("evidence"),
            (first - last).alias("short"),
            (-first).alias("early"),
            first.alias("first"),
            (last - first + _SHINGLE_WORDS).alias("n_words"),
            (n_matched / n_expected).alias("containment"),
        )
        return when(n_matched / n_expected >= config.min_containment, passage)

    def match_span(first: Column, last: Column) -> Column:
        matched = array_intersect(
            F.slice("shingles", first, last - first + 1), "wanted"
        )
        return bind(matched, partial(score_passage, first, last))

    def find_best_from(first: Column) -> Column:
        ends = F.filter(
            run_ends,
            lambda end: (end - first + 1) / n_expected >= config.min_containment,
        )
        return array_max(transform(ends, lambda last: match_span(first, last)))

    return array_max(transform(run_starts, find_best_from))


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a match with stronger evidence."""
    first = col("first_word")
    by_word = matches.withColumn(
        "word", explode(sequence(first, first + col("n_words") - 1))
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("doc_id", "word"))
    return (
        by_word.withColumn("strongest", max_evidence)
        .groupBy(*matches.columns)
        .agg(F.max("strongest").alias("strongest"))
        .where(col("evidence") == col("strongest"))
    )
