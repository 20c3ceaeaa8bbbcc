"""Mix sources to target weights by upsampling or downsampling their documents.

If a source's target is 2.3 times its size, every document gets two guaranteed copies. The rest is
selected by Pareto order sampling (Rosén, 1997): documents are ranked by random odds divided by
inclusion odds, and a fixed number with the lowest values is selected. Sampling is stratified by
document size, so a fixed document count also approximates a fixed word count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    nanvl,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from docsink.functions.columns import sum_or_zero
from docsink.llm.text import uniform, temp_column_name, with_fields
from docsink.operators.ordering import sum_preceding, with_running_total
from docsink.operators.skew import MAX_BROADCAST_ROWS, find_hot_keys, salted_join
from docsink.storage import ScratchTables, materialize

_CLASSES_PER_DOUBLING = 2
# Priorities and weights are summed as decimals; these bounds prevent overflow.
_MIN_PRIORITY = 1e-9
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class Mix:
    """Configuration for source mixing.

    The target size is ``share`` times the corpus size, with at most ``max_copies`` per document.
    Within a size class, sampling probability is proportional to the ``priority`` column, whose
    values are clamped to [1e-9, 1e12]. Null and NaN are treated as 1e-9.
    """

    share: float = 1.0
    max_copies: int = 3
    priority: str = "size"
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "share cannot be negative, and max_copies must be at least 1"
            )


def mix_sources(docs: DataFrame, weights: DataFrame, config: Mix = Mix()) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and each row's number of ``copies`` in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``size``, and ``weights`` has ``source`` and ``weight``.
    Targets are proportional to weight and capped at ``max_copies`` times the source size, with the
    excess redistributed. Null is treated as a regular source. Sources with a missing, negative or
    NaN weight get no copies, and weights are capped at 1e12.

    A null size is treated as 0, and such rows get only the guaranteed copies. Randomness depends
    only on the ID and seed, so reruns are reproducible. Duplicate rows are all counted and are
    sampled together; other ties go to the smaller ID. Empty input gives empty output. Other columns
    pass through unless an output has the same name, and are only shuffled if there are too many
    strata to broadcast.
    """
    row_col = temp_column_name()
    units = docs.select(struct("*").alias(row_col), *_unit_columns(config))
    with ScratchTables(docs.sparkSession) as scratch:
        narrow_units = scratch.table(units.drop(row_col), "mix-units")
        strata = narrow_units.groupBy("stratum", "source", "size_class").agg(
            count("*").alias("n_docs"),
            F.sum("size").alias("words"),
            # Sum as decimals so that the result does not depend on row order.
            F.sum(col("priority").cast("decimal(38,9)"))
            .cast("double")
            .alias("priorities"),
            F.sum((col("priority") * col("size")).cast("decimal(38,9)")).alias(
                "moment"
            ),
        )
        strata = scratch.table(strata, "mix-strata")
        sources = scratch.table(_aggregate_by_source(strata, weights), "mix-sources")
        sample_sizes = scratch.table(
            _sample_sizes(_with_targets(sources, config)), "mix-samples"
        )
        can_broadcast = sample_sizes.count() <= MAX_BROADCAST_ROWS
        eligible = _with_stratum(
            narrow_units, sample_sizes.where(col("n_drawn") > 0), can_broadcast
        )
        plan = materialize(
            sample_sizes.join(_rank_cutoffs(eligible), "stratum", "left"), "mix-plan"
        )

    is_sampled = coalesce(_rank_key() <= col("last_drawn"), lit(False))
    copies = (col("certain") + is_sampled.cast("int")).cast("int").alias("copies")
    result_col = temp_column_name()
    mixed = _with_stratum(units, plan, can_broadcast).select(
        f"{row_col}.*", struct("source_size", "target", copies).alias(result_col)
    )
    return with_fields(mixed, col(result_col)).drop(result_col)


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the :func:`mix_sources` output ``copies`` times."""
    copy_col = temp_column_name()
    return mixed.withColumn(copy_col, explode(array_repeat(lit(0), "copies"))).drop(
        copy_col
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in round-robin order.

    Sources are sorted by code point, with null last.
    """
    sources = (
        docs.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    numbered = with_running_total(sources, "number", lit(1), [], ["is_null", "source"])
    weight = lit([float(value) for value in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _unit_columns(config: Mix) -> list[Column]:
    size = greatest(col("size").cast("long"), lit(0))
    size_class = coalesce(floor(log2(size) * _CLASSES_PER_DOUBLING), lit(-1))
    random_value = uniform("doc_id", lit(config.seed))
    return [
        col("doc_id"),
        col("source"),
        size.alias("size"),
        size_class.alias("size_class"),
        concat_ws(":", size_class, "source").alias("stratum"),
        _clamp_factor(config.priority, _MIN_PRIORITY).alias("priority"),
        (random_value / (1 - random_value)).alias("random_odds"),
    ]


def _clamp_factor(factor_col: str, min_value: float) -> Column:
    """Clamp a column to ``[min_value, _MAX_FACTOR]``, mapping null and NaN to ``min_value``."""
    value = nanvl(col(factor_col).cast("double"), lit(min_value))
    return least(greatest(value, lit(min_value)), lit(_MAX_FACTOR))


def _aggregate_by_source(strata: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source with its weight and up to 128 strata, longest texts first."""
    expected_size = (col("moment") / col("priorities")).alias("drawn_size")
    stratum = struct(
        "size_class", "stratum", "n_docs", "words", "priorities", expected_size
    )
    sources = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        sort_array(collect_list(stratum), asc=False).alias("strata"),
    )
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max(_clamp_factor("weight", 0.0)).alias("weight")
    )
    joined = sources.join(
        source_weights, col("source").eqNullSafe(col("weighted")), "left"
    )
    return joined.select(
        "source_size", "strata", coalesce("weight", lit(0.0)).alias("weight")
    )


def _with_targets(sources: DataFrame, config: Mix) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * config.max_copies).otherwise(0)
    level, prev_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        corpus_size, n_capped, capped_words, uncapped_weight = sources.agg(
            sum_or_zero(size),
            count_if(is_capped),
            sum_or_zero(when(is_capped, cap)),
            sum_or_zero(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if not uncapped_weight:
            return sources.withColumn("target", cap.cast("double"))
        if n_capped <= prev_capped:
            return sources.withColumn("target", least(cap, weight * level))
        level = (config.share * corpus_size - capped_words) / float(uncapped_weight)
        prev_capped = n_capped


def _sample_sizes(sources: DataFrame) -> DataFrame:
    """Compute each stratum's guaranteed copies (``certain``) and sample size (``n_drawn``).

    Sampled documents get one extra copy. Rounding error carries over to strata of shorter texts.
    """
    # Round so that floating-point error cannot turn an exact 2x target into slightly less.
    rate = coalesce(F.round(try_divide("target", "source_size"), 12), lit(0.0))
    fraction = rate - floor(rate)

    def allocate(acc: Column, stratum: Column) -> Column:
        word_budget = acc["owed"] + fraction * stratum["words"]
        rounded_count = floor(try_divide(word_budget, stratum["drawn_size"]) + 0.5)
        n_drawn = least(greatest(rounded_count, lit(0)), stratum["n_docs"])
        return struct(
            (word_budget - n_drawn * stratum["drawn_size"]).alias("owed"),
            array_append(acc["sizes"], n_drawn).alias("sizes"),
        )

    initial = struct(
        lit(0.0).alias("owed"), array().cast("array<bigint>").alias("sizes")
    )
    sizes = aggregate("strata", initial, allocate)["sizes"]
    strata = zip_with(
        "strata", sizes, lambda stratum, n: stratum.withField("n_drawn", n)
    )
    guaranteed_copies = floor(rate).alias("certain")
    sample_sizes = sources.select(
        "source_size", "target", guaranteed_copies, inline(strata)
    )
    return sample_sizes.drop("size_class", "words", "drawn_size")


def _with_stratum(
    units: DataFrame, strata: DataFrame, can_broadcast: bool
) -> DataFrame:
    if can_broadcast:
        return units.join(broadcast(strata), "stratum")
    return salted_join(
        units, strata, "stratum", find_hot_keys(strata, "stratum", "n_docs"), ["doc_id"]
    )


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds, or 0 if the inclusion probability is 1."""
    inclusion_prob = least(
        col("n_drawn") * col("priority") / col("priorities"), lit(1.0)
    )
    return try_divide(col("random_odds") * (1 - inclusion_prob), inclusion_prob)


def _rank_key() -> Column:
    return struct(_pareto_rank().alias("rank"), "random_odds", "doc_id")


def _rank_cutoffs(units: DataFrame) -> DataFrame:
    """Find the rank key of the ``n_drawn``-th document in each stratum without a full sort.

    Ranks are counted in roughly ``sqrt(n_docs)`` buckets, and only the bucket containing the
    cutoff is sorted.
    """
    n_docs = col("n_docs")
    n_drawn = col("n_drawn")
    rank = _pareto_rank()
    odds = rank * n_drawn / (n_docs - n_drawn + 1)
    scaled_rank = when(rank > 0, 1 - 1 / (1 + odds)).otherwise(
        -1 / (1 + col("random_odds"))
    )
    bucket = floor(scaled_rank * ceil(sqrt(n_docs))).alias("bucket")
    ranked = units.select("stratum", "n_drawn", bucket, _rank_key().alias("key"))

    bucket_counts = ranked.groupBy("stratum", n_drawn.alias("place"), "bucket").count()
    cutoff_bucket_rows = ranked.join(
        _value_at_rank(bucket_counts, "bucket"), ["stratum", "bucket"]
    )
    key_counts = cutoff_bucket_rows.groupBy("stratum", "place", "key").count()
    return _value_at_rank(key_counts, "key").select(
        "stratum", col("key").alias("last_drawn")
    )


def _value_at_rank(counts: DataFrame, value: str) -> DataFrame:
    """Return each stratum's ``value`` at 1-based rank ``place``, and its position among ties."""
    n_preceding = sum_preceding(
        col("count"), Window.partitionBy("stratum").orderBy(value)
    )
    relative_ranks = counts.withColumn("place", col("place") - n_preceding)
    return relative_ranks.where(col("place").between(1, col("count"))).drop("count")
