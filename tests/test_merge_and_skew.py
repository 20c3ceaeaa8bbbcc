"""Tests for upsert, append and the operators that handle skewed keys."""

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from docsink import RowOrder, append, upsert
from docsink.operators import sharding
from docsink.operators.nesting import nest_latest
from docsink.operators.ordering import with_offset, with_rank
from docsink.operators.sharding import partition_by_size, shard_by_bytes, shard_by_id
from docsink.operators.skew import estimate_frequent_values, find_hot_keys, salted_join
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def incoming(spark):
    rows = [
        ("1", "early", None),
        ("1", "late", 5),
        (None, "loose", 1),
        (None, "loose", 2),
    ]
    return spark.createDataFrame(rows, "doc_id STRING, doc STRING, at INT")


@pytest.fixture(scope="module")
def existing(spark):
    return spark.createDataFrame(
        [("1", "old"), ("2", "other")], "doc_id STRING, doc STRING"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame whose keys are one third 0, one third null and one third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 90_000, 1, 4).selectExpr(
        "id div 50000 AS task", "id", key_expr
    )


def test_upsert_replaces_matched_documents_and_keeps_unmatched(existing, incoming):
    merged_df = upsert(existing, incoming, ["at"])
    assert_same_rows(
        collect_rows(merged_df.select("doc", "n_writes", "generated")),
        [
            ("late", 2, False),
            ("other", 0, False),
            ("loose", 1, True),
            ("loose", 1, True),
        ],
    )
    assert "partial_max_by" in get_physical_plan(merged_df)


def test_repeated_upsert_duplicates_only_rows_without_id(existing, incoming):
    first_df = upsert(existing.where("false"), incoming, ["at"])
    second_df = upsert(first_df, incoming, ["at"])
    assert (
        first_df.count(),
        second_df.count(),
        second_df.select("doc_id").distinct().count(),
    ) == (3, 5, 5)


def test_append_generates_unique_ids(existing, incoming):
    null_id_df = incoming.withColumn("doc_id", lit(None).cast("string"))
    ids = [
        doc_id
        for doc_id, *_ in collect_rows(append(append(existing, null_id_df), null_id_df))
    ]
    assert len(set(ids) - {None}) == len(ids) == 10


def test_detects_hot_key_among_many_rare_keys(skewed):
    hot_keys_df = find_hot_keys(
        estimate_frequent_values(skewed, ["key"]), "value", "est_rows", 1_100
    )
    assert collect_rows(hot_keys_df) == [(0, 28)]


def test_thousands_of_hot_keys_are_all_salted(spark):
    counts_df = spark.range(5_000).selectExpr("id AS key", "250000 AS n_rows")
    assert (
        find_hot_keys(counts_df, "key", "n_rows").where("_salts = 3").count() == 5_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_balances_partitions(
    spark, skewed, settings, how
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS found")
    hot_keys_df = find_hot_keys(
        skewed.groupBy("key").count(), "key", "count", rows_per_salt=470
    )
    joined_df = salted_join(skewed, lookup_df, "key", hot_keys_df, ["id"], how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )
    partition_sizes = [
        n_rows
        for _, n_rows in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_nest_latest_limits_children_before_shuffle(spark, skewed):
    parents_df = spark.createDataFrame([(0,), (2,)], "key BIGINT")
    nested_df = nest_latest(parents_df, skewed, "key", "latest", ["id"], ["id"], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(nested_df)
    assert sorted(collect_rows(nested_df.select("key", "latest.id"))) == [
        (0, [89_997, 89_994]),
        (2, []),
    ]


@pytest.mark.parametrize("block_rows", [4_000, 100_000])
def test_ranks_and_totals_are_independent_of_block_size(skewed, block_rows):
    ranked_df = with_rank(
        skewed, "rank", RowOrder("task", "id", block_rows=block_rows), "n_rows"
    )
    assert (
        ranked_df.where("rank = id % 50000 AND n_rows = 50000 - task * 10000").count()
        == 90_000
    )


def test_sparse_positions_are_ranked_in_balanced_blocks(skewed, settings, monkeypatch):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    block_sizes = []

    def with_offset_spy(df, name, weight, group_cols, block_col, *args):
        block_sizes.extend(
            n_rows
            for *_, n_rows in collect_rows(df.groupBy(*group_cols, block_col).count())
        )
        return with_offset(df, name, weight, group_cols, block_col, *args)

    monkeypatch.setattr("docsink.operators.ordering.with_offset", with_offset_spy)
    sparse_df = skewed.selectExpr("0 AS task", "id", "id * id * 100000 AS position")
    ranked_df = with_rank(sparse_df, "rank", RowOrder("task", "position"))
    assert ranked_df.where("rank = id").count() == 90_000
    assert len(block_sizes) == 8 and max(block_sizes) < 18_000


@pytest.mark.parametrize("max_named", [1, 5])
def test_ranking_materializes_only_tasks_larger_than_one_block(
    spark, monkeypatch, max_named
):
    materialized_counts = []

    def with_offset_spy(df, *args):
        materialized_counts.append(df.count())
        return with_offset(df, *args)

    monkeypatch.setattr("docsink.operators.ordering.with_offset", with_offset_spy)
    monkeypatch.setattr("docsink.operators.ordering._MAX_NAMED_TASKS", max_named)
    task_sizes = {0: 30, 1: 11, 2: 10, 3: 1}
    expected = [
        (task, 3 * rank, rank, n) for task, n in task_sizes.items() for rank in range(n)
    ]
    input_df = spark.createDataFrame(
        [row[:2] for row in expected], "task INT, place INT"
    )
    ranked_df = with_rank(
        input_df, "rank", RowOrder("task", "place", block_rows=10), "n_rows"
    )
    assert (
        sorted(collect_rows(ranked_df.select("task", "place", "rank", "n_rows")))
        == expected
    )
    assert materialized_counts == [41]


@pytest.mark.parametrize(
    ("block_rows", "tasks"), [(10, [0, 1]), (20, [0, 1]), (99, [0, 1, None])]
)
def test_duplicate_and_null_positions_get_distinct_ranks(spark, block_rows, tasks):
    positions_by_task = {
        0: [None, 0, *range(12)],
        1: [None, 50, 50],
        None: list(range(15)),
    }
    rows = [
        (task, position)
        for task, positions in positions_by_task.items()
        for position in positions
    ]
    order = RowOrder("task", "place", block_rows=block_rows)
    ranked_df = with_rank(
        spark.createDataFrame(rows, "task INT, place INT"), "rank", order
    )
    expected = [
        (task, position, rank)
        for task in tasks
        for rank, position in enumerate(positions_by_task[task])
    ]
    assert_same_rows(collect_rows(ranked_df), expected)


def test_shard_by_id_keeps_hot_id_ordered_in_single_shard(skewed):
    sharded_df = shard_by_id(
        skewed, "key", RowOrder("task", "id", block_rows=4_000), 8, 100
    )
    (hot_shard,) = collect_rows(sharded_df.where("key = 0").select("shard").distinct())
    shard_rows = collect_rows(
        sharded_df.where(col("shard") == hot_shard[0]).select("id", "batch_no", "pos")
    )
    assert [row[1:] for row in sorted(shard_rows)] == [
        divmod(rank, 100) for rank in range(len(shard_rows))
    ]


def test_shard_by_bytes_splits_evenly_across_task_boundaries(skewed):
    sizes_df = skewed.select("task", "id", lit(10).cast("long").alias("doc_bytes"))
    sharded_df = shard_by_bytes(sizes_df, RowOrder("task", "id", block_rows=4_000), 9)
    assert sharded_df.where("shard = id div 10000").count() == 90_000


@pytest.mark.parametrize("n_listed", [100_000, 10])
def test_partition_by_size_splits_only_large_keys(skewed, monkeypatch, n_listed):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_ROWS", n_listed)
    df = skewed.where("key IS NOT NULL")
    sizes_df = df.groupBy("key").agg((count("*") * 100).alias("n_bytes"))
    partitioned_df = partition_by_size(
        df, "key", sizes_df, ["id"], partition_bytes=200_000
    )
    assert_same_rows(collect_rows(partitioned_df), collect_rows(df))
    with_partition_df = partitioned_df.withColumn("partition", spark_partition_id())
    partition_sizes = dict(collect_rows(with_partition_df.groupBy("partition").count()))
    assert len(partition_sizes) >= 30 and max(partition_sizes.values()) <= 2_300
    split_keys_df = (
        with_partition_df.groupBy("key")
        .agg(count_distinct("partition").alias("n"))
        .where("n > 1")
    )
    assert collect_rows(split_keys_df.select("key")) == [(0,)]
