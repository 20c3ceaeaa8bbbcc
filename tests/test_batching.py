"""Tests for batch assignment within a task and across the blocks of a large task."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from docsink import (
    Caps,
    RowOrder,
    assign_batches,
    assign_batches_by_count,
    load_total,
    task_report,
    to_documents,
    to_requests,
)
from docsink.operators.arrow import transform_with_prefetch
from docsink.operators.cutting import split_into_batches
from docsink.operators.stretches import TaskProgress, summarize_block, with_first_batch
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.plain.formats import cut

SIZES = st.lists(st.integers(1, 30), max_size=60)
CAPS = st.builds(Caps, st.integers(0, 25), st.integers(0, 300))
property_test_settings = hypothesis_settings(
    max_examples=500, deadline=None, database=None
)


def expected_batch_positions(sizes, caps):
    """Return each row's (batch_no, pos) from the sequential reference implementation."""
    batches = cut(sizes, int, caps.bulk_actions, caps.max_bytes)
    return [
        (batch_no, pos)
        for batch_no, batch in enumerate(batches)
        for pos in range(len(batch))
    ]


def cut_in_chunks(tasks, sizes, caps, chunk_rows, first_batches=None):
    columns = {
        "task": tasks,
        "doc_bytes": sizes,
        "first_batch": first_batches or [0] * len(sizes),
    }
    chunks = pa.table(columns).to_batches(chunk_rows)
    return [
        (row["batch_no"], row["pos"])
        for batches in split_into_batches(chunks, ["task"], caps)
        for row in batches.numbered_rows().to_pylist()
    ]


@pytest.mark.parametrize(
    ("sizes", "caps", "numbers"),
    [
        pytest.param(
            [9] * 5, Caps(2, 1000), [0, 0, 1, 1, 2], id="count cap and remainder"
        ),
        pytest.param(
            [5, 5, 5], Caps(1000, 10), [0, 0, 1], id="reaching the cap closes"
        ),
        pytest.param(
            [9] * 4, Caps(1000, 10), [0, 0, 1, 1], id="overshoot is not carried"
        ),
        pytest.param(
            [2, 50, 2], Caps(1000, 10), [0, 0, 1], id="oversized joins the open batch"
        ),
        pytest.param(
            [50, 2, 2, 2], Caps(2, 10), [0, 1, 1, 2], id="either cap resets both"
        ),
        pytest.param([9, 9], Caps(2**63 - 1, 2**63 - 1), [0, 0], id="huge caps"),
        pytest.param([], Caps(), [], id="no rows"),
    ],
)
def test_batch_numbers(sizes, caps, numbers):
    assert [
        batch_no for batch_no, _ in cut_in_chunks([0] * len(sizes), sizes, caps, 100)
    ] == numbers


@property_test_settings
@given(st.lists(SIZES, max_size=4), CAPS, st.integers(1, 40))
def test_arrow_chunks_do_not_affect_batches(sizes_by_task, caps, chunk_rows):
    tasks = [task for task, sizes in enumerate(sizes_by_task) for _ in sizes]
    expected = [
        batch_pos
        for sizes in sizes_by_task
        for batch_pos in expected_batch_positions(sizes, caps)
    ]
    assert cut_in_chunks(tasks, sum(sizes_by_task, []), caps, chunk_rows) == expected


@property_test_settings
@given(SIZES, CAPS, st.integers(1, 20))
def test_blockwise_batching_matches_sequential_batching(sizes, caps, block_rows):
    progress, first_batches = TaskProgress(), []
    for start in range(0, len(sizes), block_rows):
        block = np.array(sizes[start : start + block_rows])
        positions = start + np.arange(len(block))
        summary = summarize_block(positions, block, caps)
        carryover_end, prev_first_batch, first_batch = progress.cross(summary, caps)
        n_carryover = 0 if carryover_end is None else carryover_end - start + 1
        first_batches += [prev_first_batch] * n_carryover + [first_batch] * (
            len(block) - n_carryover
        )
    assert cut_in_chunks(
        [0] * len(sizes), sizes, caps, 7, first_batches
    ) == expected_batch_positions(sizes, caps)


@pytest.fixture(scope="module")
def uneven(spark):
    """Build document sizes skewed toward one task, with position gaps and size spikes."""
    rng = random.Random(3)
    positions = {
        "hot": range(-700, 8000, 3),
        "warm": range(450),
        "cold": [10**12, 10**15],
    }
    rows_by_task = {
        task: [
            (pos, 900 if pos % 500 < 20 else rng.randint(5, 60))
            for pos in task_positions
        ]
        for task, task_positions in positions.items()
    }
    rows = [
        (task, *row) for task, task_rows in rows_by_task.items() for row in task_rows
    ]
    rng.shuffle(rows)
    return rows_by_task, spark.createDataFrame(
        rows, "task STRING, place BIGINT, doc_bytes BIGINT"
    )


@pytest.mark.parametrize(
    "caps", [Caps(17, 600), Caps(1, None), Caps(500, 30_000)], ids=str
)
def test_large_task_batches_match_reference(uneven, settings, caps):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    rows_by_task, df = uneven
    expected = [
        (task, *row, *batch_pos)
        for task, rows in rows_by_task.items()
        for row, batch_pos in zip(
            rows, expected_batch_positions([size for _, size in rows], caps)
        )
    ]
    order = RowOrder("task", "place", block_rows=100)
    assert_same_rows(collect_rows(assign_batches(df, caps, order)), expected)


def test_segment_size_is_bounded_by_block_plus_one_batch(uneven):
    order = RowOrder("task", "place", block_rows=100)
    segmented_df = with_first_batch(uneven[1], order, Caps(17, 600))
    max_rows = (
        segmented_df.groupBy("task", "first_batch")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows < 100 + 17


def test_sparse_positions_do_not_fragment_blocks(spark):
    df = spark.range(3_000).selectExpr(
        "0 AS task", "xxhash64(id) AS place", "9L AS doc_bytes"
    )
    order = RowOrder("task", "place", block_rows=200)
    caps = Caps(2, 600)
    assert (
        15
        <= with_first_batch(df, order, caps).select("first_batch").distinct().count()
        < 99
    )
    batched_rows = sorted(collect_rows(assign_batches(df, caps, order)))
    assert [row[3:] for row in batched_rows] == expected_batch_positions(
        [9] * 3_000, caps
    )


def test_precomputed_order_stats_are_reused(uneven, spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(chunks):
        for chunk in chunks:
            n_read.add(chunk.num_rows)
            yield chunk

    df = uneven[1].mapInArrow(count_rows, uneven[1].schema)
    n_rows = uneven[1].count()
    order = RowOrder("task", "place", block_rows=100).measured(df)
    assert n_read.value == n_rows
    for caps in (Caps(17, 600), Caps(500, 30_000)):
        n_read.value = 0
        collect_rows(assign_batches(df, caps, order))
        assert n_read.value == 2 * n_rows


def test_filter_on_few_large_tasks_is_pushed_down(uneven, spark, tmp_path):
    uneven[1].write.parquet(str(tmp_path / "sizes"))
    parquet_df = spark.read.parquet(str(tmp_path / "sizes"))
    filtered_df = RowOrder("task", "place", block_rows=100).in_long_tasks(parquet_df)
    assert "PushedFilters: [In(task, [hot,warm])]" in get_physical_plan(filtered_df)


@pytest.mark.parametrize(("task", "max_named"), [("task", 1), ("binary(task)", 2)])
def test_large_task_keys_stay_in_dataframe_when_not_inlinable(
    uneven, monkeypatch, task, max_named
):
    monkeypatch.setattr("docsink.operators.ordering._MAX_NAMED_TASKS", max_named)
    df = uneven[1].withColumn("task", expr(task))
    caps = Caps(17, 600)
    order = RowOrder("task", "place", block_rows=100).measured(df)
    assert order.long_tasks.names.count() == 2
    single_block_df = assign_batches(df, caps, RowOrder("task", "place"))
    assert_same_rows(
        collect_rows(assign_batches(df, caps, order)), collect_rows(single_block_df)
    )


@pytest.mark.parametrize(
    ("task", "place", "n_rows"),
    [
        pytest.param("0", "id", 0, id="no rows"),
        pytest.param("0", "id % 80", 160, id="every row twice"),
        pytest.param("CAST(NULL AS INT)", "id", 160, id="no task"),
        pytest.param("0", "CAST(NULL AS BIGINT)", 160, id="no positions"),
    ],
)
def test_empty_input_and_duplicate_or_null_keys_are_not_split(
    spark, task, place, n_rows
):
    df = spark.range(n_rows).selectExpr(
        f"{task} AS task", f"{place} AS place", "9L doc_bytes"
    )
    segmented_df = with_first_batch(
        df, RowOrder("task", "place", block_rows=100), Caps(7)
    )
    assert collect_rows(segmented_df.select("first_batch")) == [(0,)] * n_rows


def test_precomputed_order_stats_apply_to_filtered_input(spark):
    df = spark.range(203).selectExpr(
        "id DIV 200 AS task", "id * 50 AS place", "9L AS doc_bytes"
    )
    order = RowOrder("task", "place", block_rows=100).measured(df)
    batched_df = assign_batches(df.where("task = 1"), Caps(2), order)
    assert sorted(collect_rows(batched_df.select("batch_no", "pos"))) == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_count_batching_spans_blocks_without_python_udfs(uneven):
    rows_by_task, df = uneven
    batched_df = assign_batches_by_count(
        df, 70, RowOrder("task", "place", block_rows=100)
    )
    expected = [
        (task, *row, *divmod(rank, 70))
        for task, rows in rows_by_task.items()
        for rank, row in enumerate(rows)
    ]
    assert "Arrow" not in get_physical_plan(batched_df)
    assert_same_rows(collect_rows(batched_df), expected)


@pytest.mark.parametrize(
    ("major", "path"), [(7, "/shop/item/_bulk"), (10, "/shop/_bulk")]
)
def test_builds_requests_per_partition_without_shuffle(spark, major, path):
    documents = to_documents(
        spark.range(0, 3, 1, 1).selectExpr("nullif(id, 1) AS id"), id="id"
    )
    requests = to_requests(documents, "shop", "item", major, Caps(2))
    assert "Exchange" not in get_physical_plan(requests)
    assert collect_rows(requests) == [
        (0, 0, 2, 10, '{"index":{"_id":"0"}}\n{"id":0}\n{"index":{}}\n{}\n', path),
        (0, 1, 1, 8, '{"index":{"_id":"2"}}\n{"id":2}\n', path),
    ]
    assert collect_rows(task_report(requests)) == [(0, 3, 2, 18)]


def test_load_total_ignores_null_counts(spark):
    reports = spark.createDataFrame([(2,), (None,), (3,)], "inserted BIGINT")
    assert collect_rows(load_total(reports)) == [(5,)]
    assert collect_rows(load_total(reports.where("false"))) == [(0,)]


def test_prefetches_without_data_loss_when_consumer_stalls():
    fetched = []
    results = transform_with_prefetch(iter, (fetched.append(n) or n for n in range(5)))
    assert (next(results), fetched) == (0, [0])
    time.sleep(1.5)
    assert len(fetched) > 1
    assert list(results) == [1, 2, 3, 4]
