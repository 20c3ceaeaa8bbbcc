"""Streaming tests with out-of-order rows, multiple micro-batches, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_micros

from docsink import IndexStore, LoadOptions, LoadRefused
from docsink.jobs.data import (
    JSON_PURCHASE_FIELDS,
    PURCHASE_COLUMNS,
    PURCHASE_ORDER,
    stream_table,
)
from docsink.streaming import increments, loads, monitors
from tests.helpers import assert_same_rows, collect_rows
from tests.job_checks import check_job
from tests.plain import formats
from tests.plain.tables import Tables, group_by

N_INCREMENTS = 3
KEYED_LOAD_OPTIONS = LoadOptions(
    "ledger", id="id", columns=PURCHASE_COLUMNS, bulk_actions=40
)


@pytest.fixture(scope="module")
def tables(awkward_dir):
    return Tables(awkward_dir)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, settings):
    """Return a function that feeds tables in micro-batches, starting a new query for each.

    The second micro-batch's commit file is deleted to simulate a failure just before the commit,
    so Spark replays that micro-batch.
    """
    settings("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    commits_dir = tmp_path / "checkpoint" / "commits"

    def run(table_names, start_query):
        for batch_id in range(N_INCREMENTS):
            for name in table_names:
                table = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
                shuffled_indices = random.Random(name).sample(
                    range(len(table)), len(table)
                )
                (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
                batch = table.take(shuffled_indices[batch_id::N_INCREMENTS])
                pq.write_table(
                    batch, input_dir / f"{name}.parquet" / f"{batch_id}.parquet"
                )
            start_query(
                *[stream_table(spark, str(input_dir), name) for name in table_names]
            ).awaitTermination()
            if batch_id == 1:
                for filename in (f"{batch_id}", f".{batch_id}.crc"):
                    (commits_dir / filename).unlink(missing_ok=True)

    return run


def test_late_rows_never_overwrite_newer_ones(
    spark, feed, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "COMPACT_AT_FOLDERS", 3)
    store = IndexStore(spark, str(tmp_path))
    checkpoint = str(tmp_path / "checkpoint")
    args = (
        store,
        KEYED_LOAD_OPTIONS,
        PURCHASE_ORDER,
        checkpoint,
        unix_micros("event_time"),
    )
    feed(["purchases"], lambda df: loads.stream_into_index(df, *args))
    stored_df = store.read("ledger").select(
        "doc_id", "origin.task_id", "origin.position", "doc"
    )
    check_job("stream_keyed_load", collect_rows(stored_df), tables)
    catalog = store.catalog()
    assert (catalog.n_loads, len(catalog.indices["ledger"].folders)) == (
        N_INCREMENTS + 1,
        2,
    )


def test_each_line_is_stored_or_quarantined_once(spark, feed, tables, tmp_path):
    store = IndexStore(spark, str(tmp_path))
    checkpoint = str(tmp_path / "checkpoint")
    quarantine = loads.get_quarantine_table(spark, str(tmp_path / "quarantine"))
    feed(
        ["json_lines"],
        lambda lines_df: loads.stream_json_lines(
            lines_df,
            JSON_PURCHASE_FIELDS,
            store,
            LoadOptions("feed"),
            quarantine,
            checkpoint,
        ),
    )
    expected_docs = [
        (formats.encode_document(line),) for line in tables.jsonl if not line["reason"]
    ]
    expected_rejects = [
        (line["raw_line"], line["reason"]) for line in tables.jsonl if line["reason"]
    ]
    assert_same_rows(collect_rows(store.read("feed").select("doc")), expected_docs)
    assert_same_rows(
        collect_rows(quarantine.read().select("raw_line", "reject_reason")),
        expected_rejects,
    )


def test_each_row_is_in_exactly_one_request(spark, feed, tables, tmp_path, awkward_dir):
    def create_outbox(df):
        return loads.RequestOutbox(
            df, KEYED_LOAD_OPTIONS, PURCHASE_ORDER, str(tmp_path)
        )

    feed(["purchases"], lambda df: create_outbox(df).start())
    outbox = create_outbox(stream_table(spark, awkward_dir, "purchases"))
    packed_rows = collect_rows(
        outbox.packed_rows().select("task_id", "row_no", "increment_no")
    )
    increment_by_row = {
        (task_id, row_no): increment_no for task_id, row_no, increment_no in packed_rows
    }
    assert (
        len(packed_rows) == len(tables.rows)
        and len(set(increment_by_row.values())) == N_INCREMENTS
    )

    def build_request_body(rows):
        return "".join(
            f"{formats.encode_bulk_action(formats.encode_doc_id(r['id']))}\n{r['doc']}\n"
            for r in rows
        )

    rows = [
        {**r, "increment": increment_by_row[r["task_id"], r["row_no"]]}
        for r in tables.rows
    ]
    expected = [
        (*key, batch_no, build_request_body(batch))
        for key, group_rows in group_by(rows, "increment", "task_id").items()
        for batch_no, batch in enumerate(
            formats.cut(group_rows, lambda row: row["doc_bytes"], 40)
        )
    ]
    stored_df = outbox.requests.read().select(
        "increment_no", "task_id", "batch_no", "body"
    )
    assert_same_rows(collect_rows(stored_df), expected)


@pytest.mark.parametrize(
    ("job", "names", "monitor", "finish"),
    [
        ("stream_run_totals", ["task_reports"], monitors.running_totals, None),
        ("stream_node_health", ["bulk_attempts"], monitors.node_health, None),
        (
            "stream_unacknowledged_requests",
            ["bulk_requests", "bulk_attempts"],
            monitors.acknowledgements,
            monitors.unacknowledged,
        ),
    ],
)
def test_streaming_monitors_match_batch_results(
    feed, tables, tmp_path, monkeypatch, job, names, monitor, finish
):
    monkeypatch.setattr(increments, "WEIGH_EVERY", 2)
    monkeypatch.setattr(increments.IncrementTable, "size_of", lambda *_: 1)
    started_monitors = []

    def start_monitor(*streams):
        started_monitors.append(monitor(*streams, str(tmp_path)))
        return started_monitors[-1].start()

    feed(names, start_monitor)
    result_df = started_monitors[-1].read()
    check_job(job, collect_rows(finish(result_df) if finish else result_df), tables)
    assert collect_rows(
        started_monitors[-1]._recent_updates().select("increment_no").distinct()
    ) == [(2,)]


def test_stream_rejects_replace_mode(spark, awkward_dir, tmp_path):
    stream_df = stream_table(spark, awkward_dir, "purchases")
    with pytest.raises(LoadRefused, match="mode"):
        loads.RequestOutbox(
            stream_df, LoadOptions("ledger", "replace"), PURCHASE_ORDER, str(tmp_path)
        )
