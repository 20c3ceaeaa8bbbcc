"""Tests for index stores, stable table names, request file exports and incremental loads."""

import os
from datetime import UTC, datetime, timedelta
from functools import partial
from hashlib import sha256
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get_json_object,
    lit,
    raise_error,
    upper,
    when,
)

from docsink import (
    Caps,
    DocsinkError,
    Field,
    IndexStore,
    LoadFailed,
    LoadOptions,
    LoadRefused,
    LoadStopped,
    RowOrder,
    export_requests,
    load,
    load_documents,
    load_routed,
    replace_table,
    storage,
    to_documents,
    to_requests,
)
from docsink.jobs import drills, inserts
from docsink.plans import report as reports
from docsink.plans.incremental import load_new_files
from docsink.sinks import index_store
from docsink.sinks.client import Endpoint
from docsink.sinks.stand_ins import (
    AcceptAllTransport,
    ItemFailureTransport,
    RequestFailureTransport,
)
from docsink.sinks.tables import published_generation, table_generations
from docsink.sources.csv import parse_csv_lines
from docsink.sources.files import read_lines
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows

RUN_TIME = datetime(2024, 12, 1, 2, tzinfo=UTC)
LATER_RUN_TIME = RUN_TIME + timedelta(hours=1)
REJECT_ALL_ENDPOINT = Endpoint(lambda: ItemFailureTransport(lambda *_: 400))


@pytest.fixture
def store(spark, tmp_path):
    return IndexStore(spark, str(tmp_path))


def documents(store, name):
    return sorted(collect_rows(store.read(name).select("doc_id", "doc")))


def with_failing_column(df, column):
    """Return a DataFrame that raises when a non-null value of `column` is evaluated."""
    value = col(column)
    error = raise_error("made to fail")
    return df.withColumn(column, when(value.isNotNull(), error).otherwise(value))


def test_later_load_upserts_and_compaction_preserves_result(spark, store, tmp_path):
    options = LoadOptions("shop", id="id", unique_ids=True)
    load(spark.range(2).selectExpr("id", "'old' AS v"), store, options)
    assert "Exchange" not in get_physical_plan(store.read("shop"))
    load(spark.range(1, 3).selectExpr("id"), store, options)
    expected = [("0", '{"id":0,"v":"old"}'), ("1", '{"id":1}'), ("2", '{"id":2}')]
    assert documents(IndexStore(spark, store.root), "shop") == expected

    store.compact("shop")
    assert documents(store, "shop") == expected
    assert sorted(collect_rows(store.read("shop").select("first_load"))) == [
        (1,),
        (1,),
        (2,),
    ]
    assert "Exchange" not in get_physical_plan(store.read("shop"))
    assert len(list(tmp_path.glob("documents-*"))) == 1


def test_read_after_small_upsert_avoids_full_index_shuffle(spark, store, monkeypatch):
    load(spark.range(5_000), store, LoadOptions("shop", id="id", unique_ids=True))
    load(
        spark.range(4).selectExpr("id % 2 AS id", "1 AS v"),
        store,
        LoadOptions("shop", id="id"),
    )
    dedup_inputs = []
    original_dedup = index_store._last_writes
    monkeypatch.setattr(
        index_store,
        "_last_writes",
        lambda df: dedup_inputs.append(df) or original_dedup(df),
    )
    stored_df = store.read("shop")
    assert [df.count() for df in dedup_inputs] == [
        6
    ] and "SortMergeJoin" not in get_physical_plan(stored_df)
    assert (stored_df.count(), stored_df.where("doc LIKE '%v%'").count()) == (5_000, 2)


def test_read_after_large_upsert_scans_each_input_once(spark, store):
    load(spark.range(-5, 5, 1, 1), store, LoadOptions("shop", id="id", unique_ids=True))
    load(
        spark.range(5_000).selectExpr("id % 4000 AS id"),
        store,
        LoadOptions("shop", id="id"),
    )
    assert get_physical_plan(store.read("shop")).count("FileScan") == 2
    assert store.read("shop").count() == 4_005


@pytest.mark.parametrize("newer_bytes", [1, 9])
def test_duplicate_and_null_id_handling_is_independent_of_upsert_size(
    spark, store, monkeypatch, newer_bytes
):
    old_rows = [
        ("a", "1"),
        ("a", "2"),
        ("b", "3"),
        ("b", "4"),
        (None, "5"),
        (None, None),
        ("c", "6"),
    ]
    new_rows = [
        ("b", "7", 2),
        ("b", "8", 1),
        ("c", "9", None),
        ("d", "10", 1),
        (None, "11", 1),
    ]
    origin = "struct(0L version, string(null) file_path, 0L task_id, 0L position, 0L load_no)"
    base_df = spark.createDataFrame(old_rows, "doc_id STRING, doc STRING")
    store.rewrite("shop", base_df.withColumn("origin", expr(origin)))
    updates_df = spark.createDataFrame(
        new_rows, "doc_id STRING, doc STRING, version BIGINT"
    )
    load_documents(updates_df, store, LoadOptions("shop"))
    updates_folder = store.catalog().indices["shop"].unsettled[0]
    monkeypatch.setattr(
        storage, "size_of", lambda _, path: newer_bytes if updates_folder in path else 5
    )

    stored_df = store.read("shop").selectExpr(
        "if(generated, 'made', doc_id)", "doc", "first_load"
    )
    unchanged_rows = [(doc_id, doc, 0) for doc_id, doc in old_rows if doc_id != "b"]
    assert_same_rows(
        collect_rows(stored_df),
        [*unchanged_rows, ("b", "7", 0), ("d", "10", 1), ("made", "11", 1)],
    )


def test_merge_small_folders_skips_large_folder(spark, store):
    options = LoadOptions("shop", id="id", unique_ids=True)
    load(spark.range(20_000), store, options)
    (large_folder,) = store.catalog().indices["shop"].folders
    for version in range(5):
        load(
            spark.range(version, 9).selectExpr("id", f"{version} AS v"), store, options
        )
        store.merge_small_folders("shop", 3)
    folders = store.catalog().indices["shop"].folders
    assert large_folder in folders and len(folders) <= 3
    updated_docs = [doc for _, doc in documents(store, "shop") if "v" in doc]
    assert updated_docs == [f'{{"id":{n},"v":{min(n, 4)}}}' for n in range(9)]
    assert store.read("shop").count() == 20_000


def test_stopped_insert_keeps_completed_requests(spark, store):
    failing_endpoint = Endpoint(
        lambda: RequestFailureTransport(
            lambda _, batch_no: [400 if batch_no == 5 else 200]
        )
    )
    df = spark.range(0, 100, 1, 1)
    options = LoadOptions("shop", bulk_actions=10)
    with pytest.raises(LoadStopped):
        load(df, IndexStore(spark, store.root, failing_endpoint), options)
    assert store.read("shop").count() == 50
    with pytest.raises(LoadStopped):
        load(df, store, options, keep=["id"], stop_when=col("id") == 27)
    assert store.read("shop").count() == 70


@pytest.mark.parametrize(
    "job", [inserts.unkeyed_insert_load, drills.insert_restart_after_stop]
)
def test_receipts_are_counted_once_per_load(spark, sample_dir, monkeypatch, job):
    calls, original_counts = [], reports._counts
    monkeypatch.setattr(
        reports, "_counts", lambda df: calls.append(df) or original_counts(df)
    )
    job(spark, sample_dir)
    assert len(calls) == 2


@pytest.mark.parametrize(("n_rows", "status"), [(0, 200), (30, 200), (30, 400)])
def test_report_is_identical_with_and_without_report_folder(
    spark, tmp_path, n_rows, status
):
    endpoint = Endpoint(
        lambda: RequestFailureTransport(
            lambda _, batch_no: [status if batch_no else 200]
        )
    )
    df = spark.range(0, n_rows, 1, 1).selectExpr(
        "nullif(id % 3, 0) task", "nullif(id % 4, 0) id"
    )
    options = LoadOptions("shop", id="id", bulk_actions=10)
    order = RowOrder("task", "id")

    def load_and_save_report(folder, **kwargs):
        try:
            report = load(
                df, IndexStore(spark, str(tmp_path), endpoint), options, order, **kwargs
            )
        except LoadStopped as exc:
            report = exc.report
        report.save(folder)
        tasks = collect_rows(spark.read.parquet(f"{folder}/tasks"))
        assert_same_rows(collect_rows(report.tasks()), tasks)
        assert (report.error is None) == (status == 200)
        return (
            report.error,
            storage.JsonStateStore(spark, f"{folder}/totals").read(),
            set(tasks),
        )

    assert load_and_save_report(
        f"{tmp_path}/own", report_folder=f"{tmp_path}/own"
    ) == load_and_save_report(f"{tmp_path}/later")


def test_dropped_folders_from_another_process_are_listed_as_unused(
    spark, store, monkeypatch
):
    options = LoadOptions("shop", "replace")
    load(spark.range(1), store, options, run_time=RUN_TIME)
    (old_folder,) = store.catalog().indices["shop_20241201-020000"].folders
    assert store.unused_folders() == []
    monkeypatch.setattr(storage, "_own_folders", set())
    load(spark.range(2), store, options, run_time=LATER_RUN_TIME)
    assert store.unused_folders() == [f"{store.root}/{old_folder}"]


def test_scratch_tables_are_deleted_on_context_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    storage._check_shared(spark, str(tmp_path))
    with storage.ScratchTables(spark) as scratch:
        first_df, second_df = (scratch.table(spark.range(3), "step") for _ in range(2))
        scratch.drop(first_df)
        assert second_df.count() == 3 and len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())


class FailOnFirstAttempt(AcceptAllTransport):
    """Simulate executor loss by killing the worker partway through a task's first attempt."""

    def send(self, node, request):
        if request.label.endswith("/3") and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return super().send(node, request)


def test_task_retry_does_not_duplicate_documents(spark, tmp_path, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    store = IndexStore(spark, str(tmp_path), Endpoint(FailOnFirstAttempt))
    report = load(
        spark.range(0, 200, 1, 2), store, LoadOptions("shop", bulk_actions=10)
    )
    assert report.inserted == store.read("shop").count() == 200


def test_snapshot_retains_files_during_compaction(spark, store):
    load(spark.range(2), store, LoadOptions("shop", id="id"))
    with store.snapshot() as catalog:
        store.compact("shop")
        (folder,) = catalog.indices["shop"].folders
        assert spark.read.parquet(f"{store.root}/{folder}").count() == 2


def test_rejects_column_that_collides_with_receipt_column(spark, store):
    with pytest.raises(LoadRefused, match="outcome"):
        load(
            spark.range(1).selectExpr("id AS outcome"),
            store,
            LoadOptions("a"),
            keep=["outcome"],
        )


def test_failed_rewrite_leaves_index_readable(spark, store):
    load(spark.range(1), store, LoadOptions("shop", id="id"))
    with pytest.raises(Exception, match="made to fail"):
        store.rewrite("shop", with_failing_column(store.read("shop"), "doc"))
    assert documents(store, "shop") == [("0", '{"id":0}')]


def test_insert_via_alias_writes_to_backing_index(spark, store):
    load(spark.range(1), store, LoadOptions("shop", "replace"), run_time=RUN_TIME)
    load(spark.range(1), store, LoadOptions("shop"))
    assert store.read("shop_20241201-020000").count() == 2


def test_failed_replace_removes_data_files_but_keeps_dead_letters(spark, tmp_path):
    store = IndexStore(spark, str(tmp_path), REJECT_ALL_ENDPOINT)
    with pytest.raises(LoadFailed) as exc_info:
        load(spark.range(3), store, LoadOptions("shop", "replace"))
    assert not store.catalog().indices and not list(tmp_path.glob("documents-*"))
    dead_letters_df = spark.read.parquet(exc_info.value.report.dead_letter_folder)
    assert collect_rows(dead_letters_df.select("item_status")) == [(400,)] * 3


def test_routed_indices_use_separate_requests_and_files(spark, store):
    suffix = concat(lit("-é"), col("id") % 3)
    report = load_routed(
        spark.range(30), store, LoadOptions("day", bulk_actions=4), suffix
    )
    assert report.n_requests == 9
    files_df = spark.read.parquet(*store.read("day-é1").inputFiles())
    assert collect_rows(files_df.groupBy("index_name").count()) == [("day-é1", 10)]
    with pytest.raises(LoadRefused, match="index_name"):
        load_routed(spark.range(3), store, LoadOptions("day"), upper(suffix))


def test_large_routed_index_is_split_across_senders_regardless_of_compression(
    spark, store
):
    df = spark.range(0, 2_000, 1, 1).selectExpr(
        "0 AS task", "id AS position", "7 AS id", "repeat('x', 100000) AS text"
    )
    suffix = when(col("position") < 10, "-small").otherwise("-large")
    order = RowOrder("task", "position")
    report = load_routed(df, store, LoadOptions("day", id="id"), suffix, order)
    bytes_by_sender = dict(
        collect_rows(report.receipts.groupBy("sender").sum("doc_bytes"))
    )
    assert report.accepted == 2_000 and max(bytes_by_sender.values()) < 80 * 1024**2
    assert report.receipts.where("index_name = 'day-small' AND pos = 0").count() == 1
    stored_rows = collect_rows(store.read().select("index_name", "origin.position"))
    assert sorted(stored_rows) == [("day-large", 1_999), ("day-small", 9)]


def test_split_index_without_row_order_keeps_last_write_in_partition(spark, store):
    df = spark.range(0, 300, 1, 1).selectExpr(
        "id % 30 AS id", "id AS n", "repeat('x', 100000) t"
    )
    report = load_routed(df, store, LoadOptions("day", id="id"), lit("-1"))
    assert report.receipts.select("sender").distinct().count() > 1
    stored_df = store.read().select(get_json_object("doc", "$.n").cast("int"))
    assert sorted(collect_rows(stored_df)) == [(n,) for n in range(270, 300)]


def route_by_remainder(spark, store, n_rows, n_indices, value=0):
    df = spark.range(0, n_rows, 1, 1).withColumn("value", lit(value))
    load_routed(
        df, store, LoadOptions("day", id="id"), (col("id") % n_indices).cast("string")
    )


def test_routed_index_names_are_stored_in_catalog_table(spark, store):
    route_by_remainder(spark, store, 20, 20)
    assert "day" not in repr(store.catalog())
    catalog_rows = collect_rows(
        store.catalog_table().where("created_at IS NOT NULL").drop("created_at")
    )
    assert sorted(catalog_rows) == sorted((f"day{n}", []) for n in range(20))
    assert store.resolve("day7") == ["day7"] and store.resolve("day20") == []
    with pytest.raises(LoadRefused, match="index_exists"):
        store.create_index("day7", RUN_TIME)


def test_routed_indices_can_be_overwritten_aliased_compacted_and_dropped(spark, store):
    def read_values(name=None):
        value = get_json_object("doc", "$.value").cast("int")
        return sorted(
            collect_rows(store.read(name).select(col("doc_id").cast("int"), value))
        )

    route_by_remainder(spark, store, 0, 4)
    route_by_remainder(spark, store, 8, 4)
    store.move_alias("today", [], "day0")
    route_by_remainder(spark, store, 4, 4, value=1)
    store.compact("day1")
    with store.snapshot():
        store.drop_index("day2")
    assert read_values("today") == [(0, 1), (4, 0)] and read_values("day3") == [
        (3, 1),
        (7, 0),
    ]
    assert read_values() == [(0, 1), (1, 1), (3, 1), (4, 0), (5, 0), (7, 0)]
    assert sorted(row[0] for row in collect_rows(store.catalog_table())) == [
        "day0",
        "day1",
        "day3",
    ]
    unused_df = spark.read.parquet(*store.unused_folders())
    assert collect_rows(unused_df.select("index_name")) == [("day2",)] * 3


def test_discard_only_deletes_folders_created_by_this_process(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    owned_folder = storage.unique_folder_path(str(tmp_path), "ours")
    spark.range(1).write.parquet(owned_folder)
    for path in (tmp_path / "theirs", tmp_path, f"{owned_folder}/.."):
        assert not storage.discard(spark, str(path))
    assert storage.discard(spark, owned_folder)
    assert [entry.name for entry in tmp_path.iterdir()] == ["theirs"]


def test_cluster_session_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DocsinkError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_incremental_run_does_not_advance_bookmark(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    state_path = str(tmp_path / "state")
    input_dir.mkdir()
    read_lines_after = partial(read_lines, spark, str(input_dir))
    parse = partial(parse_csv_lines, fields=[Field("n", "long")])

    def run_load(target_store):
        result = load_new_files(
            spark,
            read_lines_after,
            parse,
            target_store,
            LoadOptions("inbox"),
            state_path,
        )
        return result._replace(last_path=result.last_path.rpartition("/")[2])

    (input_dir / "a").write_text("n\n1\n")
    assert run_load(store) == (1, 1, 0, "a")
    (input_dir / "b").write_text("n\n1\n")
    # Deliberately invalid gzip: the run fails if it opens a file that sorts before the bookmark.
    (input_dir / "0.gz").write_text("not compressed")
    with pytest.raises(LoadFailed):
        run_load(IndexStore(spark, store.root, REJECT_ALL_ENDPOINT))
    assert run_load(store) == (1, 1, 0, "b")
    assert store.read("inbox").count() == 2


class TestStableTableNames:
    @pytest.fixture
    def name(self):
        return f"view_{uuid4().hex}"

    def test_refresh_drops_only_its_own_generations(self, spark, name, tmp_path):
        spark.range(1).write.saveAsTable(f"{name}_20200101_000000")
        replace_table(spark.range(3), name, str(tmp_path), RUN_TIME)
        generation = replace_table(
            spark.table(name).where("false"), name, str(tmp_path), LATER_RUN_TIME
        )
        assert (
            generation == published_generation(spark, name) == f"{name}_20241201_030000"
        )
        assert list(table_generations(spark, name)) == [f"default.{generation}"]
        assert spark.table(name).count() == 0 and len(list(tmp_path.iterdir())) == 1
        assert spark.table(f"{name}_20200101_000000").count() == 1

    def test_failed_or_repeated_refresh_preserves_existing_data(
        self, spark, name, tmp_path
    ):
        replace_table(spark.range(3), name, str(tmp_path), RUN_TIME)
        with pytest.raises(Exception, match="made to fail"):
            replace_table(
                with_failing_column(spark.range(1), "id"),
                name,
                str(tmp_path),
                LATER_RUN_TIME,
            )
        with pytest.raises(LoadRefused, match="generation_exists"):
            replace_table(spark.range(1), name, str(tmp_path), RUN_TIME)
        assert (
            spark.table(name).count() == 3 and len(table_generations(spark, name)) == 1
        )

    def test_rejects_existing_table_or_invalid_name(self, spark, name, tmp_path):
        spark.range(1).write.saveAsTable(name)
        with pytest.raises(LoadRefused, match="alias_clash"):
            replace_table(spark.range(3), name, str(tmp_path))
        with pytest.raises(LoadRefused, match="table_name"):
            replace_table(spark.range(3), "a; DROP TABLE b", str(tmp_path))


class TestRequestFiles:
    @pytest.fixture
    def requests(self, spark):
        df = spark.range(10).selectExpr(
            "concat('in/', id % 2) AS task", "id", "id AS n"
        )
        documents_df = to_documents(df, keep=["task", "id"], id="id")
        return to_requests(
            documents_df, "shop", caps=Caps(2), order=RowOrder("task", "id", longest=5)
        )

    @staticmethod
    def contents(folder):
        files = (file for file in (folder / "requests").rglob("*") if file.is_file())
        return {
            str(f.relative_to(folder)): sha256(f.read_bytes()).hexdigest()
            for f in files
        }

    def test_rerun_after_failure_leaves_only_files_in_manifest(
        self, requests, tmp_path, settings
    ):
        settings("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
        # A null request body fails the export after the earlier files have been written.
        invalid_df = requests.withColumn("body", when(col("batch_no") < 2, col("body")))
        with pytest.raises(PythonException):
            export_requests(invalid_df.coalesce(1), str(tmp_path), "task")
        assert (
            len(self.contents(tmp_path)) == 2 and not (tmp_path / "manifest").exists()
        )

        for _ in range(2):
            manifest_df = export_requests(requests, str(tmp_path), "task")
            assert dict(
                collect_rows(manifest_df.select("file", "sha256"))
            ) == self.contents(tmp_path)
            assert sorted(entry.name for entry in tmp_path.iterdir()) == [
                "manifest",
                "requests",
            ]

    def test_does_not_overwrite_different_export(self, requests, tmp_path):
        export_requests(requests, str(tmp_path), "task")
        original_checksums = self.contents(tmp_path)
        with pytest.raises(LoadRefused, match="export_exists"):
            export_requests(
                requests.withColumn("body", upper("body")), str(tmp_path), "task"
            )
        assert self.contents(tmp_path) == original_checksums
