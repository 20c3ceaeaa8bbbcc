"""Failure drills that run real purchase loads against targets with injected faults.

They show operators the effect of an interruption, node failure or rerun on the actual data.
Wait times are recorded without sleeping.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from docsink.errors import LoadFailed, LoadRefused, SnapshotTimeout
from docsink.functions.columns import floor_div
from docsink.jobs.data import (
    PURCHASE_COLUMNS,
    PURCHASE_ORDER,
    RUN_TIME,
    empty_store,
    read_table,
    restored_store,
    with_row_key,
)
from docsink.operators.cleanup import with_index_sizes
from docsink.operators.ordering import with_rank
from docsink.plans.load import load
from docsink.plans.options import LoadOptions
from docsink.plans.report import LoadReport
from docsink.session import create_summary_table
from docsink.sinks.client import THROTTLED, Endpoint, Transport
from docsink.sinks.index_store import IndexStore
from docsink.sinks.stand_ins import (
    AcceptAllTransport,
    ItemFailureTransport,
    RequestFailureTransport,
    skip_wait,
)
from docsink.storage import materialize

log = logging.getLogger(__name__)

_NODES = ("node-a", "node-b", "node-c")
_TIMEOUT = None
# Simulated responses for successive attempts, keyed by the last digit of the batch number.
_UNRELIABLE_RESPONSES = {
    1: (429, 503, 200),
    3: (_TIMEOUT, 200),
    5: (400,),
    7: (503,),
    9: (404,),
}
# Maximum size of a single term that a search server can index.
_MAX_TERM_BYTES = 32_766


def insert_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into an unreliable target and report each request's attempts, backoff and outcome."""
    options = LoadOptions(
        "ledger",
        id="id",
        columns=PURCHASE_COLUMNS,
        bulk_actions=20,
        bulk_size=None,
        keep_going=True,
    )
    store = empty_store(
        spark, endpoint=_endpoint(partial(RequestFailureTransport, _simulate_responses))
    )
    report = _try_load(read_table(spark, data_dir, "purchases"), store, options)
    key_cols = ["task_id", "batch_no"]
    delivery_cols = ["attempts", "waited_ms", "outcome"]
    counts = report.receipts.groupBy(*key_cols, *delivery_cols).agg(
        count("*").alias("n_docs")
    )
    return counts.select(*key_cols, "n_docs", *delivery_cols)


def insert_with_item_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-task outcomes for a target that throttles some documents and rejects others."""
    options = LoadOptions(
        "ledger", id="row_key", columns=PURCHASE_COLUMNS, unique_ids=True
    )
    store = empty_store(
        spark, endpoint=_endpoint(partial(ItemFailureTransport, _simulate_item_status))
    )
    purchases = with_row_key(read_table(spark, data_dir, "purchases"))
    tasks = _try_load(purchases, store, options).tasks()
    rejected = col("inserted") - col("accepted")
    response_counts = tasks.select(
        "task_id", col("inserted").alias("n_rows"), "resent", rejected.alias("rejected")
    )
    doc_counts = (
        store.read("ledger").groupBy("origin.task_id").agg(count("*").alias("inserted"))
    )
    return (
        response_counts.join(doc_counts, "task_id", "left")
        .fillna(0)
        .withColumn("task_ok", col("rejected") == 0)
    )


def insert_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an insert halfway, rerun it and report the document counts for each task."""
    columns = [*PURCHASE_COLUMNS, "task_id"]
    options = LoadOptions(
        "ledger", id="id", columns=columns, bulk_actions=100, bulk_size=None
    )
    purchases = read_table(spark, data_dir, "purchases")
    order = PURCHASE_ORDER.measured(purchases)
    ranked = with_rank(purchases, "rank", order, "task_rows")
    is_second_half = col("rank") >= floor_div(col("task_rows"), 2)

    store = empty_store(spark)
    stop_args = {"keep": ["rank", "task_rows"], "stop_when": is_second_half}
    first_dir, rerun_dir = (f"{store.root}/report-{run_no}" for run_no in (1, 2))
    first_report = _try_load(
        ranked, store, options, order, report_folder=first_dir, **stop_args
    )
    reopened = IndexStore(spark, store.root)
    rerun_report = load(
        purchases, reopened, options, order, per_task=True, report_folder=rerun_dir
    )
    doc_counts = (
        store.read("ledger")
        .groupBy("origin.task_id")
        .agg(
            count_if(~col("generated")).alias("keyed_docs"),
            count_if("generated").alias("unkeyed_docs"),
        )
    )
    sent_counts = first_report.tasks().select(
        "task_id", col("inserted").alias("sent_before_stop")
    )
    return (
        rerun_report.tasks()
        .join(sent_counts, "task_id", "left")
        .join(doc_counts, "task_id", "left")
        .select("task_id", "sent_before_stop", "inserted", "keyed_docs", "unkeyed_docs")
        .fillna(0)
    )


def replace_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all index states after a replace load whose last task fails, and after the rerun."""
    options = LoadOptions("storefront", "replace", id="id", columns=PURCHASE_COLUMNS)
    purchases = read_table(spark, data_dir, "purchases")
    store = restored_store(spark, data_dir)
    last_task = purchases.agg(F.max("task_id").cast("string")).first()[0]

    def fail_last_task(task: str, batch_no: int) -> Sequence[int]:
        return (400,) if task == last_task else (200,)

    if last_task is not None:
        endpoint = _endpoint(partial(RequestFailureTransport, fail_last_task))
        failing_store = IndexStore(spark, store.root, endpoint)
        _try_load(purchases, failing_store, replace(options, keep_going=True))
    after_failure = materialize(
        _index_states(store, "storefront", run_no=1), "index-states"
    )
    load(
        purchases,
        store,
        options,
        PURCHASE_ORDER,
        run_time=RUN_TIME + timedelta(hours=1),
    )
    return after_failure.union(_index_states(store, "storefront", run_no=2))


def replace_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five replace loads that risk data loss and report the store's state after each.

    The scenarios are a normal run, an identical rerun, an alias that collides with an existing
    index name, an empty input, and a run during a snapshot that exceeds the wait timeout.
    """
    purchases = read_table(spark, data_dir, "purchases")
    store = restored_store(spark, data_dir, endpoint=_endpoint(AcceptAllTransport))

    def try_replace(alias: str, df: DataFrame) -> tuple:
        outcome = "published"
        try:
            options = LoadOptions(alias, "replace", columns=PURCHASE_COLUMNS)
            load(df, store, options, run_time=RUN_TIME)
        except LoadRefused as exc:
            outcome = exc.fault
        except SnapshotTimeout:
            outcome = "snapshot_timeout"
        is_visible = col("index_name").isin(store.resolve(alias))
        visible_docs, total_docs = (
            store.read().agg(count_if(is_visible), count("*")).first()
        )
        return outcome, visible_docs, len(store.catalog().indices), total_docs

    results = [
        try_replace("storefront", purchases),
        try_replace("storefront", purchases),
        try_replace("ledger", purchases),
        try_replace("outlet", purchases.where(lit(False))),
    ]
    with store.snapshot():
        results.append(try_replace("wholesale", purchases))
    return create_summary_table(
        spark,
        [(run_no, *result) for run_no, result in enumerate(results, start=1)],
        "run_no INT, outcome STRING, visible_docs BIGINT, n_indices BIGINT, total_docs BIGINT",
    )


def _endpoint(transport_factory: Callable[[], Transport]) -> Endpoint:
    return Endpoint(transport_factory, _NODES, sleep=skip_wait)


def _simulate_responses(task: str, batch_no: int) -> Sequence[int | None]:
    return _UNRELIABLE_RESPONSES.get(batch_no % 10, (200,))


def _simulate_item_status(document: dict, was_throttled: bool) -> int:
    # Non-finite scores are serialized as strings, which a numeric field rejects.
    has_invalid_score = isinstance(document.get("score"), str)
    if (
        has_invalid_score
        or len(document.get("comment_text", "").encode()) > _MAX_TERM_BYTES
    ):
        return 400
    return THROTTLED if document.get("flg") is False and not was_throttled else 201


def _try_load(
    df: DataFrame,
    store: IndexStore,
    options: LoadOptions,
    order=PURCHASE_ORDER,
    **kwargs,
) -> LoadReport:
    try:
        return load(
            df, store, options, order, per_task=True, run_time=RUN_TIME, **kwargs
        )
    except LoadFailed as exc:
        log.warning("the load into %s failed: %s", options.index, exc)
        return exc.report


def _index_states(store: IndexStore, alias: str, run_no: int) -> DataFrame:
    return with_index_sizes(store.catalog_table(), store.read()).select(
        lit(run_no).alias("run_no"),
        "index_name",
        col("index_name").isin(store.alias_members(alias)).alias("behind_alias"),
        "n_docs",
    )
