"""Streaming loads. Every document gets an id, so replayed micro-batches create no duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from docsink.errors import LoadRefused
from docsink.operators.batching import to_requests
from docsink.operators.documents import with_id_column
from docsink.operators.ordering import RowOrder
from docsink.plans.load import encode, load_documents
from docsink.plans.names import TYPELESS_SINCE_VERSION
from docsink.plans.options import LoadOptions
from docsink.session import create_summary_table
from docsink.sinks.index_store import IndexStore
from docsink.sinks.target import Target
from docsink.sources.fields import Field
from docsink.sources.files import LINE_ORDER
from docsink.sources.jsonl import parse_json_lines
from docsink.streaming.increments import (
    AVAILABLE_NOW,
    IncrementTable,
    Trigger,
    for_each_increment,
)

# Streaming loads into an index store compact an index once it has this many similar-sized folders.
COMPACT_AT_FOLDERS = 16

# By default Parquet buffers 100 rows before checking their size, but a request can be megabytes.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}


def stream_into_index(
    stream_df: DataFrame,
    target: Target,
    options: LoadOptions,
    order: RowOrder,
    checkpoint: str,
    version: Column | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a stream of rows into an index. Missing ids default to ``row-<task>-<position>``.

    Later micro-batches overwrite earlier documents with the same id. If ``version`` is given,
    such as a numeric event time, the highest version is kept regardless of arrival order; nulls
    sort lowest, and ties go to the later row. Only an index store supports versioning, and all
    loads into a versioned index must supply a version.
    """
    _check_insert_mode(options)
    passthrough_columns = order.columns
    if version is not None:
        if not target.keeps_receipts:
            raise LoadRefused("version", "this target cannot compare versions")
        options = replace(options, columns=options.columns or stream_df.columns)
        stream_df = stream_df.withColumn("_version", version)
        passthrough_columns = [*passthrough_columns, "_version"]
    documents = _with_row_ids(encode(stream_df, options, passthrough_columns), order)
    return for_each_increment(
        documents.withColumnRenamed("_version", "version"),
        lambda increment, _: _insert(increment, target, options, order),
        checkpoint,
        trigger,
    )


def stream_json_lines(
    lines: DataFrame,
    fields: Sequence[Field],
    target: Target,
    options: LoadOptions,
    quarantine: IncrementTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load valid records from a JSON Lines stream and write rejected ones to ``quarantine``."""
    _check_insert_mode(options)
    options = replace(options.for_fields(fields), unique_ids=options.id is None)
    is_valid = col("reject_reason").isNull()

    def process_batch(increment: DataFrame, batch_id: int) -> None:
        parsed_df = parse_json_lines(increment, fields).persist()
        try:
            rejected_df = parsed_df.where(~is_valid)
            quarantine.write(
                rejected_df.select(*increment.columns, "reject_reason"), batch_id
            )
            documents = encode(parsed_df.where(is_valid), options, LINE_ORDER.columns)
            _insert(_with_row_ids(documents, LINE_ORDER), target, options, LINE_ORDER)
        finally:
            parsed_df.unpersist()

    return for_each_increment(lines, process_batch, checkpoint, trigger)


def get_quarantine_table(spark: SparkSession, folder: str) -> IncrementTable:
    """Return the table where :func:`stream_json_lines` stores rejected lines."""
    schema = "file_path STRING, line_no BIGINT, raw_line STRING, reject_reason STRING"
    return IncrementTable(spark, folder, schema)


class RequestOutbox:
    """Batches a stream into bulk requests and stores them in ``folder``, ready to be sent.

    Requests never span micro-batches. Each request's ``members`` column holds the position and
    ``doc_bytes`` of its rows, so any row can be traced to its request.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        options: LoadOptions,
        order: RowOrder,
        folder: str,
        server_major: int = TYPELESS_SINCE_VERSION,
    ):
        _check_insert_mode(options)
        self._rows = stream_df
        self._options = options
        self._order = order
        self._server_major = server_major
        self._checkpoint = f"{folder}/checkpoint"
        empty_df = create_summary_table(
            stream_df.sparkSession, [], stream_df.schema.toDDL()
        )
        schema = self._to_requests(empty_df, replace(order, longest=0)).schema.toDDL()
        self.requests = IncrementTable(
            stream_df.sparkSession, f"{folder}/requests", schema
        )

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        """Start building bulk requests, resuming from this folder's checkpoint."""
        return for_each_increment(self._rows, self._pack, self._checkpoint, trigger)

    def packed_rows(self) -> DataFrame:
        """Return ``doc_bytes``, ``increment_no``, ``batch_no`` and ``pos`` per processed row."""
        task_column = self._order.task
        request_keys = ["increment_no", "batch_no"]
        return (
            self.requests.read()
            .select(
                task_column, *request_keys, posexplode("members").alias("pos", "member")
            )
            .select(task_column, "member.*", *request_keys, "pos")
        )

    def _pack(self, increment: DataFrame, batch_id: int) -> None:
        self.requests.write(
            self._to_requests(increment, self._order),
            batch_id,
            **_LARGE_ROW_WRITE_OPTIONS,
        )

    def _to_requests(self, df: DataFrame, order: RowOrder) -> DataFrame:
        options = self._options
        return to_requests(
            encode(df, options, order.columns),
            options.index,
            options.index_type,
            self._server_major,
            options.caps,
            order,
            members=[order.position, "doc_bytes"],
        )


def _check_insert_mode(options: LoadOptions) -> None:
    if options.mode != "insert":
        raise LoadRefused("mode", "a stream never ends, so it can only insert")


def _with_row_ids(documents: DataFrame, order: RowOrder) -> DataFrame:
    row_id = concat_ws("-", lit("row"), *order.columns)
    return with_id_column(documents).withColumn("doc_id", coalesce("doc_id", row_id))


def _insert(
    documents: DataFrame, target: Target, options: LoadOptions, order: RowOrder
) -> None:
    (index,) = load_documents(documents, target, options, order).paths
    if isinstance(target, IndexStore):
        target.merge_small_folders(index, COMPACT_AT_FOLDERS)
