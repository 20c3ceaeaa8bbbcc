"""Input table schemas, readers and helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, concat_ws, when

from docsink.functions.columns import utf8_length
from docsink.operators.documents import to_documents
from docsink.operators.ordering import RowOrder
from docsink.plans.names import generation_name
from docsink.sinks.index_store import IndexEntry, IndexStore
from docsink.sources.fields import Field
from docsink.storage import scratch_folder

SCHEMAS = {
    "purchases": (
        "task_id BIGINT, row_no BIGINT, id BIGINT, account BIGINT, event_time TIMESTAMP, "
        "purchase TIMESTAMP, flg BOOLEAN, score DOUBLE, comment_text STRING, attrs STRING"
    ),
    "csv_lines": "file_path STRING, line_no BIGINT, raw_line STRING",
    "csv_files": "file_path STRING, file_text STRING",
    "json_lines": "file_path STRING, line_no BIGINT, raw_line STRING",
    "index_catalog": "index_name STRING, aliases ARRAY<STRING>, created_at TIMESTAMP",
    "index_docs": "index_name STRING, doc_id STRING, doc STRING",
    "task_reports": (
        "run_id BIGINT, task_no INT, inserted BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP"
    ),
    "bulk_requests": (
        "request_id BIGINT, run_id BIGINT, task_no INT, resend_of BIGINT, created_at TIMESTAMP, "
        "url_path STRING, body STRING"
    ),
    "bulk_attempts": (
        "request_id BIGINT, attempt_no INT, node_address STRING, sent_at TIMESTAMP, "
        "elapsed_ms INT, http_status INT, reply STRING"
    ),
}

PURCHASE_FIELDS = (
    Field("id", "long"),
    Field("account", "long"),
    Field("event_time", "timestamp", "yyyy-MM-dd HH:mm:ss"),
    Field("purchase", "timestamp", "yyyyMMdd"),
    Field("flg", "boolean"),
    Field("score", "double"),
    Field("comment_text", "string"),
)
# The JSON feed uses inconsistent date formats, so dates are passed through as strings.
JSON_PURCHASE_FIELDS = tuple(
    Field(field.name, "string") if field.type == "timestamp" else field
    for field in PURCHASE_FIELDS
)
PURCHASE_COLUMNS = tuple(field.name for field in PURCHASE_FIELDS)

PURCHASE_ORDER = RowOrder("task_id", "row_no")

# The night after the input data ends; a fixed time keeps index generation names deterministic.
RUN_TIME = datetime(2024, 12, 1, 2, tzinfo=UTC)

_INCREMENT_BYTES_PER_CORE = 256 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a Parquet file or directory."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a file stream, scaling micro-batch size with cluster parallelism."""
    trigger_bytes = spark.sparkContext.defaultParallelism * _INCREMENT_BYTES_PER_CORE
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", trigger_bytes
    )
    # A streaming source only accepts a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def purchase_documents(
    purchases: DataFrame, keep: Sequence[str] = (), **options
) -> DataFrame:
    """Encode purchases as documents, retaining the task ID, row number and ``keep`` columns."""
    keep = [*PURCHASE_ORDER.columns, *keep]
    return to_documents(purchases, columns=PURCHASE_COLUMNS, keep=keep, **options)


def purchase_sizes(purchases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`purchase_documents`, but return ``doc_bytes`` instead of the document."""
    documents = purchase_documents(purchases, keep)
    return documents.withColumn("doc_bytes", utf8_length("doc")).drop("doc_id", "doc")


def with_row_key(purchases: DataFrame) -> DataFrame:
    """Add a unique ``row_key`` by concatenating the task ID and row number with a hyphen."""
    return purchases.withColumn("row_key", concat_ws("-", *PURCHASE_ORDER.columns))


def explicit_id() -> Column:
    """Return a stored document's ``doc_id``, or null if it was auto-generated."""
    return when(~col("generated"), col("doc_id")).alias("doc_id")


def stored_documents(spark: SparkSession, data_dir: str, index: str) -> DataFrame:
    """Read ``doc_id`` and ``doc`` for an existing index."""
    documents = read_table(spark, data_dir, "index_docs")
    return documents.where(col("index_name") == index).select("doc_id", "doc")


def empty_store(spark: SparkSession, **settings) -> IndexStore:
    """Create an empty index store."""
    return IndexStore(spark, scratch_folder(spark, "indices"), **settings)


def store_with_index(
    spark: SparkSession, data_dir: str, index: str, **settings
) -> IndexStore:
    """Create an index store with a copy of one existing index."""
    store = empty_store(spark, **settings)
    store.restore_entries(
        {index: IndexEntry()}, read_table(spark, data_dir, "index_docs")
    )
    return store


def restored_store(
    spark: SparkSession, data_dir: str, alias: str | None = None, **settings
) -> IndexStore:
    """Create an index store with a copy of the existing indices.

    If ``alias`` is given, copy only its member indices and any generation whose name would
    collide with a replace load at ``RUN_TIME``.
    """
    catalog = read_table(spark, data_dir, "index_catalog")
    if alias is not None:
        is_next_generation = col("index_name") == generation_name(alias, RUN_TIME)
        catalog = catalog.where(array_contains("aliases", alias) | is_next_generation)
    store = empty_store(spark, **settings)
    store.restore(catalog, read_table(spark, data_dir, "index_docs"))
    return store
