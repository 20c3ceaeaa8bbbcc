"""Process a stream in micro-batches (increments) and store each one exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from docsink import storage
from docsink.operators.merge import latest_per_key
from docsink.session import default_settings, is_local, create_summary_table

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Number of micro-batches between size comparisons of an aggregate's deltas and last snapshot.
WEIGH_EVERY = 16

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_increment(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its id.

    The last micro-batch may be replayed on restart, so ``process_batch`` must be idempotent.
    """
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


@dataclass(frozen=True)
class IncrementTable:
    """A Parquet table with one partition per micro-batch. Writes are idempotent."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, df: DataFrame, batch_id: int, **options: str) -> None:
        """Write a micro-batch atomically, passing ``options`` to the Parquet writer."""
        storage.write_once(df, self._partition(batch_id), **options)

    def has(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already stored."""
        return storage.exists(self.spark, self._partition(batch_id))

    def size_of(self, batch_id: int) -> int:
        """Return the size in bytes of a stored micro-batch."""
        return storage.size_of(self.spark, self._partition(batch_id))

    def read(self) -> DataFrame:
        """Return all stored rows, with their micro-batch id in ``increment_no``."""
        schema = f"{self.schema}, increment_no BIGINT"
        if not storage.exists(self.spark, self.folder):
            return create_summary_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/increment_no={batch_id}"


class StoredAggregate:
    """A streaming aggregate stored in ``folder``; each micro-batch appends only updated groups.

    There is no watermark, because late rows must always be counted. State therefore grows with
    the number of keys, and is kept on disk in RocksDB unless the session sets another provider.
    Once the deltas are at least as large as the last snapshot, a micro-batch writes a new full
    snapshot, and reads start from there.
    """

    def __init__(self, aggregate_df: DataFrame, keys: Sequence[str], folder: str):
        self._aggregate = aggregate_df
        self._keys = keys
        self._checkpoint = f"{folder}/checkpoint"
        schema = aggregate_df.schema.toNullable().toDDL()
        self._updates = IncrementTable(
            aggregate_df.sparkSession, f"{folder}/updates", schema
        )
        self._last_full_copy = storage.JsonStateStore(
            aggregate_df.sparkSession, f"{folder}/last-full-copy"
        )

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        """Start the aggregation query, resuming from this folder's checkpoint."""
        spark = self._aggregate.sparkSession
        defaults = {_STATE_STORE: _ROCKSDB_PROVIDER}
        if is_local(spark):
            # Each partition opens a state store, and streaming does not coalesce small partitions.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, defaults):
            return for_each_increment(
                self._aggregate, self._store, self._checkpoint, trigger, "update"
            )

    def read(self) -> DataFrame:
        """Return the latest row for each group."""
        return self._current(self._recent_updates())

    def _recent_updates(self) -> DataFrame:
        return self._updates.read().where(
            col("increment_no") >= self._last_full_copy.read(0)
        )

    def _current(self, updates_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(updates_df, self._keys, ["increment_no"])
        return latest_df.select(*self._aggregate.columns)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._updates.has(batch_id):
            # Spark commits a micro-batch's state only if its rows are evaluated.
            batch_df.write.format("noop").mode("append").save()
        elif self._is_full_copy_due(batch_id):
            updates_df = batch_df.withColumn("increment_no", lit(batch_id))
            snapshot_df = self._current(updates_df.unionByName(self._recent_updates()))
            self._updates.write(snapshot_df, batch_id)
            self._last_full_copy.write(batch_id)
        else:
            self._updates.write(batch_df, batch_id)

    def _is_full_copy_due(self, batch_id: int) -> bool:
        if batch_id == 0 or batch_id % WEIGH_EVERY:
            return False
        recent_batch_ids = range(self._last_full_copy.read(0), batch_id)
        snapshot_size, *delta_sizes = map(self._updates.size_of, recent_batch_ids)
        return sum(delta_sizes) >= snapshot_size
