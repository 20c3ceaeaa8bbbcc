"""Monitor running loads using their report, request and attempt streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from docsink.functions.columns import floor_div, is_success, sum_or_zero
from docsink.sinks.client import THROTTLED
from docsink.streaming.increments import StoredAggregate

_HOUR_SECS = 3_600


def running_totals(reports: DataFrame, folder: str) -> StoredAggregate:
    """Aggregate ``n_reports``, ``total_inserted`` and ``last_finished_at`` per run.

    Reports are deduplicated by run and task.
    """
    totals_df = (
        reports.dropDuplicates(["run_id", "task_no"])
        .groupBy("run_id")
        .agg(
            count("*").alias("n_reports"),
            sum_or_zero("inserted").alias("total_inserted"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )
    return StoredAggregate(totals_df, ["run_id"], folder)


def node_health(attempts: DataFrame, folder: str) -> StoredAggregate:
    """Aggregate deduplicated attempts into outcome counts and max latency per node and UTC hour."""
    status = col("http_status")
    hour_start = timestamp_seconds(
        floor_div(unix_seconds("sent_at"), _HOUR_SECS) * _HOUR_SECS
    )
    keys = {
        "node_address": coalesce("node_address", lit("unknown")),
        "hour_start": hour_start,
    }
    health_df = (
        attempts.withColumns(keys)
        .select("request_id", "attempt_no", *keys, "http_status", "elapsed_ms")
        .dropDuplicates(["request_id", "attempt_no"])
        .groupBy(*keys)
        .agg(
            count("*").alias("attempts"),
            count_if(is_success(status)).alias("succeeded"),
            count_if(status == THROTTLED).alias("throttled"),
            count_if(status.between(500, 599)).alias("server_errors"),
            count_if(status.isNull()).alias("timeouts"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    return StoredAggregate(health_df, list(keys), folder)


def acknowledgements(
    requests: DataFrame,
    attempts: DataFrame,
    folder: str,
    within: timedelta = timedelta(minutes=1),
) -> StoredAggregate:
    """Track whether each request had a successful attempt at most ``within`` after its creation.

    Events are bucketed into tumbling windows (slots) of that duration. The interval from creation
    to deadline overlaps two slots, so checking each slot's earliest and latest success is enough.
    State per slot therefore has a constant size, regardless of which stream arrives first or how
    many attempts there are. Read the result with :func:`unacknowledged`.
    """
    window_micros = within // timedelta(microseconds=1)
    created_micros = col("created")
    sent_micros = col("sent")
    first_slot = floor_div(created_micros, window_micros)
    request_slots_df = requests.select(
        "request_id", "run_id", unix_micros("created_at").alias("created")
    )
    request_slots_df = request_slots_df.withColumn(
        "slot", explode(array(first_slot, first_slot + 1))
    )
    success_slots_df = (
        attempts.where(is_success("http_status"))
        .select("request_id", unix_micros("sent_at").alias("sent"))
        .withColumn("slot", floor_div(sent_micros, window_micros))
    )
    ack_bounds = (F.max(created_micros), F.max(created_micros) + window_micros)
    is_acknowledged = F.min(sent_micros).between(*ack_bounds) | F.max(
        sent_micros
    ).between(*ack_bounds)
    slots = (
        request_slots_df.unionByName(success_slots_df, allowMissingColumns=True)
        .groupBy("request_id", "slot")
        .agg(
            F.max("run_id").alias("run_id"),
            timestamp_micros(F.max(created_micros)).alias("created_at"),
            coalesce(is_acknowledged, lit(False)).alias("acknowledged"),
        )
        .where(col("created_at").isNotNull())
    )
    return StoredAggregate(slots, ["request_id", "slot"], folder)


def unacknowledged(slots: DataFrame) -> DataFrame:
    """Return ``request_id``, ``run_id`` and ``created_at`` for requests acknowledged in no slot."""
    return (
        slots.groupBy("request_id", "run_id", "created_at")
        .agg(bool_or("acknowledged").alias("acknowledged"))
        .where(~col("acknowledged"))
        .drop("acknowledged")
    )
