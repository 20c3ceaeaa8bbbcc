"""Trace throttled documents through resend chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, row_number, struct, when

from docsink.audit.captures import final_replies, reply_items
from docsink.sinks.client import THROTTLED
from docsink.storage import ScratchTables, materialize

_CHAIN_COLUMNS = ("resends", "final_request_id", "final_pos", "final_status", "is_open")


def resolve_resend_chains(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find the final request, status and resend count for each throttled item in original requests.

    A request's k-th throttled item becomes the k-th item of its resend. Chains are resolved by
    pointer jumping: each throttled item points to its furthest known successor, and each iteration
    appends that successor's chain. Chain lengths double, so n resends take about log2(n) iterations.
    """
    with ScratchTables(requests.sparkSession) as scratch:
        chains, n_open = _store(_initial_chains(requests, attempts, scratch), scratch)
        while n_open:
            previous_chains, (chains, n_open) = chains, _store(
                _extend_chains(chains), scratch
            )
            scratch.drop(previous_chains)
        resolved = chains.where("is_first").select(
            "request_id", "pos", "resends", "final_request_id", "final_status"
        )
        return materialize(resolved, "trail-ends")


def _initial_chains(
    requests: DataFrame, attempts: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Build a one-hop chain per throttled item, or a zero-hop chain if it was never resent."""
    resend_ids = (
        requests.where(col("resend_of").isNotNull())
        .groupBy("resend_of")
        .agg(F.min("request_id").alias("resend_id"))
        .withColumnRenamed("resend_of", "request_id")
    )
    request_flags = requests.select(
        "request_id", col("resend_of").isNull().alias("is_first")
    )
    replies = final_replies(attempts).join(request_flags, "request_id")
    is_throttled = col("item_status") == THROTTLED
    items = reply_items(replies.join(resend_ids, "request_id", "left")).select(
        "request_id", "pos", "is_first", "resend_id", "item_status"
    )
    items = scratch.table(items.where(is_throttled | ~col("is_first")), "resent-items")

    was_resent = col("resend_id").isNotNull()
    resend_pos = row_number().over(Window.partitionBy("request_id").orderBy("pos")) - 1
    hops = items.where(is_throttled).select(
        "request_id",
        "pos",
        "is_first",
        was_resent.cast("int").alias("resends"),
        coalesce("resend_id", "request_id").alias("final_request_id"),
        when(was_resent, resend_pos).otherwise(col("pos")).alias("final_pos"),
    )
    destinations = items.select(
        col("request_id").alias("final_request_id"),
        col("pos").alias("final_pos"),
        col("item_status").alias("final_status"),
        (is_throttled & was_resent).alias("is_open"),
    )
    return hops.join(destinations, ["final_request_id", "final_pos"], "left").fillna(
        False, "is_open"
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its last item."""
    successors = chains.select(
        col("request_id").alias("final_request_id"),
        col("pos").alias("final_pos"),
        struct(*_CHAIN_COLUMNS).alias("onward"),
    )
    updated_cols = {name: col("onward")[name] for name in _CHAIN_COLUMNS}
    updated_cols["resends"] += col("resends")
    return (
        chains.where("is_open")
        .join(successors, ["final_request_id", "final_pos"])
        .withColumns(updated_cols)
        .drop("onward")
        .unionByName(chains.where(~col("is_open")))
    )


def _store(chains: DataFrame, scratch: ScratchTables) -> tuple[DataFrame, int]:
    """Materialize to truncate lineage, and count unresolved chains starting at original requests.

    Resend cycles never resolve, but they are unreachable from original requests because each
    request is a resend of at most one other.
    """
    observation = Observation()
    n_open = count_if(col("is_open") & col("is_first")).alias("n_open")
    return (
        scratch.table(chains.observe(observation, n_open), "trails"),
        observation.get["n_open"],
    )
