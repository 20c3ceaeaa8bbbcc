"""Classify captured requests and reconcile runs according to the delivery rules."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    size,
    when,
)

from docsink.audit.captures import (
    entries,
    final_replies,
    is_rejected,
    reply_items,
    split_requests,
)
from docsink.functions.columns import is_success, sum_or_zero
from docsink.functions.json_text import is_json
from docsink.operators.merge import latest_per_key
from docsink.operators.skew import join_lookup
from docsink.sinks.client import THROTTLED, RetryPolicy


def classify_requests(
    requests: DataFrame,
    attempts: DataFrame,
    runs: DataFrame,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Classify requests by latest attempt, returning ``attempts``, ``outcome``, ``next_wait_ms``.

    Outcomes match :class:`~docsink.sinks.client.Delivery`, plus 'unsent' and 'pending' for requests
    that must be sent on restart. The retry limit in ``retry`` applies to runs that do not set one.
    """
    status = col("http_status")
    attempt_no = col("attempt_no")
    is_readable = when(is_success(status), is_json(col("reply"))).alias("is_readable")
    distinct_attempts = attempts.select(
        "request_id", "attempt_no", "http_status", is_readable
    ).distinct()
    latest = latest_per_key(
        distinct_attempts, ["request_id"], ["attempt_no"], count("*").alias("attempts")
    )
    max_retries = coalesce("maximum_retries", lit(retry.maximum_retries))
    outcome = (
        when(attempt_no.isNull(), "unsent")
        .when(col("is_readable"), "delivered")
        .when(is_success(status), "bad_reply")
        .when(status == 404, "not_found")
        .when(status.between(400, 499) & (status != THROTTLED), "refused")
        .when(status.isNull() & col("id_column").isNull(), "unsafe_timeout")
        .when(attempt_no > max_retries, "exhausted")
        .otherwise("pending")
    )
    backoff_ms = retry.initial_retry_interval_millis * F.pow(
        2, greatest(attempt_no, lit(1)) - 1
    )
    wait_ms = least(backoff_ms, lit(retry.maximum_retry_interval_millis)).cast("long")
    policies = runs.select("run_id", "id_column", "maximum_retries")
    return (
        join_lookup(
            requests.select("request_id", "run_id"), policies, "run_id", ["request_id"]
        )
        .join(latest, "request_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            coalesce("attempts", lit(0)).alias("attempts"),
            "outcome",
            when(col("outcome") == "pending", wait_ms).alias("next_wait_ms"),
        )
    )


def reconcile_runs(
    runs: DataFrame, reports: DataFrame, requests: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Count documents per run: ``reported``, ``sent``, ``accepted``, ``rejected``, ``unaccounted``.

    Resends are excluded from ``sent``, but their replies count towards ``accepted``/``rejected``.
    """
    status = col("item_status")
    reported = reports.select(
        "run_id", "task_no", col("inserted").alias("reported")
    ).distinct()
    original_requests = requests.where(col("resend_of").isNull())
    sent = original_requests.select("run_id", size(entries()).alias("sent"))
    replies = final_replies(attempts).join(
        requests.select("request_id", "run_id"), "request_id"
    )
    item_outcomes = reply_items(replies).select(
        "run_id",
        is_success(status).cast("int").alias("accepted"),
        is_rejected(status).cast("int").alias("rejected"),
    )
    count_cols = ["reported", "sent", "accepted", "rejected"]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    run_totals = (
        reduce(union, [reported, sent, item_outcomes])
        .groupBy("run_id")
        .agg(*[sum_or_zero(name).alias(name) for name in count_cols])
    )
    return (
        runs.select("run_id")
        .join(run_totals, "run_id", "left")
        .fillna(0, count_cols)
        .withColumn("unaccounted", col("sent") - col("accepted") - col("rejected"))
    )


def find_duplicate_risks(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find requests that were retried after a timeout and contain documents without ids.

    The target may have indexed every attempt, so ``max_extra_copies`` is ``retried_timeouts``
    times ``unkeyed_docs``. Bodies are only parsed for requests retried after a timeout.
    """
    timed_out = col("http_status").isNull()
    retried_timeouts = count_if("timed_out") - max_by("timed_out", "attempt_no").cast(
        "long"
    )
    timeouts = (
        attempts.select("request_id", "attempt_no", timed_out.alias("timed_out"))
        .distinct()
        .groupBy("request_id")
        .agg(retried_timeouts.alias("retried_timeouts"))
        .where("retried_timeouts > 0")
    )
    return (
        split_requests(requests.join(timeouts, "request_id"))
        .where(col("doc_id").isNull())
        .groupBy("request_id", "run_id", "retried_timeouts")
        .agg(count("*").alias("unkeyed_docs"))
        .withColumn("max_extra_copies", col("retried_timeouts") * col("unkeyed_docs"))
    )
