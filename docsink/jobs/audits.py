"""Jobs that audit the logs of previous loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from docsink.audit.captures import split_requests
from docsink.audit.models import predict_latency, predict_throttling
from docsink.audit.outcomes import (
    find_duplicate_risks,
    classify_requests,
    reconcile_runs,
)
from docsink.audit.recovery import (
    find_outstanding_documents,
    find_rejected_documents,
    replay,
)
from docsink.audit.resends import resolve_resend_chains
from docsink.jobs.data import read_table
from docsink.operators.totals import totals_per_run
from docsink.storage import store_table

# The models are trained on September and October data and predict on November data.
_PREDICT_SINCE = datetime(2024, 11, 1, tzinfo=UTC)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the inserted counts for each run, ignoring task reports without a count."""
    runs = read_table(spark, data_dir, "load_runs").select("run_id", "index_name")
    return totals_per_run(runs, read_table(spark, data_dir, "task_reports"))


def captured_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every document from the captured requests, with its index and ID."""
    documents = split_requests(read_table(spark, data_dir, "bulk_requests"))
    return documents.select("request_id", "pos", "index_name", "doc_id", "doc")


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured request's outcome, or the backoff before sending it on restart."""
    return classify_requests(
        *_read_captures(spark, data_dir), read_table(spark, data_dir, "load_runs")
    )


def restart_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents to send on restart, excluding those superseded by newer writes."""
    runs = read_table(spark, data_dir, "load_runs")
    return find_outstanding_documents(*_read_captures(spark, data_dir), runs)


def dead_letter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents rejected within successful requests to a dead-letter table."""
    return store_table(
        find_rejected_documents(*_read_captures(spark, data_dir)), "dead-letters"
    )


def replay_captured_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the contents of all indices from the captures alone."""
    return store_table(replay(*_read_captures(spark, data_dir)), "rebuilt-indices")


def sent_versus_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported total with its sent and accepted document counts."""
    runs = read_table(spark, data_dir, "load_runs")
    reports = read_table(spark, data_dir, "task_reports")
    return reconcile_runs(runs, reports, *_read_captures(spark, data_dir))


def timeout_duplicate_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose retries after a timeout may have created duplicate documents."""
    return find_duplicate_risks(*_read_captures(spark, data_dir))


def resend_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status of each throttled document after all resends."""
    return resolve_resend_chains(*_read_captures(spark, data_dir))


def request_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual latency for November's successful attempts."""
    return predict_latency(*_read_captures(spark, data_dir), _PREDICT_SINCE)


def throttle_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted throttling risk and actual outcome for November's requests."""
    return predict_throttling(*_read_captures(spark, data_dir), _PREDICT_SINCE)


def _read_captures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "bulk_requests")
    return requests, read_table(spark, data_dir, "bulk_attempts")
