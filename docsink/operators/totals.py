"""Aggregate load metrics per task, per load and per logged run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from docsink.functions.columns import sum_or_zero


def task_report(requests_df: DataFrame, task_col: str = "sender") -> DataFrame:
    """Aggregate requests into ``inserted``, ``n_requests`` and ``doc_bytes`` per task."""
    return requests_df.groupBy(task_col).agg(
        F.sum("n_docs").alias("inserted"),
        count("*").alias("n_requests"),
        F.sum("doc_bytes").alias("doc_bytes"),
    )


def load_total(reports_df: DataFrame) -> DataFrame:
    """Sum ``inserted`` into a single ``load_total`` row, ignoring nulls and defaulting to 0."""
    return reports_df.agg(sum_or_zero("inserted").alias("load_total"))


def totals_per_run(runs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Add ``n_reports``, ``n_without_count`` and ``total_inserted`` to every run.

    Task reports are deduplicated, so a redelivered report is counted only once.
    """
    aggregations = {
        "n_reports": count("*"),
        "n_without_count": count_if(col("inserted").isNull()),
        "total_inserted": sum_or_zero("inserted"),
    }
    run_totals_df = (
        reports_df.select("run_id", "task_no", "inserted")
        .distinct()
        .groupBy("run_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return runs_df.join(run_totals_df, "run_id", "left").fillna(0, list(aggregations))
