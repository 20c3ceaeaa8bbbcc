"""Load metrics and reporting."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from docsink.functions.columns import sum_or_zero
from docsink.sinks.delivery import UNSENT
from docsink.storage import JsonStateStore, write_table

_TOTAL_COLUMNS = (
    "inserted",
    "accepted",
    "failed",
    "superseded",
    "resent",
    "n_requests",
    "doc_bytes",
)


def _counts(receipts: DataFrame) -> list[Column]:
    """Build the aggregate expressions over receipts for per-task counts and load totals."""
    n_docs = col("n_docs")
    accepted = col("accepted")
    was_sent = col("outcome") != UNSENT
    superseded = col("n_superseded") if "n_superseded" in receipts.columns else lit(0)
    return [
        sum_or_zero(when(was_sent, n_docs)).alias("inserted"),
        sum_or_zero(when(accepted, n_docs)).alias("accepted"),
        sum_or_zero(when(~accepted, n_docs)).alias("failed"),
        sum_or_zero(superseded).alias("superseded"),
        sum_or_zero("n_resent").alias("resent"),
        count_if(was_sent & (col("pos") == 0)).alias("n_requests"),
        sum_or_zero(when(was_sent, col("doc_bytes"))).alias("doc_bytes"),
    ]


def _task_counts(receipts: DataFrame, task: str) -> DataFrame:
    return receipts.groupBy(task).agg(*_counts(receipts))


@dataclass(frozen=True)
class LoadReport:
    """Totals and persisted delivery receipts for a single load.

    ``inserted`` counts the documents sent. Each input row is counted as ``accepted`` by the target,
    ``failed`` (whether or not it was sent), or ``superseded`` by a later row with the same id.
    ``error`` describes a failed request. ``paths`` maps the index to its request path and is empty
    for multi-index loads. In an index store, receipts have one row per document and are part of
    the index, so save any that you need before the index is compacted or dropped.
    """

    paths: dict[str, str]
    inserted: int
    accepted: int
    failed: int
    superseded: int
    resent: int
    n_requests: int
    doc_bytes: int
    error: str | None
    task: str
    receipts: DataFrame = field(repr=False)
    dead_letter_folder: str | None = None
    folder: str | None = None
    stored_tasks: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def of(
        cls,
        receipts: DataFrame,
        paths: dict[str, str],
        task: str,
        folder: str | None = None,
    ) -> LoadReport:
        """Build a report by aggregating persisted receipts, reading only a few narrow columns.

        If ``folder`` is given, per-task counts are written there and summed to get the totals.
        """
        if folder is None:
            metrics = receipts.agg(
                *_counts(receipts), F.min("error").alias("error")
            ).first()
            return cls(paths, **metrics.asDict(), task=task, receipts=receipts)
        tasks_df = write_table(_task_counts(receipts, task), f"{folder}/tasks")
        metrics = (
            tasks_df.agg(*[sum_or_zero(name).alias(name) for name in _TOTAL_COLUMNS])
            .first()
            .asDict()
        )
        # Errors only occur when documents fail, and selecting one per task would require a sort.
        errors_df = receipts.where(col("error").isNotNull())
        metrics["error"] = (
            errors_df.agg(F.min("error")).first()[0] if metrics["failed"] else None
        )
        return cls(
            paths,
            **metrics,
            task=task,
            receipts=receipts,
            folder=folder,
            stored_tasks=tasks_df,
        )

    @property
    def totals(self) -> dict[str, int]:
        """The total counts for the load."""
        return {name: getattr(self, name) for name in _TOTAL_COLUMNS}

    @property
    def has_stopped(self) -> bool:
        """Whether any request failed entirely or was never sent."""
        return self.error is not None or self.inserted < self.accepted + self.failed

    def tasks(self) -> DataFrame:
        """Return per-task counts. Each request is attributed to the task of its first document."""
        if self.stored_tasks is not None:
            return self.stored_tasks
        return _task_counts(self.receipts, self.task)

    def save(self, folder: str) -> None:
        """Write the per-task counts to ``folder/tasks`` and the totals to ``folder/totals``."""
        if folder != self.folder:
            write_table(self.tasks(), f"{folder}/tasks")
        summary = {"paths": self.paths, **self.totals}
        JsonStateStore(self.receipts.sparkSession, f"{folder}/totals").write(summary)
