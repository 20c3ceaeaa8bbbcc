"""Incrementally load the files that have arrived since the last run."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from docsink.errors import LoadRefused
from docsink.plans.load import load
from docsink.plans.options import LoadOptions
from docsink.sinks.target import Target
from docsink.sources.files import LINE_ORDER
from docsink.sources.intake import quarantine_rejects
from docsink.storage import JsonStateStore, unique_folder_path


class IncrementalRun(NamedTuple):
    """Counts for one run, plus the high-water mark: the maximum path loaded by any run so far."""

    n_files: int
    inserted: int
    rejected: int
    last_path: str | None


def load_new_files(
    spark: SparkSession,
    read_lines_after: Callable[[str | None], DataFrame],
    parse: Callable[[DataFrame], DataFrame],
    target: Target,
    options: LoadOptions,
    state_folder: str,
) -> IncrementalRun:
    """Insert records from the files whose path sorts after the last loaded path.

    ``read_lines_after`` receives that path (None on the first run) and may use it to skip older
    files, as ``partial(read_lines, spark, folder)`` does. The path is checkpointed in
    ``state_folder``, alongside each run's quarantined records. The checkpoint is updated only
    after a successful load, so a failed run is reprocessed in full and no file is skipped.
    """
    if options.mode != "insert":
        raise LoadRefused("mode", "a replace would drop the files of earlier runs")
    checkpoint = JsonStateStore(spark, f"{state_folder}/last-path")
    last_path = checkpoint.read()
    lines_df = read_lines_after(last_path)
    new_lines_df = (
        lines_df if last_path is None else lines_df.where(col("file_path") > last_path)
    )
    n_files, max_path = new_lines_df.agg(
        count_distinct("file_path"), F.max("file_path")
    ).first()
    if n_files == 0:
        return IncrementalRun(0, 0, 0, last_path)
    intake = quarantine_rejects(
        parse(new_lines_df), unique_folder_path(state_folder, "intake")
    )
    report = load(intake.good, target, options, LINE_ORDER)
    checkpoint.write(max_path)
    return IncrementalRun(n_files, report.inserted, intake.n_rejected, max_path)
