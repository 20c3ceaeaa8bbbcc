"""Quarantine rejected records and report statistics for each input file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    nullif,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from docsink.functions.columns import digest
from docsink.operators.skew import find_hot_keys, salted_join
from docsink.storage import materialize


@dataclass(frozen=True)
class ParsedRecords:
    """Parsed records split into valid typed rows and rejected rows with their raw text."""

    good: DataFrame
    quarantine: DataFrame
    n_rejected: int


def quarantine_rejects(parsed_df: DataFrame, folder: str) -> ParsedRecords:
    """Write ``folder/quarantined=true`` and ``folder/quarantined=false`` in one parsing pass.

    Rejected records retain their input position, ``reject_reason`` and ``raw_line``.
    """
    is_rejected = col("reject_reason").isNotNull()
    flagged_df = parsed_df.withColumns(
        {"raw_line": when(is_rejected, col("raw_line")), "quarantined": is_rejected}
    )
    observation = Observation()
    flagged_df.observe(
        observation, count_if(is_rejected).alias("n_rejected")
    ).write.parquet(folder, partitionBy="quarantined")
    stored_df = parsed_df.sparkSession.read.schema(flagged_df.schema).parquet(folder)
    quarantine_columns = parsed_df.columns[
        : parsed_df.columns.index("reject_reason") + 1
    ]
    return ParsedRecords(
        good=stored_df.where(~col("quarantined")).drop(
            "quarantined", "reject_reason", "raw_line"
        ),
        quarantine=stored_df.where("quarantined").select(*quarantine_columns),
        n_rejected=observation.get["n_rejected"],
    )


def build_file_report(
    lines: DataFrame, parsed_df: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Return line, valid and rejected record counts per file, and identify duplicate files.

    ``copy_of`` is the smallest path among files with identical lines and ``group`` values, or
    null if that is the file itself. Files are compared by a 256-bit fingerprint built from the
    SHA-256 of each numbered line. Partial aggregation avoids collecting a file in one partition.
    """
    file_keys = [*group, "file_path"]
    line_hash = digest(concat_ws(":", "line_no", "raw_line"))
    hash_parts = [
        xxhash64(substring("line_hash", start, 8)) for start in (1, 9, 17, 25)
    ]
    fingerprint = array(*map(bit_xor, hash_parts)).alias("fingerprint")
    is_rejected = col("reject_reason").isNotNull()
    line_stats_df = lines.select(*file_keys, line_hash.alias("line_hash")).unionByName(
        parsed_df.select(*file_keys, "line_no", is_rejected.alias("rejected")),
        allowMissingColumns=True,
    )
    file_stats_df = line_stats_df.groupBy(*file_keys).agg(
        count("line_hash").alias("n_lines"),
        count_if(~col("rejected")).alias("n_good"),
        count_if("rejected").alias("n_rejected"),
        F.min(when(col("rejected"), col("line_no"))).alias("first_rejected"),
        to_json(struct(*group, fingerprint)).alias("content"),
    )
    file_stats_df = materialize(file_stats_df, "files")
    originals_df = (
        file_stats_df.groupBy("content")
        .agg(F.min("file_path").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    hot_keys = find_hot_keys(originals_df, "content", "copies")
    return (
        salted_join(
            file_stats_df,
            originals_df.drop("copies"),
            "content",
            hot_keys,
            file_keys,
            how="left",
        )
        .withColumn("copy_of", nullif("original", "file_path"))
        .drop("content", "original")
    )
