"""Read text files into DataFrames of numbered lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)

from docsink.operators.ordering import RowOrder, sum_preceding
from docsink.operators.skew import broadcast_if_small
from docsink.storage import materialize, qualify_path

LINE_ORDER = RowOrder("file_path", "line_no")


def read_lines(spark: SparkSession, path: str, after: str | None = None) -> DataFrame:
    """Read files recursively as ``file_path``, 1-based ``line_no`` and ``raw_line`` (without LF).

    With ``after``, only the files whose path sorts after it are opened. As usual in Spark,
    names that start with a dot or an underscore are skipped as hidden.
    """
    file_path = col("_metadata.file_path")
    return _read_numbered_lines(spark, path, file_path, file_path > (after or ""))


def read_inbox(
    spark: SparkSession, folder: str, prefix: str = "", after: str = ""
) -> DataFrame:
    """Read lines like :func:`read_lines`, but with each ``file_path`` relative to ``folder``.

    Only files whose path starts with ``prefix`` and sorts after ``after``, bytewise, are opened.
    """
    # Spark returns paths as URLs; escape plus signs so they are not decoded as spaces.
    absolute_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(
        absolute_path, lit(len(qualify_path(spark, folder).rstrip("/")) + 2)
    )
    file_filter = relative_path.startswith(prefix) & (relative_path > after)
    return _read_numbered_lines(spark, folder, relative_path, file_filter)


def _read_numbered_lines(
    spark: SparkSession, path: str, file_path: Column, file_filter: Column
) -> DataFrame:
    """Read each matching file once, in splits, and number its lines without shuffling them.

    Spark may split the same file differently on each scan, so a single scan is materialized and
    the line offset of each split is computed from that same table.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).where(
        file_filter
    )
    lines_df = text_df.select(
        file_path.alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    )
    lines_df = materialize(lines_df, "lines")
    split_keys = ["file_path", "split_start"]
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    lines_before = sum_preceding(col("n_lines"), file_window)
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.min("read_order").alias("first"))
        .select(*split_keys, (lines_before + 1 - col("first")).alias("shift"))
    )
    return lines_df.join(broadcast_if_small(offsets_df), split_keys).select(
        "file_path", (col("read_order") + col("shift")).alias("line_no"), "raw_line"
    )
