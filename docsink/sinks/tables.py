"""Atomic replacement of a Spark table behind a view, analogous to a replace load's alias swap."""

from __future__ import annotations

import json
import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from docsink import storage
from docsink.errors import LoadRefused
from docsink.plans.names import to_utc

_TABLE_NAME_PATTERN = re.compile(r"(?:\w+\.){0,2}\w+", re.ASCII)
# Table names cannot contain hyphens, so this timestamp format differs from an index generation's.
_GENERATION_SUFFIX = "_%Y%m%d_%H%M%S"
_OWNER_PROPERTY = "docsink.generation_of"
_FOLDER_PROPERTY = "docsink.folder"


def replace_table(
    df: DataFrame, name: str, folder: str, run_time: datetime | None = None
) -> str:
    """Publish ``df`` as the view ``name`` and return the name of its backing table.

    The rows, which may be read from ``name`` itself, are written as a new generation under
    ``folder``. Only then is the view atomically repointed, so readers never see a missing view or
    partial data. Earlier generations that this function created for the view are then dropped;
    their files are deleted only if this process wrote them.
    """
    spark = df.sparkSession
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise LoadRefused("table_name", f"{name!r} is not a plain table name")
    generation = name + to_utc(run_time or datetime.now(UTC)).strftime(
        _GENERATION_SUFFIX
    )
    is_published = spark.catalog.tableExists(name)
    if is_published and spark.catalog.getTable(name).tableType != "VIEW":
        raise LoadRefused(
            "alias_clash", f"{name!r} is a table and cannot become a stable name"
        )
    if spark.catalog.tableExists(generation):
        raise LoadRefused(
            "generation_exists", f"an earlier run has written {generation!r}"
        )

    superseded = table_generations(spark, name)
    location = storage.unique_folder_path(folder, _unqualified_name(generation))
    try:
        df.write.saveAsTable(generation, format="parquet", path=location)
        spark.sql(
            f"ALTER TABLE {generation} SET TBLPROPERTIES "
            f"('{_OWNER_PROPERTY}' = :owner, '{_FOLDER_PROPERTY}' = :folder)",
            {"owner": _unqualified_name(name), "folder": location},
        )
        ddl_command = "ALTER" if is_published else "CREATE"
        spark.sql(f"{ddl_command} VIEW {name} AS SELECT * FROM {generation}")
    except BaseException:
        if published_generation(spark, name) != generation:
            _drop_table(spark, generation, location)
        raise
    for table, old_location in superseded.items():
        _drop_table(spark, table, old_location)
    return generation


def table_generations(spark: SparkSession, name: str) -> dict[str, str]:
    """Map each existing table that :func:`replace_table` created for ``name`` to its location."""
    database = name.rpartition(".")[0] or spark.catalog.currentDatabase()
    generations = {}
    for row in spark.sql(
        f"SHOW TABLES IN {database} LIKE '{_unqualified_name(name)}_*'"
    ).collect():
        table = f"{database}.{row.tableName}"
        properties = (
            {}
            if row.isTemporary
            else _describe_table(spark, table).get("table_properties", {})
        )
        if properties.get(_OWNER_PROPERTY) == _unqualified_name(name):
            generations[table] = properties[_FOLDER_PROPERTY]
    return generations


def published_generation(spark: SparkSession, name: str) -> str | None:
    """Return the table backing the view ``name``, or None if the view does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return _describe_table(spark, name)["view_text"].split()[-1]


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])


def _drop_table(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    storage.discard(spark, location)


def _unqualified_name(name: str) -> str:
    return name.rpartition(".")[2].lower()
