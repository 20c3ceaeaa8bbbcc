"""Shared storage utilities for intermediate tables and small persistent state.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
All deletion goes through :func:`discard`, which only touches folders allocated by
:func:`unique_folder_path` in this process.
"""

from __future__ import annotations

import json
import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docsink.errors import DocsinkError
from docsink.session import default_settings, is_local

_own_folders: set[str] = set()
_verified_shared_folders: set[str] = set()

_INTERMEDIATE_SETTINGS = {
    # Upstream shuffle files are no longer needed once an intermediate table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Small row groups limit reader memory usage, even when rows are large.
_INTERMEDIATE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "2",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if not is_local(spark) and folder not in _verified_shared_folders:
            _check_shared(spark, folder)
            _verified_shared_folders.add(folder)
        return folder
    if not is_local(spark):
        raise DocsinkError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docsink-"))
    return sc.getCheckpointDir()


def _check_shared(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is node-local. Probe ``file:`` paths, as they may be shared mounts."""
    if not qualify_path(spark, folder).startswith("file:"):
        return
    n_tasks = spark.sparkContext.defaultParallelism
    probe_path = unique_folder_path(folder, "probe")
    try:
        spark.range(0, n_tasks, 1, n_tasks).write.parquet(probe_path)
        n_part_files = sum(
            name.startswith("part-") for name in list_names(spark, probe_path)
        )
    finally:
        discard(spark, probe_path)
    if n_part_files < n_tasks:
        raise DocsinkError(
            f"spark.checkpoint.dir is {folder}, which the executors do not share"
        )


def unique_folder_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent`` and register it as owned by this process."""
    path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    _own_folders.add(path)
    return path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return unique_folder_path(shared_folder(spark), label)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if this process owns it or its parent, and return whether it was owned."""
    parent, _, name = path.rpartition("/")
    is_owned = path in _own_folders or (parent in _own_folders and name != "..")
    if is_owned:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
        _own_folders.discard(path)
    return is_owned


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads from it."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back."""
    return write_table(df, scratch_folder(df.sparkSession, label))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder to truncate lineage and get accurate size statistics.

    The table is deleted when the application exits.
    """
    return ScratchTables(df.sparkSession).table(df, label)


class ScratchTables:
    """Context manager for intermediate tables in the shared folder; deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.drop(*self._paths)

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` as an intermediate table and return a DataFrame that reads from it."""
        path = scratch_folder(self._spark, label)
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        try:
            with default_settings(df.sparkSession, _INTERMEDIATE_SETTINGS):
                stored_df = write_table(df, path, **_INTERMEDIATE_OPTIONS)
        finally:
            file_system.deleteOnExit(hadoop_path)
        self._paths[stored_df] = path
        return stored_df

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`table` without waiting for the context to exit."""
        for table in tables:
            discard(self._spark, self._paths.pop(table))


def write_once(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Atomically write a Parquet table to ``path`` unless one exists, then read it back."""
    spark = df.sparkSession
    if not exists(spark, path):
        staging_path = unique_folder_path(path.rpartition("/")[0], "_staging")
        try:
            df.write.options(**options).parquet(staging_path)
            _rename(spark, staging_path, path)
        finally:
            discard(spark, staging_path)
    return spark.read.schema(df.schema).parquet(path)


class JsonStateStore:
    """Persistent store for a small JSON value, with atomic updates.

    Each revision is written to a temporary file and then renamed to a numbered file, so readers
    never see a partial write. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        stems = (name.removesuffix(".json") for name in list_names(spark, folder))
        self._revision = max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def read(self, default: Any = None) -> Any:
        """Return the latest value, or ``default`` if none has been written."""
        revision = self._latest_revision()
        return (
            json.loads(read_bytes(self._spark, self._path(revision)))
            if revision
            else default
        )

    def write(self, value: Any) -> None:
        """Commit ``value`` as a new revision."""
        staging_path = f"{self._folder}/_draft-{uuid4().hex}"
        write_bytes(self._spark, staging_path, json.dumps(value, indent=1).encode())
        _rename(self._spark, staging_path, self._path(self._latest_revision() + 1))

    def _latest_revision(self) -> int:
        revision = self._revision
        while exists(self._spark, self._path(revision + 1)):
            revision += 1
        self._revision = revision
        return revision

    def _path(self, revision: int) -> str:
        return f"{self._folder}/{revision:010d}.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses to access ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, source: str, destination: str) -> None:
    file_system, src_path = _resolve_hadoop_path(spark, source)
    _, dst_path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise DocsinkError(
            f"could not create {destination}; is another writer at work?"
        )
