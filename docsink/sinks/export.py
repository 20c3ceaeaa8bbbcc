"""Export bulk requests as NDJSON files that any HTTP client can POST later."""

from __future__ import annotations

import hashlib
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from docsink import storage
from docsink.errors import LoadRefused
from docsink.operators.arrow import Chunks, map_chunks


def export_requests(
    requests_df: DataFrame, output_dir: str, task_col: str
) -> DataFrame:
    """Write one file per ``to_requests`` row under ``output_dir``, then a ``manifest`` table.

    The manifest contains ``task_col``, ``batch_no``, ``n_docs``, ``file``, ``file_bytes`` and
    ``sha256``. Executors write the files directly, so the export scales to any number of files.
    File names are deterministic and assigned only once a file is complete, so task retries and
    reruns are idempotent. Rerunning a completed export only validates it against the input.
    """
    spark = requests_df.sparkSession
    output_dir = storage.qualify_path(spark, output_dir)
    manifest_path = f"{output_dir}/manifest"
    already_exported = storage.exists(spark, manifest_path)
    staging_dir = storage.unique_folder_path(output_dir, "_drafts")
    metadata_cols = [task_col, "batch_no", "n_docs"]

    def write_files(chunks: Chunks) -> Chunks:
        writer = _ExportFolder(output_dir, staging_dir.rpartition("/")[2])
        for chunk in chunks:
            names = [
                f"requests/task={quote(str(task_id), safe='')}/batch-{batch_no:09d}.ndjson"
                for task_id, batch_no in zip(
                    chunk[task_col].to_pylist(), chunk["batch_no"].to_pylist()
                )
            ]
            bodies = [body.as_buffer() for body in chunk["body"]]
            for name, body in zip(names, bodies):
                writer.write(name, body)
            digests = [hashlib.sha256(body).hexdigest() for body in bodies]
            yield (
                chunk.select(metadata_cols)
                .append_column("file", pa.array(names, pa.string()))
                .append_column(
                    "file_bytes", pa.array([body.size for body in bodies], pa.int64())
                )
                .append_column("sha256", pa.array(digests, pa.string()))
            )

    schema = requests_df.select(*metadata_cols).schema.toDDL()
    schema += ", file STRING, file_bytes BIGINT, sha256 STRING"
    files_df = map_chunks(
        requests_df.select(*metadata_cols, "body"), write_files, schema
    )
    try:
        manifest_df = storage.write_once(files_df, manifest_path)
    finally:
        storage.discard(spark, staging_dir)
    if already_exported and not _manifest_matches(manifest_df, requests_df, task_col):
        raise LoadRefused(
            "export_exists", f"{output_dir} holds an export of other requests"
        )
    return manifest_df


def _manifest_matches(
    manifest_df: DataFrame, requests_df: DataFrame, task_col: str
) -> bool:
    """Return whether the manifest lists exactly these requests, with matching checksums."""
    expected_df = requests_df.select(
        task_col, "batch_no", sha2("body", 256).alias("expected")
    )
    joined_df = manifest_df.join(expected_df, [task_col, "batch_no"], "full")
    return joined_df.where(~col("sha256").eqNullSafe(col("expected"))).isEmpty()


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and path for use in a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class _ExportFolder:
    """Per-task writer that stages files on an Arrow file system and moves them into place."""

    def __init__(self, uri: str, staging_dir_name: str):
        self._files, self._root = task_file_system(uri)
        self._drafts = f"{self._root}/{staging_dir_name}"
        self._prepared: set[str] = set()

    def write(self, name: str, content: pa.Buffer) -> None:
        staging_path = f"{self._drafts}/{uuid4().hex}"
        final_path = f"{self._root}/{name}"
        for parent in {self._drafts, final_path.rpartition("/")[0]} - self._prepared:
            self._files.create_dir(parent)
            self._prepared.add(parent)
        with self._files.open_output_stream(staging_path) as stream:
            stream.write(content)
        self._files.move(staging_path, final_path)
