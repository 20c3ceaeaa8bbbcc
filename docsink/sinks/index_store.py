"""Parquet-backed index storage, for loads that do not target a search cluster.

Each load writes its delivered documents to a new folder and then registers that folder in the
catalog, so its cost is proportional to the new data and its commit is atomic. When several writes
may share an id, reads deduplicate them (last write wins), comparing only the ids of those loads;
:meth:`IndexStore.compact` persists the result. A load with per-row index routing is stored as one
table partitioned by index, so the catalog does not grow with the number of routed indices.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    desc,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sha1,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType

from docsink import storage
from docsink.errors import LoadRefused
from docsink.functions.columns import utf8_length
from docsink.operators.merge import with_generated_ids
from docsink.operators.ordering import RowOrder
from docsink.plans.names import TYPELESS_SINCE_VERSION, to_utc
from docsink.session import collect_control_rows, create_summary_table
from docsink.sinks.client import Endpoint
from docsink.sinks.stand_ins import AcceptAllTransport
from docsink.sinks.target import WriteMetadata

log = logging.getLogger(__name__)

# When two writes share an id, the one with the greater origin takes precedence.
_WRITE_SCHEMA = (
    "index_name STRING, doc_id STRING, doc STRING, doc_bytes BIGINT, labels MAP<STRING, STRING>, "
    "generated BOOLEAN, accepted BOOLEAN, first_load BIGINT, origin STRUCT<"
    "version: BIGINT, file_path: STRING, task_id: BIGINT, position: BIGINT, load_no: BIGINT>"
)
_KEY_COLUMNS = ["index_name", "doc_id"]
_CATALOG_SCHEMA = "index_name STRING, aliases ARRAY<STRING>, created_at TIMESTAMP"
# Folders below this size are mostly Parquet footers, so they are all treated as the same size.
_TINY_FOLDER_BYTES = 64 * 1024


@dataclass
class IndexEntry:
    """Catalog entry for one index. Only its ``unsettled`` folders may introduce duplicate ids."""

    created_at: str = field(default_factory=lambda: datetime.now(UTC).isoformat())
    aliases: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    unsettled: list[str] = field(default_factory=list)


@dataclass
class RoutedLoad:
    """A load stored as a table partitioned by index.

    The partitions of the indices in ``entered`` are owned by those indices' catalog entries.
    """

    folder: str
    load_no: int
    has_ids: bool
    unique_ids: bool
    created_at: str = field(default_factory=lambda: datetime.now(UTC).isoformat())
    entered: list[str] = field(default_factory=list)


@dataclass
class Catalog:
    """Store metadata: the indices and the counts of started loads and running snapshots.

    An index written only by ``routed`` loads has no entry until it is modified by name.
    """

    indices: dict[str, IndexEntry] = field(default_factory=dict)
    n_loads: int = 0
    n_snapshots: int = 0
    routed: list[RoutedLoad] = field(default_factory=list)


class IndexStore:
    """A :class:`~docsink.sinks.target.Target` backed by a folder shared by all executors.

    A store supports multiple reader processes and a single writer. ``endpoint`` determines which
    documents are accepted (all, by default). Dropped indices leave the catalog immediately;
    their files are deleted only if this process wrote them. :meth:`unused_folders` lists the rest.
    """

    keeps_receipts = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        endpoint: Endpoint = Endpoint(AcceptAllTransport),
        server_major: int = TYPELESS_SINCE_VERSION,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.endpoint = endpoint
        self._server_major = server_major
        self._record = storage.JsonStateStore(spark, f"{self.root}/catalog")
        self._lock = threading.Lock()

    def catalog(self, *names: str | None) -> Catalog:
        """Load the current catalog, adding entries for any routed indices in ``names``."""
        state = self._record.read(default={"indices": {}})
        indices = {
            name: _parse_index_entry(entry)
            for name, entry in state.pop("indices").items()
        }
        routed = [RoutedLoad(**load) for load in state.pop("routed", [])]
        catalog = Catalog(indices, routed=routed, **state)
        for load in routed:
            self._enter(catalog, load, filter(None, names))
        return catalog

    def catalog_table(self) -> DataFrame:
        """Return ``index_name``, ``aliases`` and ``created_at`` for every index."""
        catalog = self.catalog()
        rows = [
            (name, entry.aliases, datetime.fromisoformat(entry.created_at))
            for name, entry in catalog.indices.items()
        ]
        entries_df = create_summary_table(self.spark, rows, _CATALOG_SCHEMA)
        if not catalog.routed:
            return entries_df
        loads = [
            (load.load_no, datetime.fromisoformat(load.created_at))
            for load in catalog.routed
        ]
        loads_df = create_summary_table(
            self.spark, loads, "first_load BIGINT, created_at TIMESTAMP"
        )
        return entries_df.unionByName(
            self._routed_writes(catalog.routed, rejected_too=True)
            .groupBy("index_name")
            .agg(F.min("first_load").alias("first_load"))
            .join(loads_df, "first_load")
            .select(
                "index_name",
                array().cast("array<string>").alias("aliases"),
                "created_at",
            )
        )

    def alias_members(self, alias: str) -> list[str]:
        """Return the sorted names of the indices that ``alias`` points to."""
        return sorted(
            name for name, e in self.catalog().indices.items() if alias in e.aliases
        )

    def read(self, name: str | None = None) -> DataFrame:
        """Read the documents of an index, of the indices behind an alias, or of the whole store.

        Each row has ``index_name``, ``doc_id``, ``doc`` and ``doc_bytes``, plus whether its id
        was ``generated``, the ``origin`` and ``labels`` of its last write, and ``first_load``, the
        load that first wrote its id. Restored documents count as load 0. A name that has never
        been written to returns an empty DataFrame.
        """
        catalog = self.catalog(name)
        documents = self._documents(list(_resolve_alias(catalog, name).values()))
        if name is not None or not catalog.routed:
            return documents
        first, *rest = catalog.routed
        needs_dedup = (first.has_ids and not first.unique_ids) or any(
            load.has_ids for load in rest
        )
        routed_df = self._routed_writes(catalog.routed)
        return documents.unionByName(
            _last_writes(routed_df) if needs_dedup else routed_df
        )

    def unused_folders(self) -> list[str]:
        """List orphaned document folders, for a retention job to delete between loads.

        They contain data written by another process and later dropped or superseded by compaction.
        """
        catalog = self.catalog()
        used = {
            folder for entry in catalog.indices.values() for folder in entry.folders
        }
        used.update(load.folder for load in catalog.routed)
        parents = {folder.partition("/")[0] for folder in used} - used
        existing_names = storage.list_names(self.spark, self.root)
        folders = {name for name in existing_names if name.startswith("documents-")}
        for name in parents:
            children = storage.list_names(self.spark, f"{self.root}/{name}")
            folders.update(
                f"{name}/{child}" for child in children if child.startswith("index=")
            )
        for load in catalog.routed:
            folders.update(
                filter(
                    self._exists,
                    (_partition_path(load.folder, n) for n in load.entered),
                )
            )
        return [f"{self.root}/{folder}" for folder in sorted(folders - used - parents)]

    def restore(self, catalog_df: DataFrame, documents: DataFrame) -> None:
        """Restore the indices in a :meth:`catalog_table` from their rows in ``documents``."""
        created_at = unix_micros("created_at")
        rows = collect_control_rows(
            catalog_df.select("index_name", "aliases", created_at), "indices"
        )
        self.restore_entries(
            {
                name: IndexEntry(
                    datetime.fromtimestamp(micros / 1e6, UTC).isoformat(), aliases
                )
                for name, aliases, micros in rows
            },
            documents,
        )

    def restore_entries(
        self, entries: Mapping[str, IndexEntry], documents: DataFrame
    ) -> None:
        """Restore the given indices from rows of ``index_name``, ``doc_id`` and ``doc``."""
        if conflicts := sorted(entries.keys() & self.catalog(*entries).indices.keys()):
            raise LoadRefused("index_exists", f"the store already has {conflicts}")
        selected_df = documents.where(col("index_name").isin(list(entries)))
        by_index = len(entries) != 1
        _, table = self._write(
            selected_df.select("index_name", "doc_id", "doc"), by_index
        )
        with self._changing() as catalog:
            for name, entry in entries.items():
                folder = _partition_path(table, name) if by_index else table
                folders = [folder] if self._exists(folder) else []
                catalog.indices[name] = IndexEntry(
                    entry.created_at, list(entry.aliases), folders
                )

    def rewrite(self, name: str, documents: DataFrame) -> DataFrame:
        """Overwrite an index with ``documents``, which must have one row per id.

        They may derive from the index itself, which stays readable until the write completes.
        Returns the stored documents with all their columns.
        """
        written_df, folder = self._write(documents.withColumn("index_name", lit(name)))
        with self._changing(name) as catalog:
            entry = catalog.indices.setdefault(name, IndexEntry())
            superseded, entry.folders, entry.unsettled = entry.folders, [folder], []
        self._discard(superseded)
        return written_df

    def compact(self, name: str) -> None:
        """Rewrite each index behind ``name`` as a single deduplicated folder."""
        for index in _resolve_alias(self.catalog(name), name):
            self.rewrite(index, self.read(index))

    def merge_small_folders(self, index: str, merge_factor: int) -> None:
        """Run one round of size-tiered compaction.

        Merges the smallest group of ``merge_factor`` folders, if any, in which no folder is larger
        than the others combined. A document then only moves into a folder of twice the size, so a
        stream of small loads rewrites it a logarithmic number of times.
        """
        entry = self.catalog(index).indices[index]
        if len(entry.folders) < merge_factor:
            return
        sizes = sorted(
            (
                max(
                    storage.size_of(self.spark, f"{self.root}/{folder}"),
                    _TINY_FOLDER_BYTES,
                ),
                folder,
            )
            for folder in entry.folders
        )
        for start in range(len(sizes) - merge_factor + 1):
            (*smaller, largest), candidates = zip(*sizes[start : start + merge_factor])
            if largest <= sum(smaller):
                self._merge(index, candidates)
                return

    @contextmanager
    def snapshot(self) -> Iterator[Catalog]:
        """Protect the catalog's folders from deletion during a copy; replace loads wait for it."""
        with self._changing() as catalog:
            catalog.n_snapshots += 1
        try:
            yield catalog
        finally:
            with self._changing() as current_catalog:
                current_catalog.n_snapshots -= 1

    def major_version(self) -> int:
        return self._server_major

    def resolve(self, name: str) -> list[str]:
        return sorted(_resolve_alias(self.catalog(name), name))

    def snapshot_running(self) -> bool:
        return self.catalog().n_snapshots > 0

    def create_index(self, name: str, created_at: datetime) -> None:
        with self._changing(name) as catalog:
            if _resolve_alias(catalog, name):
                raise LoadRefused("index_exists", f"the store already has {name!r}")
            catalog.indices[name] = IndexEntry(to_utc(created_at).isoformat())

    def move_alias(
        self, alias: str, old_indices: Sequence[str], new_index: str
    ) -> None:
        with self._changing(new_index) as catalog:
            for entry in catalog.indices.values():
                entry.aliases = [other for other in entry.aliases if other != alias]
            catalog.indices[new_index].aliases.append(alias)

    def drop_index(self, name: str) -> None:
        with self._changing(name) as catalog:
            dropped = catalog.indices.pop(name, IndexEntry())
        self._discard(dropped.folders)

    def record(self, receipts: DataFrame, writes: WriteMetadata) -> DataFrame:
        with self._changing() as catalog:
            catalog.n_loads += 1
        load_no = catalog.n_loads
        origin = _write_precedence(receipts, writes.order, load_no)
        versioned_df = with_generated_ids(receipts).withColumn("origin", origin)
        written_df, folder = self._write(versioned_df, by_index=writes.index is None)
        with self._changing(writes.index) as catalog:
            if writes.index is None:
                load = RoutedLoad(folder, load_no, writes.has_ids, writes.unique_ids)
                catalog.routed.append(load)
                self._enter(catalog, load, list(catalog.indices))
            else:
                _add_folder(
                    catalog.indices.setdefault(writes.index, IndexEntry()),
                    folder,
                    writes,
                )
        return written_df

    @contextmanager
    def _changing(self, name: str | None = None) -> Iterator[Catalog]:
        with self._lock:
            catalog = self.catalog(name)
            yield catalog
            self._record.write(asdict(catalog))

    def _enter(self, catalog: Catalog, load: RoutedLoad, names: Iterable[str]) -> None:
        """Register the load's partition for each named index in that index's catalog entry."""
        for name in names:
            folder = _partition_path(load.folder, name)
            if name not in load.entered and self._exists(folder):
                entry = catalog.indices.setdefault(name, IndexEntry(load.created_at))
                _add_folder(entry, folder, load)
                load.entered.append(name)

    def _exists(self, folder: str) -> bool:
        return storage.exists(self.spark, f"{self.root}/{folder}")

    def _size_of(self, folders: Sequence[str]) -> int:
        return sum(
            storage.size_of(self.spark, f"{self.root}/{folder}") for folder in folders
        )

    def _merge(self, index: str, source_folders: Sequence[str]) -> None:
        _, merged_folder = self._write(_last_writes(self._writes(source_folders)))
        with self._changing(index) as catalog:
            entry = catalog.indices[index]
            remaining = [
                folder for folder in entry.folders if folder not in source_folders
            ]
            delta_folders = [
                folder for folder in entry.unsettled if folder not in source_folders
            ]
            if remaining and delta_folders != entry.unsettled:
                delta_folders.append(merged_folder)
            entry.folders, entry.unsettled = [*remaining, merged_folder], delta_folders
        self._discard(source_folders)

    def _write(self, df: DataFrame, by_index: bool = False) -> tuple[DataFrame, str]:
        """Write a new table and return its stored rows and its folder relative to the root."""
        df = df.withColumn("doc_bytes", utf8_length("doc"))
        path = storage.unique_folder_path(self.root, "documents")
        folder = path.removeprefix(f"{self.root}/")
        try:
            if not by_index:
                return storage.write_table(df, path), folder
            # Partition by a hash, since an index name may be too long or invalid as a folder name.
            keyed_df = df.withColumn("index", sha1("index_name"))
            keyed_df.write.parquet(path, partitionBy="index")
        except BaseException:
            storage.discard(self.spark, path)
            raise
        return (
            self.spark.read.schema(keyed_df.schema).parquet(path).drop("index"),
            folder,
        )

    def _documents(self, entries: Sequence[IndexEntry]) -> DataFrame:
        delta_folders = [folder for entry in entries for folder in entry.unsettled]
        base_folders = [
            f for entry in entries for f in entry.folders if f not in entry.unsettled
        ]
        base_df = self._writes(base_folders)
        if not delta_folders:
            return base_df
        delta_df = self._writes(delta_folders)
        if all(
            entry.folders == entry.unsettled for entry in entries if entry.unsettled
        ):
            return _last_writes(delta_df).unionByName(base_df)
        # The id lookup scans both sides twice, so it only pays off if most rows are unaffected.
        if self._size_of(delta_folders) >= self._size_of(base_folders):
            return _upsert_documents(base_df, delta_df)
        keys_df = delta_df.where(~col("generated")).select(*_KEY_COLUMNS).distinct()
        matched_df, unmatched_df = (
            base_df.join(keys_df, _KEY_COLUMNS, how) for how in ("semi", "anti")
        )
        return _last_writes(delta_df.unionByName(matched_df)).unionByName(unmatched_df)

    def _routed_writes(
        self, loads: Sequence[RoutedLoad], rejected_too: bool = False
    ) -> DataFrame:
        """Read the rows that routed loads wrote to indices without a catalog entry."""
        dfs = [
            self._writes([load.folder for load in group], rejected_too).where(
                ~col("index_name").isin(registered_indices)
            )
            for registered_indices, group in groupby(loads, lambda load: load.entered)
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _writes(self, folders: Sequence[str], rejected_too: bool = False) -> DataFrame:
        """Read the accepted rows in ``folders``, or all rows if ``rejected_too`` is set.

        Restored rows are stored without a receipt or an origin.
        """
        paths = [f"{self.root}/{folder}" for folder in folders]
        df = (
            self.spark.read.schema(_WRITE_SCHEMA).parquet(
                *paths, recursiveFileLookup=True
            )
            if paths
            else create_summary_table(self.spark, [], _WRITE_SCHEMA)
        )
        default_origin = struct(*[lit(None)] * 4, lit(0)).cast(
            df.schema["origin"].dataType
        )
        return df.where(coalesce("accepted", lit(True)) | lit(rejected_too)).select(
            "index_name",
            "doc_id",
            "doc",
            "doc_bytes",
            "labels",
            coalesce("generated", lit(False)).alias("generated"),
            coalesce("origin", default_origin).alias("origin"),
            coalesce("first_load", "origin.load_no", lit(0)).alias("first_load"),
        )

    def _discard(self, folders: Sequence[str]) -> None:
        is_snapshot_running = self.snapshot_running()
        for folder in folders:
            if is_snapshot_running or not storage.discard(
                self.spark, f"{self.root}/{folder}"
            ):
                log.info("%s/%s is no longer part of any index", self.root, folder)


def _parse_index_entry(raw_entry: dict) -> IndexEntry:
    """Deserialize an entry, converting the index-level ``overlapping`` flag of legacy catalogs."""
    if raw_entry.pop("overlapping", False):
        raw_entry["unsettled"] = list(raw_entry["folders"])
    return IndexEntry(**raw_entry)


def _partition_path(table: str, index: str) -> str:
    return f"{table}/index={hashlib.sha1(index.encode()).hexdigest()}"


def _add_folder(
    entry: IndexEntry, folder: str, writes: WriteMetadata | RoutedLoad
) -> None:
    if writes.has_ids and (entry.folders or not writes.unique_ids):
        entry.unsettled.append(folder)
    entry.folders.append(folder)


def _resolve_alias(catalog: Catalog, name: str | None) -> dict[str, IndexEntry]:
    if name in catalog.indices:
        return {name: catalog.indices[name]}
    return {
        index: entry
        for index, entry in catalog.indices.items()
        if name is None or name in entry.aliases
    }


def _last_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each index and id.

    Each column is aggregated separately so that Spark can prune the unused ones.
    """
    return writes.groupBy("index_name", "doc_id").agg(
        *[
            max_by(name, "origin").alias(name)
            for name in ("doc", "doc_bytes", "labels")
        ],
        bool_and("generated").alias("generated"),
        F.max("origin").alias("origin"),
        F.min("first_load").alias("first_load"),
    )


def _upsert_documents(base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Upsert ``delta_df`` into ``base_df``, scanning and shuffling each side once."""
    # If the base rows do contain duplicate ids, a newer write of such an id collapses them to one.
    latest_first = Window.partitionBy(*_KEY_COLUMNS).orderBy(desc("origin"))
    old_df = base_df.withColumn("copy_no", row_number().over(latest_first)).alias("old")
    new_df = _last_writes(delta_df).withColumn("is_written", lit(True)).alias("new")
    should_keep = col("is_written").isNull() | (coalesce("copy_no", lit(1)) == 1)
    is_newer = col("old.origin").isNull() | (col("new.origin") > col("old.origin"))

    def select_latest(name: str) -> Column:
        return (
            when(is_newer, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        )

    return (
        old_df.join(new_df, _KEY_COLUMNS, "full")
        .where(should_keep)
        .select(
            *_KEY_COLUMNS,
            *map(select_latest, ("doc", "doc_bytes", "labels")),
            coalesce("new.generated", "old.generated").alias("generated"),
            select_latest("origin"),
            least("new.first_load", "old.first_load").alias("first_load"),
        )
    )


def _write_precedence(
    receipts: DataFrame, order: RowOrder | None, load_no: int
) -> Column:
    """Build a write's sort key: its ``version`` (or else the load number), then its row order."""
    version = col("version") if "version" in receipts.columns else lit(load_no)
    task_col = order.task if order else "sender"
    position = col(order.position) if order else monotonically_increasing_id()
    is_task_id = isinstance(receipts.schema[task_col].dataType, IntegralType)
    return struct(
        version.cast("long").alias("version"),
        (lit(None) if is_task_id else col(task_col)).cast("string").alias("file_path"),
        (col(task_col) if is_task_id else lit(None)).cast("long").alias("task_id"),
        position.cast("long").alias("position"),
        lit(load_no).cast("long").alias("load_no"),
    )
