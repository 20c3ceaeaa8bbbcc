"""The interface that the loader requires of an index backend."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from docsink.operators.ordering import RowOrder
from docsink.sinks.client import Endpoint


@dataclass(frozen=True)
class WriteMetadata:
    """Metadata about a load's documents, available to the target before it stores them.

    ``index`` is None if each document specifies its own index.
    """

    index: str | None
    order: RowOrder | None
    has_ids: bool
    unique_ids: bool


class Target(Protocol):
    """A search cluster or an index store.

    ``keeps_receipts`` is true if the receipts are stored as the index data. Such a target requires
    them to include the document body, and deduplicates ids by row order itself.
    """

    endpoint: Endpoint
    keeps_receipts: bool

    def major_version(self) -> int:
        """Return the server's major version, which determines the request path format."""

    def resolve(self, name: str) -> list[str]:
        """Resolve an index to itself, an alias to its members and an unknown name to ``[]``."""

    def create_index(self, name: str, created_at: datetime) -> None:
        """Create an empty index."""

    def move_alias(
        self, alias: str, old_indices: Sequence[str], new_index: str
    ) -> None:
        """Atomically move the alias from all ``old_indices`` to ``new_index``."""

    def drop_index(self, name: str) -> None:
        """Drop an index and its documents; do nothing if it does not exist."""

    def snapshot_running(self) -> bool:
        """Return whether a snapshot is in progress, during which no index may be dropped."""

    def record(self, receipts: DataFrame, writes: WriteMetadata) -> DataFrame:
        """Run the job that sends the documents and return the persisted receipts."""
