"""Load options, validated on construction before any data is read or sent."""

from __future__ import annotations

import re
import zoneinfo
from collections.abc import Sequence
from dataclasses import dataclass, replace

from docsink.errors import LoadRefused
from docsink.operators.cutting import DEFAULT_BULK_ACTIONS, DEFAULT_BULK_SIZE, Caps
from docsink.plans.names import check_index_name
from docsink.sources.fields import Field

MODES = ("insert", "replace")
DEFAULT_SNAPSHOT_WAIT_SECS = 1800

_UTC_OFFSET_PATTERN = re.compile(r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)")
# Files in some systems' time zone databases that are not actual time zones.
_EXCLUDED_ZONES = {"Factory", "localtime", "posixrules"}
_zone_cache: set[str] = set()


@dataclass(frozen=True)
class LoadOptions:
    """Destination, encoding and delivery options for a load.

    Attributes:
        index: The index to insert into, or the alias to publish under in replace mode.
        mode: 'insert' adds to an index; 'replace' writes a new generation and swaps the alias.
        index_type: Part of the request path for servers before version 8.
        id: The document id column. If unset, the target generates ids.
        columns: The columns to include in each document. Defaults to all columns.
        json_columns: String columns to embed as JSON values.
        time_zone: The time zone used to format timestamps in documents.
        fill_null_for_empty_column: Write null columns as explicit nulls instead of omitting them.
        bulk_actions: The document count at which a bulk request is flushed.
        bulk_size: The total document size, in bytes, at which a bulk request is flushed.
        max_snapshot_waiting_secs: How long a replace waits for a running snapshot before timing
            out without deleting the old generations.
        unique_ids: The caller guarantees that input ids are unique, which avoids a shuffle.
        keep_going: Let a task continue sending after a failed request instead of stopping.
            The load still raises :class:`~docsink.errors.LoadStopped` at the end.
    """

    index: str
    mode: str = "insert"
    index_type: str | None = None
    id: str | None = None
    columns: Sequence[str] | None = None
    json_columns: Sequence[str] = ()
    time_zone: str = "UTC"
    fill_null_for_empty_column: bool = False
    bulk_actions: int = DEFAULT_BULK_ACTIONS
    bulk_size: int | None = DEFAULT_BULK_SIZE
    max_snapshot_waiting_secs: int = DEFAULT_SNAPSHOT_WAIT_SECS
    unique_ids: bool = False
    keep_going: bool = False

    def __post_init__(self) -> None:
        check_mode(self.mode)
        check_index_name(self.index, self.mode)
        check_time_zone(self.time_zone)

    @property
    def caps(self) -> Caps:
        """The document count and byte thresholds for flushing a bulk request."""
        return Caps(self.bulk_actions, self.bulk_size)

    def for_fields(self, fields: Sequence[Field]) -> LoadOptions:
        """Return a copy of these options for a text source.

        ``columns`` defaults to the source's fields, and its JSON fields are embedded as JSON.
        """
        json_columns = {
            *self.json_columns,
            *(field.name for field in fields if field.type == "json"),
        }
        columns = self.columns or [field.name for field in fields]
        return replace(self, columns=columns, json_columns=sorted(json_columns))


def check_mode(mode: str) -> None:
    """Validate the load mode (case-sensitive)."""
    if mode not in MODES:
        raise LoadRefused("mode", f"{mode!r} is not one of {MODES}")


def check_time_zone(zone: str) -> None:
    """Validate that ``zone`` is an IANA time zone or a UTC offset such as +05:30."""
    if (
        zone != "UTC"
        and not _UTC_OFFSET_PATTERN.fullmatch(zone)
        and zone not in _iana_zones()
    ):
        raise LoadRefused(
            "time_zone", f"{zone!r} is neither an IANA zone nor an offset"
        )


def _iana_zones() -> set[str]:
    if not _zone_cache:
        _zone_cache.update(zoneinfo.available_timezones() - _EXCLUDED_ZONES)
    return _zone_cache
