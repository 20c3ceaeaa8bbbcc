"""Naming rules for indices, generations and request paths."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import left, lit, lower, octet_length

from docsink.errors import LoadRefused

# Search server restrictions on index and type names.
FORBIDDEN_CHARACTERS = '\\/*?"<>|# ,'
FORBIDDEN_STARTS = ("_", "-", "+")
FORBIDDEN_NAMES = (".", "..")
MAX_NAME_BYTES = 255

# The first major server version whose request paths omit the index type.
TYPELESS_SINCE_VERSION = 8

GENERATION_SUFFIX = "_%Y%m%d-%H%M%S"
GENERATION_PATTERN = r"(?s)\A(.*)_\d{8}-\d{6}\z"


def check_name(name: str | None, error_code: str, reserved_bytes: int = 0) -> None:
    """Validate a name against the server's rules, counting ``reserved_bytes`` toward its length."""
    if not name or name in FORBIDDEN_NAMES:
        reason = "is not a name"
    elif set(name) & set(FORBIDDEN_CHARACTERS):
        reason = f"holds one of the characters {FORBIDDEN_CHARACTERS!r}"
    elif name != name.lower():
        reason = "is not in lower case"
    elif name.startswith(FORBIDDEN_STARTS):
        reason = f"starts with one of {FORBIDDEN_STARTS}"
    elif len(name.encode()) + reserved_bytes > MAX_NAME_BYTES:
        reason = f"is longer than {MAX_NAME_BYTES - reserved_bytes} bytes"
    else:
        return
    raise LoadRefused(error_code, f"{name!r} {reason}")


def is_valid_name(name: Column) -> Column:
    """Return a boolean column indicating whether each name would pass :func:`check_name`."""
    return (
        name.isNotNull()
        & ~name.isin("", *FORBIDDEN_NAMES)
        & ~name.rlike(f"[{re.escape(FORBIDDEN_CHARACTERS)}]")
        & (name == lower(name))
        & ~left(name, lit(1)).isin(*FORBIDDEN_STARTS)
        & (octet_length(name) <= MAX_NAME_BYTES)
    )


def check_index_name(index: str | None, mode: str = "insert") -> None:
    """Validate an index name, reserving space for the generation suffix in replace mode."""
    suffix = generation_name("", datetime.now(UTC)) if mode == "replace" else ""
    check_name(index, "index_name", len(suffix))


def check_index_type(index_type: str | None, server_major: int) -> None:
    """Validate the index type if the server version requires one."""
    if server_major < TYPELESS_SINCE_VERSION and index_type != "_doc":
        check_name(index_type, "index_type")


def major_version(version: str | None) -> int:
    """Parse the major version from a server version string."""
    match = re.match(r"([0-9]+)\.", version or "")
    if not match:
        raise LoadRefused("version", f"{version!r} is not a server version")
    return int(match.group(1))


def generation_name(alias: str, run_time: datetime) -> str:
    """Return a replace run's index name, timestamped in UTC regardless of document time zone."""
    return alias + to_utc(run_time).strftime(GENERATION_SUFFIX)


def to_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def bulk_path(index: str, index_type: str | None, server_major: int) -> str:
    """Return the bulk API path for an index."""
    type_segment = [] if server_major >= TYPELESS_SINCE_VERSION else [index_type]
    return "/".join(["", index, *type_segment, "_bulk"])
