"""Replace an alias's data: write a new index generation, swap the alias, drop the old indices."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from docsink.errors import DocsinkError, LoadRefused, SnapshotTimeout, UnconfirmedChange
from docsink.plans.names import generation_name
from docsink.sinks.target import Target

log = logging.getLogger(__name__)

_INITIAL_SNAPSHOT_WAIT_SECS = 2


@contextmanager
def new_generation(
    target: Target,
    alias: str,
    run_time: datetime | None,
    max_snapshot_waiting_secs: int,
) -> Iterator[str]:
    """Create an index, yield its name, and point ``alias`` to it if the ``with`` block succeeds.

    Readers of the alias see only the old data until the swap. If the block fails, the new index
    is dropped. The index is created up front so that an empty input publishes an empty generation.
    Concurrent runs must not replace the same alias.
    """
    run_time = run_time or _next_generation_time(target, alias)
    generation = generation_name(alias, run_time)
    if alias in target.resolve(alias):
        raise LoadRefused(
            "alias_clash", f"{alias!r} is an index and cannot become an alias"
        )
    if target.resolve(generation):
        raise LoadRefused(
            "generation_exists", f"an earlier run has written {generation!r}"
        )

    target.create_index(generation, run_time)
    try:
        yield generation
        old_indices = [index for index in target.resolve(alias) if index != generation]
        target.move_alias(alias, old_indices, generation)
    except UnconfirmedChange:
        log.warning("%s is kept, since the alias may yet move to it", generation)
        raise
    except BaseException:
        _drop_failed_generation(target, alias, generation)
        raise
    log.info("alias %s now names %s", alias, generation)
    for index in old_indices:
        drop_after_snapshots(target, index, max_snapshot_waiting_secs)


def drop_after_snapshots(target: Target, index: str, timeout_secs: int) -> None:
    """Drop an index once no snapshot is running, polling with exponential backoff."""
    elapsed_secs = 0
    while target.snapshot_running():
        if elapsed_secs >= timeout_secs:
            raise SnapshotTimeout(
                f"kept {index!r}: a snapshot still runs after {elapsed_secs} seconds"
            )
        delay_secs = min(
            elapsed_secs + _INITIAL_SNAPSHOT_WAIT_SECS, timeout_secs - elapsed_secs
        )
        target.endpoint.sleep(delay_secs)
        elapsed_secs += delay_secs
    target.drop_index(index)
    log.info("dropped index %s", index)


def _next_generation_time(target: Target, alias: str) -> datetime:
    """Return the current time, advanced as needed to avoid a generation name collision."""
    timestamp = datetime.now(UTC)
    while target.resolve(generation_name(alias, timestamp)):
        timestamp += timedelta(seconds=1)
    return timestamp


def _drop_failed_generation(target: Target, alias: str, generation: str) -> None:
    """Drop a failed run's generation, unless the alias swap took effect despite the error."""
    try:
        if generation not in target.resolve(alias):
            target.drop_index(generation)
    except DocsinkError as error:
        log.warning("%s is left behind without an alias: %s", generation, error)
