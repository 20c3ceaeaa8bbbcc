"""Load data into a search cluster using flat settings, such as those from a config file."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import MISSING, fields
from datetime import datetime
from typing import Any

import requests
from pyspark.sql import DataFrame

from docsink.errors import LoadRefused
from docsink.operators.ordering import RowOrder
from docsink.plans.load import load
from docsink.plans.options import LoadOptions
from docsink.plans.report import LoadReport
from docsink.sinks.client import RetryPolicy
from docsink.sinks.cluster import Connection, SearchCluster

# Accepted for backward compatibility with existing settings files; they have no effect.
IGNORED_SETTINGS = ("alias", "cluster_name", "concurrent_requests")


def write_index(
    df: DataFrame,
    nodes: Sequence[Mapping[str, Any]],
    index: str,
    mode: str = "insert",
    *,
    order: RowOrder | None = None,
    run_time: datetime | None = None,
    open_session: Callable[[], requests.Session] = requests.Session,
    **settings: Any,
) -> LoadReport:
    """Insert ``df`` into a cluster index, or replace the data behind the alias ``index``.

    ``settings`` accepts the fields of :class:`LoadOptions`, :class:`Connection` and
    :class:`RetryPolicy`. Each running task has one request in flight, so the partition count of
    ``df`` limits concurrent requests. See :func:`~docsink.plans.load.load` for details.
    """
    all_settings = {"nodes": nodes, "index": index, "mode": mode, **settings}
    cluster, options = parse_cluster_settings(all_settings, open_session)
    return load(df, cluster, options, order, run_time=run_time)


def parse_cluster_settings(
    settings: Mapping[str, Any],
    open_session: Callable[[], requests.Session] = requests.Session,
) -> tuple[SearchCluster, LoadOptions]:
    """Validate flat settings and parse them into a cluster and load options, without any I/O."""
    options, connection, retry = bind_settings(
        settings, LoadOptions, Connection, RetryPolicy
    )
    return SearchCluster(connection, retry, open_session), options


def bind_settings(settings: Mapping[str, Any], *config_classes: type) -> list[Any]:
    """Instantiate each dataclass in ``config_classes`` from the settings matching its fields."""
    known_fields = {
        field.name: field for cls in config_classes for field in fields(cls)
    }
    if unknown := sorted(set(settings).difference(known_fields, IGNORED_SETTINGS)):
        raise LoadRefused("settings", f"unknown settings {unknown}")
    required = {
        name for name, field in known_fields.items() if field.default is MISSING
    }
    if missing := sorted(required.difference(settings)):
        raise LoadRefused("settings", f"missing settings {missing}")
    return [
        cls(**{f.name: settings[f.name] for f in fields(cls) if f.name in settings})
        for cls in config_classes
    ]
