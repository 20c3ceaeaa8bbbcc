"""Search cluster sink that uses the REST API."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import requests
from pyspark.sql import DataFrame
from urllib3.exceptions import ConnectTimeoutError

from docsink.errors import DeliveryError, LoadRefused, UnconfirmedChange
from docsink.plans.names import major_version
from docsink.sinks.client import (
    Client,
    Delivery,
    Endpoint,
    Request,
    Response,
    RetryPolicy,
)
from docsink.sinks.target import WriteMetadata
from docsink.storage import materialize

DEFAULT_PORT = 9200
AUTH_METHODS = ("none", "basic")


@dataclass(frozen=True)
class Connection:
    """Cluster connection settings. Each node is a mapping with ``host`` and optional ``port``."""

    nodes: Sequence[Mapping[str, Any]]
    use_ssl: bool = False
    auth_method: str = "none"
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    timeout_millis: int = 60_000
    connect_timeout_millis: int = 60_000

    def __post_init__(self) -> None:
        check_nodes(self.nodes)
        check_auth(self.auth_method, self.user, self.password)
        if not all(node and node.get("host") for node in self.nodes):
            raise LoadRefused("nodes", "every node needs a host")

    @property
    def node_urls(self) -> list[str]:
        """The base URL of each node."""
        scheme = "https" if self.use_ssl else "http"
        return [
            f"{scheme}://{n['host']}:{n.get('port') or DEFAULT_PORT}"
            for n in self.nodes
        ]


def check_nodes(nodes: Sequence[Any] | None) -> None:
    """Validate that at least one node is configured."""
    if not nodes:
        raise LoadRefused("nodes", "at least one node is needed")


def check_auth(auth_method: str, user: str | None, password: str | None) -> None:
    """Validate that the authentication method is supported and has the required credentials."""
    if auth_method not in AUTH_METHODS:
        raise LoadRefused("auth", f"{auth_method!r} is not one of {AUTH_METHODS}")
    if auth_method == "basic" and (user is None or password is None):
        raise LoadRefused("auth", "basic authentication needs a user and a password")


class HttpTransport:
    """Per-task HTTP transport that reuses connections across requests."""

    def __init__(
        self, connection: Connection, open_session: Callable[[], requests.Session]
    ):
        self._timeouts = (
            connection.connect_timeout_millis / 1000,
            connection.timeout_millis / 1000,
        )
        self._session = open_session()
        self._session.headers["Accept"] = "application/json"
        if connection.auth_method == "basic":
            self._session.auth = (
                connection.user.encode(),
                connection.password.encode(),
            )

    def send(self, node: str, request: Request) -> Response:
        is_bulk = request.path.endswith("/_bulk")
        headers = {
            "Content-Type": "application/x-ndjson" if is_bulk else "application/json"
        }
        if request.label:
            headers["X-Opaque-Id"] = quote(request.label)
        try:
            response = self._session.request(
                request.method,
                node + quote(request.path),
                data=request.body,
                headers=headers,
                timeout=self._timeouts,
                allow_redirects=False,
            )
        except requests.ConnectionError as error:
            if _is_connect_failure(error):
                raise ConnectionRefusedError(f"{node}: {error}") from error
            raise
        return Response(response.status_code, response.content)

    def close(self) -> None:
        self._session.close()


def _is_connect_failure(error: requests.ConnectionError) -> bool:
    """Return whether the error is a failure to connect, as opposed to a dropped connection."""
    cause = next(iter(error.args), None)
    reason = getattr(cause, "reason", cause)
    # urllib3 raises ConnectTimeoutError subclasses for refused connections and DNS failures.
    is_connect_error = isinstance(reason, ConnectTimeoutError | ConnectionRefusedError)
    return is_connect_error or not isinstance(reason, BaseException)


class SearchCluster:
    """The :class:`~docsink.sinks.target.Target` implementation for a live cluster.

    ``open_session`` creates each task's HTTP session. Override it to configure certificates or
    a proxy, or to stub responses without network access.
    """

    keeps_receipts = False

    def __init__(
        self,
        connection: Connection,
        retry: RetryPolicy = RetryPolicy(),
        open_session: Callable[[], requests.Session] = requests.Session,
        sleep: Callable[[float], None] = time.sleep,
    ):
        open_transport = partial(HttpTransport, connection, open_session)
        self.endpoint = Endpoint(open_transport, connection.node_urls, retry, sleep)

    def major_version(self) -> int:
        return major_version(self._read("/").get("version", {}).get("number"))

    def resolve(self, name: str) -> list[str]:
        return sorted(self._read(f"/{name}", if_missing={}))

    def snapshot_running(self) -> bool:
        return bool(self._read("/_snapshot/_status").get("snapshots"))

    def create_index(self, name: str, created_at: datetime) -> None:
        self._change(Request("PUT", f"/{name}"), lambda: self.resolve(name) == [name])

    def move_alias(
        self, alias: str, old_indices: Sequence[str], new_index: str
    ) -> None:
        actions = [
            {"remove": {"index": index, "alias": alias}} for index in old_indices
        ]
        actions.append({"add": {"index": new_index, "alias": alias}})
        request = Request(
            "POST", "/_aliases", json.dumps({"actions": actions}).encode()
        )
        self._change(request, lambda: self.resolve(alias) == [new_index])

    def drop_index(self, name: str) -> None:
        self._change(Request("DELETE", f"/{name}"), lambda: not self.resolve(name))

    def record(self, receipts_df: DataFrame, metadata: WriteMetadata) -> DataFrame:
        return materialize(receipts_df, "receipts")

    def _call(self, request: Request, repeatable: bool) -> Delivery:
        with Client(self.endpoint) as client:
            return client.call(request, repeatable)

    def _read(self, path: str, if_missing: dict | None = None) -> dict:
        request = Request("GET", path)
        delivery = self._call(request, repeatable=True)
        if delivery.outcome == "not_found" and if_missing is not None:
            return if_missing
        if delivery.outcome != "delivered" or not isinstance(delivery.reply, dict):
            raise DeliveryError(delivery.describe(request))
        return delivery.reply

    def _change(self, request: Request, is_applied: Callable[[], bool]) -> None:
        """Apply a cluster change. If unacknowledged, check the cluster state before retrying."""
        for delay_ms in [*self.endpoint.retry.waits_ms(), None]:
            delivery = self._call(request, repeatable=False)
            if delivery.outcome == "delivered":
                if (
                    isinstance(delivery.reply, dict)
                    and delivery.reply.get("acknowledged") is True
                ):
                    return
                delivery = delivery._replace(outcome="unacknowledged")
            if delivery.outcome == "refused" and delivery.attempts == 1:
                break
            if is_applied():
                return
            if (
                delivery.outcome not in ("unsafe_timeout", "unacknowledged")
                or delay_ms is None
            ):
                break
            self.endpoint.sleep(delay_ms / 1000)
        is_unconfirmed = delivery.outcome in ("unsafe_timeout", "unacknowledged")
        raise (UnconfirmedChange if is_unconfirmed else DeliveryError)(
            delivery.describe(request)
        )
