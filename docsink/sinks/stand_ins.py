"""Fake transports that need no network, for index stores, dry runs and fault injection."""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

import requests

from docsink.sinks.client import THROTTLED, Request, Response

_CREATED_ITEM = b'{"index":{"status":201}}'


def skip_wait(seconds: float) -> None:
    """No-op ``sleep`` for fault injection, where delays are counted without actually waiting."""


def build_success_response(bulk_body: bytes) -> bytes:
    """Build a bulk response body that reports every document as accepted."""
    items = b",".join([_CREATED_ITEM] * (bulk_body.count(b"\n") // 2))
    return b'{"errors":false,"items":[' + items + b"]}"


class AcceptAllTransport:
    """Acknowledges every document of every bulk request."""

    def send(self, node: str, request: Request) -> Response:
        return Response(200, build_success_response(request.body))

    def close(self) -> None:
        pass


class RequestFailureTransport(AcceptAllTransport):
    """Responds to each request attempt with the next status from ``get_statuses(task, batch_no)``.

    The last status repeats for any further attempts, and ``None`` simulates a timeout.
    """

    def __init__(self, get_statuses: Callable[[str, int], Sequence[int | None]]):
        self._script = get_statuses
        self._label, self._attempt = None, 0

    def send(self, node: str, request: Request) -> Response:
        self._attempt = self._attempt + 1 if request.label == self._label else 0
        self._label = request.label
        task, _, batch_no = request.label.rpartition("/")
        statuses = self._script(task, int(batch_no))
        status = statuses[min(self._attempt, len(statuses) - 1)]
        if status is None:
            raise TimeoutError(f"{node} did not answer")
        if status == 200:
            return super().send(node, request)
        return Response(status, json.dumps({"status": status}).encode())


class ItemFailureTransport(AcceptAllTransport):
    """Returns HTTP 200, with each item's status set by ``get_status(document, was_throttled)``."""

    def __init__(self, get_status: Callable[[dict, bool], int]):
        self._judge = get_status
        self._throttled: set[tuple[bytes, bytes]] = set()

    def send(self, node: str, request: Request) -> Response:
        lines = request.body.split(b"\n")
        entries = list(zip(lines[0::2], lines[1::2]))
        documents = json.loads(b"[" + b",".join(lines[1::2]) + b"]")
        statuses = [
            self._judge(document, entry in self._throttled)
            for entry, document in zip(entries, documents)
        ]
        self._throttled = {
            entry for entry, status in zip(entries, statuses) if status == THROTTLED
        }
        items = [{"index": {"status": status}} for status in statuses]
        return Response(
            200, json.dumps({"errors": max(statuses) >= 300, "items": items}).encode()
        )


class EmptyClusterAdapter(requests.adapters.BaseAdapter):
    """A stateless HTTP adapter that simulates a healthy cluster with no indices."""

    def __init__(self, version: str):
        super().__init__()
        self._version = version

    def send(self, request: requests.PreparedRequest, **_: object) -> requests.Response:
        response = requests.Response()
        response.status_code, body = self.answer(request)
        response.raw, response.request, response.url = (
            io.BytesIO(body),
            request,
            request.url,
        )
        return response

    def answer(self, request: requests.PreparedRequest) -> Response:
        """Return the response status and body for a request."""
        path = urlsplit(request.url).path
        if path.endswith("/_bulk"):
            return Response(200, build_success_response(request.body))
        if request.method != "GET":
            return Response(200, b'{"acknowledged":true}')
        if path == "/":
            return Response(
                200, json.dumps({"version": {"number": self._version}}).encode()
            )
        if path == "/_snapshot/_status":
            return Response(200, b'{"snapshots":[]}')
        return Response(404, b'{"status":404}')

    def close(self) -> None:
        pass


def dry_run_session(version: str = "8.0.0") -> requests.Session:
    """Create an offline HTTP session, for testing a load's options and measuring its throughput."""
    session = requests.Session()
    session.trust_env = False
    for scheme in ("http://", "https://"):
        session.mount(scheme, EmptyClusterAdapter(version))
    return session
