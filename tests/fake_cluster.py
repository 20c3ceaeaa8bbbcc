"""A fake cluster for testing the real HTTP client without opening a socket.

The index catalog is held in the test process. Executors get a copy of the adapter, so they record
their bulk requests as files in a shared directory.
"""

import json
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import requests
from urllib3.exceptions import MaxRetryError, NewConnectionError

from docsink.sinks.client import Response
from docsink.sinks.stand_ins import EmptyClusterAdapter


class FakeCluster:
    """``indices`` maps each index to its aliases; ``changes`` records the mutating requests."""

    def __init__(self, folder):
        self.folder = folder
        self.version = "8.11.3"
        self.indices = {}
        self.changes = []
        self.snapshot_polls = 0
        self.lose_answers_to = []
        self.refuse = []
        self.ignore = []
        self.dead_hosts = []
        self.answer_bulk = None

    def open_session(self):
        session = requests.Session()
        session.trust_env = False
        for scheme in ("http://", "https://"):
            session.mount(scheme, _Adapter(self))
        return session

    def bulk_requests(self):
        return [json.loads(file.read_text()) for file in self.folder.glob("*.json")]

    def resolve(self, name):
        return [
            index
            for index, aliases in self.indices.items()
            if name in (index, *aliases)
        ]

    def control(self, method, path, body):
        if path == "_snapshot/_status":
            self.snapshot_polls -= 1
            return 200, {
                "snapshots": [{"state": "STARTED"}] * (self.snapshot_polls >= 0)
            }
        if method == "GET":
            return (200 if self.resolve(path) else 404), dict.fromkeys(
                self.resolve(path), {}
            )
        if method in self.refuse:
            return 403, {}
        if method in self.ignore:
            return 200, {"acknowledged": False}
        self.changes.append((method, path))
        if method == "PUT":
            self.indices[path] = set()
        elif method == "DELETE":
            del self.indices[path]
        else:
            for action in json.loads(body)["actions"]:
                ((operation, params),) = action.items()
                getattr(self.indices[params["index"]], operation)(params["alias"])
        if method in self.lose_answers_to:
            raise requests.ReadTimeout
        return 200, {"acknowledged": True}


class _Adapter(EmptyClusterAdapter):
    def __init__(self, cluster):
        super().__init__(cluster.version)
        self.cluster = cluster
        self.n_bulk_requests = 0

    def send(self, request, timeout=None, **_):
        if urlsplit(request.url).hostname in self.cluster.dead_hosts:
            cause = NewConnectionError(None, "Connection refused")
            raise requests.ConnectionError(MaxRetryError(None, request.url, cause))
        if request.url.endswith("/_bulk"):
            self.n_bulk_requests += 1
            record = {
                "url": request.url,
                "headers": dict(request.headers),
                "timeout": timeout,
            }
            record.update(body=request.body.decode(), number=self.n_bulk_requests)
            (self.cluster.folder / f"{uuid4().hex}.json").write_text(json.dumps(record))
        return super().send(request)

    def answer(self, request):
        path = unquote(urlsplit(request.url).path)[1:]
        if path.endswith("_bulk") and self.cluster.answer_bulk:
            status, payload = self.cluster.answer_bulk(self.n_bulk_requests)
        elif path.endswith("_bulk") or not path:
            return super().answer(request)
        else:
            status, payload = self.cluster.control(request.method, path, request.body)
        return Response(status, json.dumps(payload).encode())
