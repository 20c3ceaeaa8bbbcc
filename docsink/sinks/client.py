"""Request client with failure classification, exponential backoff and retry limits."""

from __future__ import annotations

import json
import random
import textwrap
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

THROTTLED = 429


class Request(NamedTuple):
    """A single request. ``label`` identifies its task and batch in the target's logs."""

    method: str
    path: str
    body: bytes = b""
    label: str = ""


class Response(NamedTuple):
    """The status code and body returned by a node."""

    status: int
    body: bytes


class Transport(Protocol):
    """Interface for sending requests to nodes.

    Implementations raise ``ConnectionRefusedError`` if connecting failed and nothing was sent,
    and any other ``OSError`` if no response was received, such as after a timeout.
    """

    def send(self, node: str, request: Request) -> Response: ...

    def close(self) -> None: ...


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and exponential backoff settings."""

    maximum_retries: int = 7
    initial_retry_interval_millis: int = 1000
    maximum_retry_interval_millis: int = 120_000

    def waits_ms(self) -> Iterator[int]:
        """Yield the backoff delay before each retry, doubling up to the maximum interval."""
        for retry in range(self.maximum_retries):
            delay_ms = self.initial_retry_interval_millis << retry
            yield min(delay_ms, self.maximum_retry_interval_millis)


@dataclass(frozen=True)
class Endpoint:
    """The configuration a task needs to connect to a target. Serialized to the executors."""

    open_transport: Callable[[], Transport]
    nodes: Sequence[str] = ("local",)
    retry: RetryPolicy = RetryPolicy()
    sleep: Callable[[float], None] = time.sleep


class Delivery(NamedTuple):
    """The final result of a request, after any retries.

    ``outcome`` is 'delivered', 'bad_reply' (2xx with invalid JSON), 'not_found', 'refused' (other
    non-retryable 4xx), 'unsafe_timeout' (no response to a non-idempotent request) or 'exhausted'.
    """

    outcome: str
    attempts: int
    waited_ms: int
    status: int | None
    reply: Any

    def describe(self, request: Request) -> str:
        """Return a one-line summary for error messages."""
        request_text = f"{request.method} {request.path} {request.label}".rstrip()
        response_text = textwrap.shorten(f"{self.status} {self.reply}", width=500)
        return f"{request_text}: {self.outcome} after {self.attempts} attempt(s); last answer: {response_text}"


class Client:
    """Sends requests sequentially over one transport, selecting nodes round-robin."""

    def __init__(self, endpoint: Endpoint):
        self.endpoint = endpoint
        self._transport = endpoint.open_transport()
        # Start at a random node to spread the tasks' first requests across the cluster.
        self._turn = random.randrange(len(endpoint.nodes))

    def __enter__(self) -> Client:
        return self

    def __exit__(self, *_: object) -> None:
        self._transport.close()

    def call(self, request: Request, repeatable: bool) -> Delivery:
        """Send a request, retrying until it has a final outcome or retries are exhausted.

        A request with no response may still have been applied, so it is retried only if it is
        ``repeatable`` (idempotent). A request that was never sent is always safe to retry.
        """
        delays = self.endpoint.retry.waits_ms()
        attempts = waited_ms = 0
        while True:
            attempts += 1
            status, body, was_sent = self._attempt(request)
            outcome, reply = _classify_response(
                status, body, repeatable or not was_sent
            )
            delay_ms = None if outcome else next(delays, None)
            if delay_ms is None:
                return Delivery(
                    outcome or "exhausted", attempts, waited_ms, status, reply
                )
            self.endpoint.sleep(delay_ms / 1000)
            waited_ms += delay_ms

    def _attempt(self, request: Request) -> tuple[int | None, bytes, bool]:
        """Send the request to the next reachable node and return ``(status, body, was_sent)``."""
        connect_errors = []
        for _ in self.endpoint.nodes:
            self._turn = (self._turn + 1) % len(self.endpoint.nodes)
            try:
                return (
                    *self._transport.send(self.endpoint.nodes[self._turn], request),
                    True,
                )
            except ConnectionRefusedError as connect_error:
                connect_errors.append(connect_error)
            except OSError as error:
                return None, repr(error).encode(), True
        return None, repr(connect_errors).encode(), False


def _classify_response(
    status: int | None, body: bytes, repeatable: bool
) -> tuple[str | None, Any]:
    """Return an attempt's outcome (None if retryable) and its body, as parsed JSON or text."""
    if status is None:
        outcome = None if repeatable else "unsafe_timeout"
    elif 200 <= status < 300:
        try:
            return "delivered", json.loads(body)
        except ValueError:
            outcome = "bad_reply"
    elif 400 <= status < 500 and status != THROTTLED:
        outcome = "not_found" if status == 404 else "refused"
    else:
        outcome = None
    return outcome, body.decode(errors="replace")
