"""How tasks reach a remote service. A job is given a way to connect, and each task opens sessions of its own."""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from leadmill.functions.calls import RATE_LIMITED

TIMEOUT_SECONDS = 60


class Request(NamedTuple):
    method: str
    url: str
    headers: dict[str, str]
    body: bytes | None = None


class Response(NamedTuple):
    """What a service said. Both parts are None if it did not answer."""

    status: int | None
    body: bytes | None = None


class Exchange(NamedTuple):
    """An answer with when it was asked for, in UTC, and how long it took."""

    status: int | None
    body: bytes | None
    sent_at: datetime
    latency_ms: int | None

    @property
    def ok(self) -> bool:
        return self.status is not None and 200 <= self.status <= 299

    @property
    def retryable(self) -> bool:
        return self.status is None or self.status == RATE_LIMITED or self.status >= 500

    @property
    def text(self) -> str | None:
        return None if self.body is None else self.body.decode(errors="replace")


Session = Callable[[Request], Response]


def http_session() -> Session:
    """A session over HTTP and HTTPS that keeps its cookies."""
    opener = urllib.request.build_opener(urllib.request.HTTPCookieProcessor())

    def send(request: Request) -> Response:
        outgoing = urllib.request.Request(
            request.url, request.body, method=request.method
        )
        for name, value in request.headers.items():
            # A redirect may lead to another host, which must not see the access token.
            outgoing.add_unredirected_header(name, value)
        try:
            try:
                response = opener.open(outgoing, timeout=TIMEOUT_SECONDS)
            except urllib.error.HTTPError as refusal:
                response = refusal
            with response:
                return Response(response.status, response.read())
        except (OSError, http.client.HTTPException, UnicodeError):
            return Response(None)

    return send


@dataclass(frozen=True)
class Service:
    """A remote service, and how hard a job may press it. `connections` is the number of tasks that call it at once."""

    url: str
    token: str = field(default="", repr=False)
    connections: int = 4
    attempts: int = 5
    wait_seconds: float = 10
    connect: Callable[[], Session] = http_session

    def json_request(self, method: str, path: str, payload: object = None) -> Request:
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Content-Type": "application/json",
        }
        return Request(
            method,
            self.url + path,
            headers,
            None if payload is None else json.dumps(payload).encode(),
        )

    def patiently(self, attempt: Callable[[], Exchange]) -> Exchange:
        """Make an attempt, and after a wait another, for as long as it fails in a way that may pass."""
        for _ in range(self.attempts - 1):
            if not (outcome := attempt()).retryable:
                return outcome
            time.sleep(self.wait_seconds)
        return attempt()


def send_timed_request(session: Session, request: Request) -> Exchange:
    """Send one request and time it."""
    sent_at = datetime.now(UTC).replace(tzinfo=None)
    started = time.monotonic()
    status, body = session(request)
    return Exchange(
        status,
        body,
        sent_at,
        None if status is None else int((time.monotonic() - started) * 1_000),
    )
