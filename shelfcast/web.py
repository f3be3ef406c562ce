"""Calling web services from tasks. Credentials come from the executors' environment and are never stored."""

import http.client
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.request import Request

# Statuses that mean "not now" rather than "no", as does a call that gets no answer.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
RETRY_DELAYS_SECONDS = (2, 4, 8)
TIMEOUT_SECONDS = 90


class Response(NamedTuple):
    """Both fields are None if no answer came."""

    status: int | None
    body: str | None


def shop_variable(name: str, shop_id: int) -> str | None:
    """The environment variable ``<name>_<shop id>``, or else ``<name>``."""
    return os.environ.get(f"{name}_{shop_id}") or os.environ.get(name)


def build_json_request(
    method: str,
    url: str,
    payload: bytes | Iterable[bytes],
    secret_headers: dict[str, str] | None = None,
) -> Request:
    """A request whose secret headers aren't passed on if the service redirects it."""
    request = Request(url, payload, {"Content-Type": "application/json"}, method=method)
    for name, value in (secret_headers or {}).items():
        request.add_unredirected_header(name, value)
    return request


@dataclass(frozen=True)
class HttpClient:
    """Sends requests through ``opener``, and retries transient failures after each of the ``pauses``."""

    opener: Callable = urllib.request.urlopen
    pauses: Sequence[float] = RETRY_DELAYS_SECONDS
    sleep: Callable[[float], object] = time.sleep

    def attempts(self, request: Request) -> Iterator[Response]:
        """The response to every attempt; the last one counts."""
        for pause in (*self.pauses, None):
            response = self._send(request)
            yield response
            if pause is None or response.status not in (None, *TRANSIENT_STATUSES):
                return
            self.sleep(pause)

    def call(self, request: Request) -> Response:
        return list(self.attempts(request))[-1]

    def _send(self, request: Request) -> Response:
        try:
            try:
                answer = self.opener(request, timeout=TIMEOUT_SECONDS)
            except urllib.error.HTTPError as refusal:
                answer = refusal
            with answer:
                return Response(answer.status, answer.read().decode(errors="replace"))
        except (OSError, UnicodeError, http.client.HTTPException):
            return Response(None, None)
