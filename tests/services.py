"""Stub HTTP services that run inside the calling task, so tests need no network access."""

import io
import json
import sys
from collections.abc import Callable
from urllib.error import HTTPError
from urllib.request import Request
from urllib.response import addinfourl

from pyspark import cloudpickle

from shelfcast.web import HttpClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_stub_client(
    handler: Callable[[Request], tuple[int, object]], sleep=lambda seconds: None
) -> HttpClient:
    """Build a client that routes requests to ``handler``, which returns a status and a body (text or a JSON value)."""

    def opener(request: Request, timeout: float) -> addinfourl:
        status, body = handler(request)
        stream = io.BytesIO(
            (body if isinstance(body, str) else json.dumps(body)).encode()
        )
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", {}, stream)
        return addinfourl(stream, {}, request.full_url, status)

    return HttpClient(opener, sleep=sleep)
