"""One HTTP GET with separate connect and read timeouts, and its retry loop.

This module depends on the standard library and pandas only and is shipped
to executors by value.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark import cloudpickle


def http_get(url: str, connect_timeout_s: float, read_timeout_s: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body text). Raises on connection errors and timeouts."""
    parts = urlsplit(url)
    conn_type = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
    conn = conn_type(parts.hostname, parts.port, timeout=connect_timeout_s)
    try:
        conn.connect()
        conn.sock.settimeout(read_timeout_s)
        path = parts.path or "/"
        if parts.query:
            path = f"{path}?{parts.query}"
        conn.request("GET", path, headers={"Accept": "application/json"})
        response = conn.getresponse()
        body = response.read().decode("utf-8", errors="replace")
        return response.status, body
    finally:
        conn.close()


def fetch_with_retries(
    feed: str,
    url: str,
    call: Callable[[str, float, float], tuple[int, str]],
    retries: int,
    connect_timeout_s: float,
    read_timeout_s: float,
    wait_s: float = 0.5,
) -> tuple:
    """Ask once, and up to ``retries`` more times after a connection error, timeout or server error.

    The wait before each retry doubles. The last answer is kept whatever its
    status; after a last attempt without an answer, status and body are null.
    """
    for attempt in range(1, retries + 2):
        if attempt > 1:
            time.sleep(wait_s * 2 ** (attempt - 2))
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, body = call(url, connect_timeout_s, read_timeout_s)
            answer = (feed, url, int(status), body, fetched_at, attempt, None)
            if status < 500:
                break
        except Exception as exc:
            answer = (feed, url, None, None, fetched_at, attempt, f"{type(exc).__name__}: {exc}")
    return answer


def fetch_many(
    targets: list[tuple[str, str]],
    call: Callable[[str, float, float], tuple[int, str]],
    retries: int,
    connect_timeout_s: float,
    read_timeout_s: float,
    concurrency: int,
) -> list[tuple]:
    """Fetch (feed, url) targets with up to ``concurrency`` requests in flight, in input order."""
    if not targets:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(targets)))) as pool:
        return list(
            pool.map(
                lambda t: fetch_with_retries(
                    t[0], t[1], call, retries, connect_timeout_s, read_timeout_s
                ),
                targets,
            )
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
