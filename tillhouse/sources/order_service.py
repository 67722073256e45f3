"""Fetch order pages from the web shop API.

Executor-side code is defined in nested functions, which Spark serializes by value, so this package
does not need to be installed on the executors.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame

from tillhouse.sources.landing import LANDED_SCHEMAS

# HTTP status codes that indicate a transient failure.
_RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
_PAGES_PER_BATCH = 64

# HTTP status and body. Both are None if no response was received.
Response = tuple[int | None, str | None]

# Sends a request with a timeout in seconds. Raises OSError if no response is received.
Transport = Callable[[urllib.request.Request, float], Response]


@dataclass(frozen=True)
class OrderService:
    """Order service connection settings. The API key is only sent to URLs under ``base_url``.

    Requests use ``urllib`` unless a custom ``transport`` is provided, e.g. for a proxy.
    """

    base_url: str
    access_key: str = field(repr=False)
    key_header: str = "X-API-Key"
    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 30.0
    backoff_seconds: float = 1.0
    transport: Transport | None = None

    def client(self) -> Callable[[str], Response]:
        """Return a page fetcher that retries transient failures with exponential backoff."""
        base_url = self.base_url.rstrip("/") + "/"
        timeout = self.timeout_seconds
        auth_header = (self.key_header, self.access_key)
        delays = [
            0,
            *[self.backoff_seconds * 2**retry for retry in range(self.attempts - 1)],
        ]

        def send_with_urllib(
            request: urllib.request.Request, timeout_seconds: float
        ) -> Response:
            try:
                response = urllib.request.urlopen(request, timeout=timeout_seconds)
            except HTTPError as error:
                response = error
            with response:
                return response.status or 200, response.read().decode(errors="replace")

        send_request = self.transport or send_with_urllib

        def fetch_page(url: str) -> Response:
            if not url.startswith(base_url) or ".." in unquote(
                urlsplit(url).path
            ).split("/"):
                raise ValueError(f"{url} is not an address of the order service")
            request = urllib.request.Request(
                url, headers={"Accept": "application/json"}
            )
            request.add_unredirected_header(*auth_header)
            status = payload = None
            for delay in delays:
                time.sleep(delay)
                try:
                    status, payload = send_request(request, timeout)
                except (OSError, HTTPException):
                    continue
                if status not in _RETRYABLE_STATUSES:
                    break
            return status, payload

        return fetch_page


def fetch_pages(requests_df: DataFrame, service: OrderService) -> DataFrame:
    """Fetch each row's ``page_url`` using ``service.connections`` parallel tasks.

    Returns one raw response per request: ``page_id``, ``page_url``, ``fetched_at`` (UTC),
    ``http_status`` and ``payload``. A request with no response gets a null status and payload, so
    one bad page does not fail the extract. Every action on the result repeats the requests, so
    write it once and read it back.
    """
    fetch_page = service.client()

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                pages = batch.iloc[start : start + _PAGES_PER_BATCH]
                statuses, payloads = zip(*map(fetch_page, pages["page_url"]))
                yield pages.assign(
                    fetched_at=pd.Timestamp.now("UTC").tz_localize(None),
                    http_status=pd.array(statuses, dtype="Int32"),
                    payload=payloads,
                )

    repartitioned_df = requests_df.select("page_id", "page_url").repartition(
        service.connections, "page_id"
    )
    return repartitioned_df.mapInPandas(fetch_batches, LANDED_SCHEMAS["order_pages"])
