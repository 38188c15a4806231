"""Client for the paginated launch API. Requests run on the executors."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib import error, request

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.runtime.session import ship_package

PAGE_SIZE = 50
# Sent with every request: the page size, the sort order, and expansion of payload ids into full objects.
_QUERY_OPTIONS = {
    "limit": PAGE_SIZE,
    "sort": {"flight_number": "asc"},
    "populate": ["payloads"],
}
# Transient failures that may succeed on retry; None means no response was received.
_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)

HttpPost = Callable[[str, bytes, float], tuple[int | None, str | None]]


def new_fetch_id() -> int:
    """Return the current time in epoch microseconds, so that later fetches get higher ids."""
    return time.time_ns() // 1000


def http_post(url: str, body: bytes, timeout: float) -> tuple[int | None, str | None]:
    """POST a JSON body and return the response status and text, or ``(None, None)`` if there is no response."""
    try:
        http_request = request.Request(url, body, {"Content-Type": "application/json"})
        with request.urlopen(http_request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except error.HTTPError as http_error:
        return http_error.code, http_error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class LaunchApi:
    """Client for the paginated query endpoint. ``connections`` limits the number of concurrent requests."""

    url: str
    connections: int = 8
    attempts: int = 4
    timeout_seconds: float = 60
    first_pause_seconds: float = 1
    post: HttpPost = http_post

    def responses(
        self, spark: SparkSession, page_numbers: range, since: str | None
    ) -> DataFrame:
        """Return ``page_no``, ``http_status``, ``body`` and ``fetched_at`` per page of launches dated after ``since``.

        Pages are assigned to tasks round-robin, and each task stops at its first page that fails or has no next page.
        Each task therefore requests at most one page past the end or after the API goes down. The
        requests are read-only, so task retries are safe.
        """
        num_tasks = min(self.connections, len(page_numbers))

        def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for task_id in [
                task_id for batch in batches for task_id in batch["id"].tolist()
            ]:
                for page_no in page_numbers[task_id::num_tasks]:
                    status, text = self._response(page_no, since)
                    yield pd.DataFrame([(page_no, status, text)])
                    if not _has_next_page(status, text):
                        break

        ship_package(spark)
        return (
            spark.range(num_tasks, numPartitions=num_tasks)
            .mapInPandas(fetch_pages, "page_no int, http_status int, body string")
            .withColumn("fetched_at", F.current_timestamp())
        )

    def _response(
        self, page_no: int, since: str | None
    ) -> tuple[int | None, str | None]:
        query = {"date_utc": {"$gt": since}} if since else {}
        body = json.dumps(
            {"query": query, "options": {**_QUERY_OPTIONS, "page": page_no}}
        ).encode()
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            status, text = self.post(self.url, body, self.timeout_seconds)
            if status not in _RETRYABLE_STATUSES:
                break
        return status, text


def _has_next_page(status: int | None, text: str | None) -> bool:
    try:
        page = (
            json.loads(text) if status is not None and status < 400 and text else None
        )
    except ValueError:
        return False
    return (
        isinstance(page, dict)
        and page.get("hasNextPage") is True
        and isinstance(page.get("docs", []), list)
    )
