"""HTTP requests made from the executors."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from string import Formatter
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.schemas import LANDED_SCHEMA

Request = Mapping[str, Any]
Transport = Callable[[str, Request, float], tuple]
"""Takes a URL, the request row and a timeout in seconds, and returns an :class:`HttpResponse`.

May also return a plain ``(status, body)`` tuple. Raises ``OSError`` if there is no response.
"""

RETRYABLE_STATUSES = frozenset({429, 500, 502, 503, 504})
RESPONSES_PER_BATCH = 1024


class HttpResponse(NamedTuple):
    """An HTTP response. ``raw_body`` holds the raw bytes unless they equal ``body`` in UTF-8."""

    http_status: int | None
    body: str | None
    raw_body: bytes | None = None


def http_get(url: str, request: Request, timeout: float) -> HttpResponse:
    """Send a GET request and return the response regardless of status (the default transport).

    The body is decoded with its declared charset, defaulting to UTF-8. If decoding fails, only the
    raw bytes are kept.
    """
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        raw = response.read()
    charset = (
        response.headers.get_content_charset("utf-8") if response.headers else "utf-8"
    )
    try:
        body = raw.decode(charset)
        return HttpResponse(
            response.status, body, None if body.encode() == raw else raw
        )
    except (UnicodeError, LookupError):
        return HttpResponse(response.status, None, raw)


@dataclass(frozen=True)
class HttpSource:
    """An HTTP endpoint with its concurrency limits and retry policy.

    ``endpoint`` is a URL template whose ``{column}`` placeholders are filled from the request row.
    At most ``tasks * threads`` requests run concurrently. On a connection failure or a retryable
    status, a request is tried up to ``attempts`` times in total, with exponential backoff starting
    at ``backoff_seconds``.
    """

    endpoint: str
    transport: Transport = http_get
    timeout_seconds: float = 10.0
    tasks: int = 8
    threads: int = 4
    attempts: int = 1
    backoff_seconds: float = 0.5

    def __post_init__(self) -> None:
        if (
            min(self.tasks, self.threads, self.attempts) < 1
            or self.timeout_seconds <= 0
        ):
            raise ValueError(
                "tasks, threads, attempts and the timeout must be positive"
            )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch one response per request. ``requests`` must include ``request_id`` and ``run_id``.

        A request with no response has a null status. Every action on the result calls the service
        again, so write it to storage before using it.
        """
        schema = to_arrow_schema(StructType.fromDDL(LANDED_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.threads) as pool:
                map_fn = pool.map if self.threads > 1 else map
                for batch in batches:
                    for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                        request_rows = batch.slice(
                            start, RESPONSES_PER_BATCH
                        ).to_pylist()
                        responses = list(map_fn(self._answer, request_rows))
                        yield pa.RecordBatch.from_pylist(responses, schema)

        # Pickle this module by value so that executors do not need the library installed.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        deduped_df = requests.repartition(self.tasks, "request_id").dropDuplicates(
            ["request_id"]
        )
        return deduped_df.mapInArrow(fetch_partition, LANDED_SCHEMA)

    def _answer(self, request: Request) -> dict[str, Any]:
        url = self._url(request)
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            start_time = time.monotonic()
            try:
                response = HttpResponse(
                    *self.transport(url, request, self.timeout_seconds)
                )
            except (OSError, HTTPException):
                response = HttpResponse(None, None)
            if (
                response.http_status is not None
                and response.http_status not in RETRYABLE_STATUSES
            ):
                break
        return {
            "request_id": request["request_id"],
            "run_id": request["run_id"],
            "fetched_at": datetime.now(UTC),
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            **response._asdict(),
        }

    def _url(self, request: Request) -> str:
        columns = (
            column for _, column, _, _ in Formatter().parse(self.endpoint) if column
        )
        values = {column: quote(str(request[column]), safe="") for column in columns}
        return self.endpoint.format_map(values)
